"""Text preprocessing operators for language model training.

All operators follow the same conventions. Documents have an integer ``doc_id`` and a ``text``
column. Null text is treated as empty, and text is never truncated. Empty input produces empty
output. Operators that add columns overwrite columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
