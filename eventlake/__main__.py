"""Entry point for ``python -m eventlake``."""

from eventlake.cli import main

if __name__ == "__main__":
    main()
