"""Text templates for common licence notices, keyed by SPDX identifier."""

from __future__ import annotations

# Licence names as they appear in prose.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
}
# Phrases that precede a licence name.
_NOTICE_PREFIXES = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]

# The opening sentences of licence texts and of their standard file headers.
_NOTICES = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    # All BSD variants share this opening, so it cannot identify a specific variant.
    "LicenseRef-BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation, either version {} of the License"
)
_GNU_VARIANTS = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# The remaining text of the short licences, after their opening sentences.
_MIT_REST = (
    "and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions: The above copyright notice and this permission notice shall be included in all"
    " copies or substantial portions of the Software."
)
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,'
    " INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR"
    " PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR"
    " OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF"
    " OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_REST = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS'
    " SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL"
    " THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY"
    " DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF"
    " CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE"
    " OR PERFORMANCE OF THIS SOFTWARE."
)
_UNLICENSE_REST = (
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,"
    " either in source code form or as a compiled binary, for any purpose, commercial or"
    " non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author"
    " or authors of this software dedicate any and all copyright interest in the software to the"
    " public domain. We make this dedication for the benefit of the public at large and to the"
    " detriment of our heirs and successors. We intend this dedication to be an overt act of"
    " relinquishment in perpetuity of all present and future rights to this software under"
    " copyright law."
)
_BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS'
    " OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE"
    " COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,"
    " EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF"
    " SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR"
    " TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,"
    " EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD_TWO_CLAUSES = f"{_NOTICES['LicenseRef-BSD']}: 1. {_BSD_SOURCE} 2. {_BSD_BINARY}"
_FULL_TEXTS = {
    "MIT": f"{_NOTICES['MIT']}, {_MIT_REST} {_NO_WARRANTY.format('AUTHORS OR COPYRIGHT HOLDERS')}",
    "ISC": f"{_NOTICES['ISC']} {_ISC_REST}",
    "BSD-2-Clause": f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": (
        f"{_BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder"
        f" {_NOTICES['BSD-3-Clause']} {_BSD_DISCLAIMER}"
    ),
    "Unlicense": (
        f"{_NOTICES['Unlicense']} {_UNLICENSE_REST} {_NO_WARRANTY.format('AUTHORS')}"
        " For more information, please refer to https://unlicense.org"
    ),
}

# (SPDX identifier, template text) pairs. A licence can have several templates.
TEMPLATES = (
    *_NOTICES.items(),
    *_FULL_TEXTS.items(),
    *(
        (spdx_id, _GNU_NOTICE.format(*variant))
        for spdx_id, variant in _GNU_VARIANTS.items()
    ),
    *(
        (spdx_id, f"{prefix} {name}")
        for spdx_id in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx_id]
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
)
