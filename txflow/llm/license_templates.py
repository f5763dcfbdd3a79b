"""Text templates for common licenses and notices, by SPDX identifier."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. `has_terms` marks templates that trailing clauses can extend."""

    license: str
    wording: str
    has_terms: bool = False


# Opening text of each license or file header, which may also appear on its own.
_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_THIRD_BSD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_HEADERS["BSD-3-Clause"] = f"{_HEADERS['BSD-2-Clause']} {_THIRD_BSD_CLAUSE}"
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

# Remaining text after each entry in _HEADERS.
_ENDINGS = {
    "Apache-2.0": """at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law
        or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the
        License.""",
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
        TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
        EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
        OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": "at https://mozilla.org/MPL/2.0/.",
    "Unlicense": """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
        software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the
        public domain. We make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under
        copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE. For more information, please refer to <https://unlicense.org/>""",
}

# Full texts. Apache and Mozilla each have two: the file header and the license itself.
_FULL_TEXTS = [
    *(
        (spdx_id, f"{_HEADERS[spdx_id]} {ending}")
        for spdx_id, ending in _ENDINGS.items()
    ),
    *(
        (
            spdx_id,
            (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
                "utf-8"
            ),
        )
        for spdx_id in ("Apache-2.0", "MPL-2.0")
    ),
]
# Add common variants: HTTP or HTTPS links, and the Apache License without its appendix.
_FULL_TEXTS += [
    (spdx_id, variant)
    for spdx_id, text in _FULL_TEXTS
    for variant in (
        text.replace("https:", "http:"),
        text.replace("http:", "https:"),
        text.partition("APPENDIX:")[0],
    )
    if variant != text
]

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

# The (family, version) pair that identifies each GNU license.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Creative Commons license abbreviations and their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# License names as they appear in one-line notices ("licensed under ...", "released under ...").
_NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    *(
        (spdx_id, f"the GNU {family} Public License, version {version}")
        for spdx_id, (family, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{abbreviation}-4.0", f"CC {abbreviation} 4.0")
        for abbreviation in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{abbreviation}-4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    ),
]

# Identifiers recognized in SPDX-License-Identifier tags.
_SPDX_IDENTIFIERS = [
    *dict(_NAMES),
    "Unlicense",
    *(
        f"{spdx_id}-{suffix}"
        for spdx_id in _GNU_LICENSES
        for suffix in ("only", "or-later")
    ),
]

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, text, has_terms=True)
        for spdx_id, text in [*_HEADERS.items(), *_FULL_TEXTS]
    ),
    *(
        LicenseTemplate(f"{spdx_id}-or-later", _GNU_HEADER.format(*header_args))
        for spdx_id, header_args in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, f"under {license_name}")
        for spdx_id, license_name in _NAMES
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Only text near these keywords is scanned, so each template must contain one every few lines.
KEYWORD_PATTERN = (
    r"licen[cs]|copyright|reserved|permission|distribut|software|\bcc\W{0,8}(?:by|0)"
    r"|warrant|\bliab|damages|contribut|dedicat|jurisdiction|enforceable|\bentit(?:y|ies)|notice"
    r"|derivative|source\W{1,8}(?:code|form)|brackets|negligence|limitation|litigation|contract"
    r"|authorship|disclaimer\W*"
)

# Words that identify a license. Text that lacks them is a different license, however similar.
LICENSE_NAME_WORDS = frozenset(
    "agpl apache bsd cc cc0 commons gnu gpl isc lgpl mit mozilla mpl".split()
)

# Adding or removing one of these words, or any number, changes the meaning of a license.
DECISIVE_WORDS = frozenset(
    "affero except lesser nc nd neither never no noderivatives non noncommercial nor not only "
    "prohibited sa sharealike without".split()
)
