"""Reference data for the license scanner: terms, names and standard notices by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _creative_commons_ids(*variants: str) -> list[str]:
    return [
        f"CC-{variant}{version}"
        for variant in variants
        for version in ("-2.0", "-2.5", "-3.0", "-4.0", "")
    ]


# Terms assigned to a notice whose rights or conditions have been reworded.
MODIFIED = "modified"

# Ordered from least to most restrictive. An unversioned identifier means the version is unknown.
LICENSES_BY_TERMS = {
    "public_domain": ["CC0-1.0", "Unlicense"],
    "permissive": [
        *(
            "Apache-2.0",
            "Apache-License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-License",
            "ISC",
            "MIT",
        ),
        *_creative_commons_ids("BY"),
    ],
    "copyleft": [
        *(
            "AGPL-3.0",
            "AGPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPL",
            "MPL-2.0",
            "MPL",
        ),
        *_creative_commons_ids("BY-SA"),
    ],
    MODIFIED: [],
    "no_derivatives": _creative_commons_ids("BY-ND"),
    "non_commercial": _creative_commons_ids("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "proprietary": [ALL_RIGHTS_RESERVED],
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_ALL_CC_IDS = [
    identifier
    for identifiers in LICENSES_BY_TERMS.values()
    for identifier in identifiers
    if identifier.startswith("CC-")
]
_VERSIONED_CC_IDS = [
    identifier for identifier in _ALL_CC_IDS if identifier[-1].isdigit()
]
_CC_WORDS = {
    "CC": "Creative Commons",
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

# Aliases that a one-line license statement may use instead of the identifier.
LICENSE_NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "Apache-License": "Apache Software License",
    "BSD-2-Clause": "2-Clause BSD",
    "BSD-3-Clause": "3-Clause BSD",
    "CC0-1.0": "Creative Commons Zero",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "MPL": "Mozilla Public License",
    **{
        identifier: f"{name}, version {version}"
        for identifier, (name, version) in _GNU_LICENSES.items()
    },
    **{
        identifier.partition("-")[0]: name
        for identifier, (name, _) in _GNU_LICENSES.items()
    },
    **{
        identifier: " ".join(
            _CC_WORDS.get(part, part) for part in identifier.split("-")
        )
        for identifier in _ALL_CC_IDS
    },
}

# Standalone markers that need no surrounding statement: license URLs, attribution codes and rights-reserved phrases.
# A bare "CC BY" plus version is excluded because "cc by 4" also occurs in ordinary prose.
LICENSE_MARKERS = [
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *(
        (cc_id, f"creativecommons.org/licenses/{cc_id[3:-4].lower()}/{cc_id[-3:]}")
        for cc_id in _VERSIONED_CC_IDS
    ),
    *(
        (identifier, f"gnu.org/licenses/{identifier.lower()}")
        for identifier in _GNU_LICENSES
    ),
    *(
        (identifier, f"opensource.org/licenses/{identifier}")
        for identifier in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
    ),
    *(
        (cc_id, cc_id)
        for cc_id in _VERSIONED_CC_IDS
        if cc_id not in _creative_commons_ids("BY")
    ),
    (ALL_RIGHTS_RESERVED, "Alle Rechte vorbehalten"),
    (ALL_RIGHTS_RESERVED, "Todos los derechos reservados"),
    (ALL_RIGHTS_RESERVED, "Tous droits réservés"),
]

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_BSD_NOTICE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

NOTICES = {
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_NOTICE.format(third_clause=""),
    "BSD-3-Clause": _BSD_NOTICE.format(
        third_clause="3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense": """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
""",
    **{
        identifier: _GNU_NOTICE.format(name=name, version=version)
        for identifier, (name, version) in _GNU_LICENSES.items()
    },
}
