"""The scanner's default catalog of license texts, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Full texts of short licenses and standard notices of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_ASF_NOTICE = f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See
the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses
this file to You {_APACHE_NOTICE.removeprefix("Licensed")}"""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

# Long licenses as shipped by Debian: (SPDX id, canonical digest, prefix, size). Extra rows for an id cover the
# text up to "END OF TERMS AND CONDITIONS", to match copies that omit the appendix. These values are computed from
# the texts by `licenses.read_catalog` and must be regenerated whenever the canonical form changes.
LONG_LICENSES = [
    (
        "Apache-2.0",
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "apashelisensever",
        8268,
    ),
    (
        "Apache-2.0",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "apashelisensever",
        7423,
    ),
    (
        "Apache-2.0",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
        "apashelisensever",
        7400,
    ),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
        "theartistislisen",
        4832,
    ),
    (
        "CC0-1.0",
        "2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de",
        "sreativesommonsl",
        5597,
    ),
    (
        "GFDL-1.2",
        "14e38fe255b8c3b46e4ef8f98d5e1b93ab1b52177615c0853879e38309be705c",
        "gnufreedosumenta",
        16249,
    ),
    (
        "GFDL-1.3",
        "c956c133b63da8eb5d66d4eadf1d9bc9c7adbdb4faaa4d86fa7deb7864c519c4",
        "gnufreedosumenta",
        18264,
    ),
    (
        "GPL-1.0",
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        "gnugeneralpublis",
        9679,
    ),
    (
        "GPL-1.0",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
        "gnugeneralpublis",
        7755,
    ),
    (
        "GPL-2.0",
        "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
        "gnugeneralpublis",
        14120,
    ),
    (
        "GPL-2.0",
        "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370",
        "gnugeneralpublis",
        11957,
    ),
    (
        "GPL-3.0",
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        "gnugeneralpublis",
        27680,
    ),
    (
        "GPL-3.0",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
        "gnugeneralpublis",
        25685,
    ),
    (
        "LGPL-2.0",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "gnulibrarygenera",
        19897,
    ),
    (
        "LGPL-2.0",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "gnulibrarygenera",
        18379,
    ),
    (
        "LGPL-2.1",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "gnulessergeneral",
        20782,
    ),
    (
        "LGPL-2.1",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "gnulessergeneral",
        19266,
    ),
    (
        "LGPL-3.0",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
        "gnulessergeneral",
        5854,
    ),
    (
        "MPL-1.1",
        "b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7",
        "mosillapublislis",
        18645,
    ),
    (
        "MPL-2.0",
        "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
        "mosillapublislis",
        11894,
    ),
]

# License families: (short name, full name, versions).
_VERSIONED_LICENSES = [
    ("Apache", "Apache License", ["2.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# Other common licenses, matched only by their SPDX tag.
_SPDX_TAG_ONLY_IDS = "Artistic-2.0 BSD-4-Clause BSL-1.0 CDDL-1.0 EUPL-1.2 MIT-0 OFL-1.1 PSF-2.0 Unlicense WTFPL X11".split()

# Prefixes of one-line license notices.
_GRANT_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "Text is available under",
]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX id, text) for full licenses, standard notices and one-line notices generated from license names."""
    full_texts = {
        "MIT": MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        "Zlib": _ZLIB,
    }
    for spdx, text in full_texts.items():
        titles = (
            "",
            f"{spdx} License",
            f"The {spdx} License",
            f"The {spdx} License ({spdx})",
        )
        yield from ((spdx, f"{title}\n\n{text}") for title in titles)
    yield from [
        ("MIT", MIT.partition("\n\n")[0]),
        ("MPL-2.0", _MPL_NOTICE),
        ("Apache-2.0", _ASF_NOTICE),
    ]
    yield from [
        ("Apache-2.0", _APACHE_NOTICE),
        ("Apache-2.0", _APACHE_NOTICE.partition("\n\n")[0]),
    ]
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for short_name, name, versions in _VERSIONED_LICENSES:
        for version, work_type in product(
            versions if short_name.endswith("GPL") else [], ("program", "library")
        ):
            notice = _GNU_NOTICE.format(
                work=work_type, name=name, version=version.removesuffix(".0")
            )
            yield f"{short_name}-{version}-or-later", notice

    for spdx, name in [
        *((spdx, f"the {spdx} License") for spdx in full_texts),
        *_iter_versioned_names(),
    ]:
        suffixes = ("", "-only", "-or-later") if "GNU" in name else ("",)
        yield from (
            (spdx + suffix, f"SPDX-License-Identifier: {spdx}{suffix}")
            for suffix in suffixes
        )
        yield from (
            (spdx, f"{prefix} {alias}.")
            for prefix in _GRANT_PREFIXES
            for alias in (name, spdx)
        )
    yield from (
        (spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _SPDX_TAG_ONLY_IDS
    )


def _iter_versioned_names() -> Iterator[tuple[str, str]]:
    for short_name, name, versions in _VERSIONED_LICENSES:
        for version in versions:
            for number, prefix in product(
                (version, version.removesuffix(".0")), ("Version ", "v", "")
            ):
                yield f"{short_name}-{version}", f"the {name}, {prefix}{number}"
    for terms, (version, jurisdiction) in product(_CC_LICENSES, _CC_VERSIONS.items()):
        name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in terms.split('-'))} {version}"
        yield from (
            (f"CC-{terms}-{version}", text)
            for text in (f"a {name} {jurisdiction} License", f"the {name} License")
        )
    yield "CC0-1.0", "CC0 1.0 Universal"
