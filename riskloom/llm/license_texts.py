"""Known licence texts and notices, keyed by SPDX identifier."""

from collections import Counter
from collections.abc import Iterator

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}
for more details.

You should have received a copy of the GNU {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Full licence texts, or the standard per-file header for long licences.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0-or-later": _GPL_HEADER.format(
        name="Affero General Public License", version=3
    ),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_HEADER.format(name="General Public License", version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(name="General Public License", version=3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# The ``canonical_sha256`` that a scan reports for each long licence as shipped by Debian. A second
# entry covers the text up to "END OF TERMS AND CONDITIONS", excluding the how-to-apply appendix.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "4426a547b4264070f686c0df9978fb807565f4df7c5d752101e55e4b893dfee4"),
    ("Apache-2.0", "2c46a310bf49ee6562249dce3315af02734b9487d52d8267c3644481cc0a67c7"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "985946756731d3cc669d63febcdf02b8dd049d92d16f0e70af6888f66093641d"),
    (
        "GFDL-1.2-only",
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3-only",
        "a557373828f434bc405dcea804e6f3066c86c13469ccc10fa778b9a2af2856e0",
    ),
    (
        "GPL-1.0-only",
        "d828d70838f7937ae3f952000f5d230fbd5428a1459337149419ff080fe0b027",
    ),
    (
        "GPL-1.0-only",
        "0939bd7518c3a8cb44a4d826eef82f243b88534aaa69624ef4d05835e92bd7f5",
    ),
    (
        "GPL-2.0-only",
        "ec3d209b9612d76b180bad8548b562940324fefab479f689a90769fd1ac99d7f",
    ),
    (
        "GPL-2.0-only",
        "2e01bf56372714460693056fa3528848dc6354fcbdd16191c3d6980161d6cbb0",
    ),
    (
        "GPL-3.0-only",
        "a5eb962472ce66f97408775f36cee1db114647784a50b9f63aa121cfb16c459e",
    ),
    (
        "GPL-3.0-only",
        "907eeae0147de1368df9acfca3c6a6452a985622ad09e65e904be9a74ed46396",
    ),
    (
        "LGPL-2.0-only",
        "b52c52caeeec187e542bb72773615124aa970146f02b339eeaad118bab3e330a",
    ),
    (
        "LGPL-2.0-only",
        "49d9ceecefca00eb05373c1f66d5826a0c3071ce469ac27ff7dfb50153e9d098",
    ),
    (
        "LGPL-2.1-only",
        "fd58a1b985a3221582f02cc210ab8762404c72903d1bd4150b0fce9d7f153132",
    ),
    (
        "LGPL-2.1-only",
        "dd627a46666a800d1e9068037baf2f4d6c8dd28f161bc00b316426563d51136d",
    ),
    (
        "LGPL-3.0-only",
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",
    ),
    ("MPL-1.1", "df646b29db3efc49233c5c1c4f8db11f4b4b0cf6a18eb114957370370828260b"),
    ("MPL-2.0", "0b11ecc14fb234ea3fef0528c8ab0e150dc0027204d0980e90a48525f8bd757b"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Aliases used in titles and one-line notices, in addition to the SPDX identifier.
NAMES = {
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    **{
        f"CC-{code}-4.0": [f"Creative Commons {terms} 4.0 International License"]
        for code, terms in _CREATIVE_COMMONS.items()
    },
}

_RESERVED = "All rights reserved."
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the", "the terms of the")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for each known variant of a licence text or notice."""
    yield "LicenseRef-all-rights-reserved", _RESERVED
    first_paragraphs = {
        license_id: text.partition("\n\n")[0] for license_id, text in TEXTS.items()
    }
    paragraph_counts = Counter(first_paragraphs.values())
    for license_id, text in TEXTS.items():
        titles = [
            f"{prefix}{name}"
            for name in NAMES.get(license_id, [])
            for prefix in ("", "The ")
        ]
        for title in ("", *titles):
            yield from (
                (license_id, f"{title}\n{rights}{text}") for rights in ("", _RESERVED)
            )
        if paragraph_counts[first_paragraphs[license_id]] == 1:
            yield license_id, first_paragraphs[license_id]
    for license_id, names in NAMES.items():
        yield from (
            (license_id, f"{subject} {verb} under {article} {name}")
            for subject in _SUBJECTS
            for verb in _VERBS
            for article in _ARTICLES
            for name in (license_id, *names)
        )
