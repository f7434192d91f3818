"""Built-in licence texts and notices, used when no custom catalogue is provided.

IDs are SPDX identifiers. To load other licences from files, see ``licenses.read_catalogue``.
"""

from collections.abc import Iterator
from itertools import product

# Precomputed ``licenses.canonical_digest`` values for the published long licence texts. A second
# digest covers the text up to "END OF TERMS AND CONDITIONS", excluding the usage appendix.
LONG_LICENSE_DIGESTS = (
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    ("CC0-1.0", "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c"),
    ("GFDL-1.2", "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550"),
    ("GFDL-1.3", "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a"),
    ("GPL-1.0", "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b"),
    ("GPL-1.0", "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4"),
    ("GPL-2.0", "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b"),
    ("GPL-2.0", "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39"),
    ("GPL-3.0", "637859cb309fde5d673308c6114d33949cdc9c911db14957575f8eb8f3f5ad2c"),
    ("GPL-3.0", "6a6fe33d574a761685fbe75e96ad21fdfb0b8a8544b235d2aa3be83968248618"),
    ("LGPL-2.0", "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f"),
    ("LGPL-2.0", "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e"),
    ("LGPL-2.1", "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b"),
    ("LGPL-2.1", "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3"),
    ("LGPL-3.0", "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45"),
    ("MPL-1.1", "0021a354c83bfd01b0559a2f7b6693851233f0ccf4da440bed701d4a33071fc3"),
    ("MPL-2.0", "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b"),
)

# The standard wording of the short licences and file headers, without copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Licence families as (short name, full name, published versions).
_GNU_FAMILIES = (
    ("GPL", "General Public License", ("2.0", "3.0")),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
)
_OTHER_FAMILIES = (
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
)
# Creative Commons licence elements, valid combinations and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
# Phrases that precede the licence name in a one-sentence notice.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "the", "a", "the terms of the")


def _short_licenses() -> dict[str, str]:
    return {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id in _short_licenses():
        yield license_id, f"{license_id} License"
    gnu_families = [
        (short_name, f"GNU {name}", versions)
        for short_name, name, versions in _GNU_FAMILIES
    ]
    for short_name, name, versions in (*gnu_families, *_OTHER_FAMILIES):
        for version in versions:
            for version_label in dict.fromkeys([version, version.removesuffix(".0")]):
                for title in (
                    f"{name}, version ",
                    f"{name} v",
                    f"{short_name}v",
                    f"{short_name} ",
                ):
                    yield f"{short_name}-{version}", f"{title}{version_label}"
    for code, (version, scope) in product(_CC_LICENSES, _CC_VERSIONS.items()):
        elements = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        yield f"CC-{code}-{version}", f"CC {code} {version}"
        yield f"CC-{code}-{version}", f"Creative Commons {elements} {version} {scope} License"
    yield "CC0-1.0", "CC0 1.0"


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` pairs for full licence texts, file headers and notices."""
    for license_id, text in _short_licenses().items():
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, f"{title}\n{text}"
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    for short_name, name, versions in _GNU_FAMILIES:
        for version in versions:
            header = _GNU_HEADER.format(name=name, version=version.removesuffix(".0"))
            yield f"{short_name}-{version}-or-later", header
    for license_id in dict(_iter_license_names()):
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    for (license_id, name), *prefix_parts in product(
        _iter_license_names(), _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES
    ):
        yield license_id, " ".join([*prefix_parts, name])
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
