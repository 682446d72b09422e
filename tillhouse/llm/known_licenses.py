"""Built-in license texts and notices that the license scan uses by default."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal

# Published texts of short licenses and standard headers, by SPDX identifier.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(_ISC_CONDITION),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
}

# Output of `compute_license_digests` for the published texts of long licenses, by SPDX identifier.
# Those with an appendix after "END OF TERMS AND CONDITIONS" have two digests, as many copies omit it.
LICENSE_DIGESTS = (
    ("Apache-2.0", "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589"),
    ("Apache-2.0", "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188"),
    ("GFDL-1.2", "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de"),
    ("GFDL-1.3", "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723"),
    ("GPL-1.0", "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49"),
    ("GPL-1.0", "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1"),
    ("GPL-2.0", "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f"),
    ("GPL-2.0", "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119"),
    ("GPL-3.0", "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42"),
    ("GPL-3.0", "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64"),
    ("LGPL-2.0", "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93"),
    ("LGPL-2.0", "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62"),
    ("LGPL-2.1", "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"),
    ("LGPL-2.1", "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "6a2e5fe9aa888137ba68880094f7658663599c6ecb33780114819b143a4e6829"),
    ("MPL-2.0", "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200"),
)

# Full license names as used in notices and titles, by SPDX identifier.
LICENSE_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}

# Prefixes of one-line license notices.
NOTICE_OPENINGS = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
)


def _iter_license_variants() -> Iterator[tuple[str, str]]:
    yield from LICENSE_TEXTS.items()
    for license_id, name in LICENSE_NAMES.items():
        if license_id in LICENSE_TEXTS:
            yield license_id, f"{name}\n{LICENSE_TEXTS[license_id]}"
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for prefix in NOTICE_OPENINGS:
            for name_variant in (license_id, f"a {name}", f"the {name}"):
                yield license_id, f"{prefix} {name_variant}"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` for common licenses (titled and untitled) and their notices."""
    rows = ", ".join(
        f"({literal(license_id)}, {literal(text)})"
        for license_id, text in _iter_license_variants()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS known(license_id, text)")


def known_digests(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `digest` for common licenses that are too long to embed here."""
    rows = ", ".join(
        f"({literal(license_id)}, {literal(digest)})"
        for license_id, digest in LICENSE_DIGESTS
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS known(license_id, digest)")


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read `license_id` and `text` from a directory of `<license_id>.txt` files, e.g. SPDX's list."""
    return spark.read.text(directory, wholetext=True).selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license_id",
        "value AS text",
    )
