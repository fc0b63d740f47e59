"""Built-in catalog of license texts and notices, keyed by SPDX identifier."""

from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.runtime.literals import create_literal_df

CATALOG_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("license_id", "terms", "text")]
)

# License categories, ordered from most to least permissive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each SPDX identifier to its terms and the aliases used in license notices.
_LICENSES = {
    "0BSD": ("permissive", ["Zero-Clause BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", []),
    "Zlib": ("permissive", []),
    "MPL-2.0": ("copyleft", ["Mozilla Public License 2.0"]),
    "GPL-1.0": ("copyleft", ["GNU GPL 1", "GNU General Public License 1"]),
    "GPL-2.0": ("copyleft", ["GNU GPL 2", "GNU General Public License 2"]),
    "GPL-3.0": ("copyleft", ["GNU GPL 3", "GNU General Public License 3"]),
    "LGPL-2.0": ("copyleft", ["GNU LGPL 2", "GNU Library General Public License 2"]),
    "LGPL-2.1": ("copyleft", ["GNU LGPL 2.1", "GNU Lesser General Public License 2.1"]),
    "LGPL-3.0": ("copyleft", ["GNU LGPL 3", "GNU Lesser General Public License 3"]),
    "AGPL-3.0": ("copyleft", ["GNU AGPL 3", "GNU Affero General Public License 3"]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
}
# Creative Commons license elements, and the terms of each combination.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# The parts of a one-line notice, such as "This work is" "licensed under" "the MIT License".
_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("work", "project", "software", "file", "code")),
]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_OBJECTS = ["{}", "the {}", "the {} License", "a {} License", "the terms of the {}"]

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted{}.
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE.
"""
# The published texts of the short licenses, and the standard file headers of two long ones.
FULL_TEXTS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    """,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_ENDORSEMENT_CLAUSE + _BSD_DISCLAIMER,
    "0BSD": _ISC.format(""),
    "ISC": _ISC.format(
        ", provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.
    """,
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
    """,
}
# The appendix after this marker only explains how to apply the license and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_long_license_texts() -> dict[str, str]:
    """Load the published texts of the long licenses from package files named by identifier."""
    return {
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in (files(__package__) / "license_texts").iterdir()
        if path.name.endswith(".txt")
    }


def _named_licenses() -> dict[str, tuple[str, list[str]]]:
    licenses = dict(_LICENSES)
    for code, terms in _CC_TERMS.items():
        name = "Creative Commons " + "-".join(
            _CC_ELEMENTS[part] for part in code.split("-")
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            aliases = [f"{name} {version}", f"{name} {version} {jurisdiction}"]
            licenses[f"CC-{code}-{version}"] = (terms, aliases)
    return licenses


def known_licenses(spark: SparkSession) -> DataFrame:
    """Build the default catalog, with columns ``license_id``, ``terms`` and ``text``.

    It contains one-line notices and full license texts, including variants with a title.
    """
    rows = [("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved.")]
    long_texts = load_long_license_texts()
    for license_id, (terms, aliases) in _named_licenses().items():
        texts = [f"SPDX-License-Identifier: {license_id}"]
        for name in (license_id, *aliases):
            notices = product(
                _SUBJECTS, _VERBS, (template.format(name) for template in _OBJECTS)
            )
            texts += [f"License: {name}", *map(" ".join, notices)]
        if license_id in FULL_TEXTS:
            titles = ("", "{0} License", "The {0} License", "The {0} License ({0})")
            texts += [
                title.format(license_id) + FULL_TEXTS[license_id] for title in titles
            ]
        if license_id in long_texts:
            body, end_marker, appendix = long_texts[license_id].partition(_END_OF_TERMS)
            texts += sorted({body, body + end_marker, body + end_marker + appendix})
        rows += [(license_id, terms, text) for text in texts]
    return create_literal_df(spark, rows, CATALOG_SCHEMA)
