"""Built-in license catalog: full texts of short licenses and standard notices for common ones."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
)

# In ascending precedence, for documents that match several. Any license outranks a bare "all rights reserved".
CATEGORIES = (
    "reserved",
    "public_domain",
    "permissive",
    "other",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)

_MIT = """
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
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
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
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
_APACHE_HEADER_END = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

# Full license texts and standard headers, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "MIT": [_MIT],
    "ISC": [_ISC.format(condition=_ISC_CONDITION)],
    "0BSD": [_ISC.format(condition="")],
    "BSD-2-Clause": [_BSD.format(third_clause="")],
    "BSD-3-Clause": [_BSD.format(third_clause=_BSD_THIRD_CLAUSE)],
    "Apache-2.0": [_APACHE_HEADER, _APACHE_HEADER + _APACHE_HEADER_END],
    "GPL-2.0": [_GPL_HEADER.format(version=2)],
    "GPL-3.0": [_GPL_HEADER.format(version=3)],
}

# Components of the prefix that precedes the license name in a notice.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

# Full name and category of each Creative Commons license, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "non_commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non_commercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "non_commercial"),
}


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    """Yield the SPDX identifier, category and aliases of each license."""
    for spdx_id in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause"):
        yield spdx_id, "permissive", []
    yield "Apache-2.0", "permissive", ["Apache License, Version 2.0"]
    yield "MPL-2.0", "copyleft", ["Mozilla Public License, Version 2.0"]
    for variant, version in (
        ("", "2.0"),
        ("", "3.0"),
        ("Lesser", "2.1"),
        ("Lesser", "3.0"),
        ("Affero", "3.0"),
    ):
        spdx_id = f"{variant[:1]}GPL-{version}"
        yield spdx_id, "copyleft", [
            f"GNU {variant} General Public License, version {version}",
            f"GNU {spdx_id}",
        ]
    for abbreviation, (name, category) in _CREATIVE_COMMONS.items():
        yield f"CC-{abbreviation}-4.0", category, [
            f"Creative Commons {name} 4.0 International License"
        ]
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"]
    yield "Unlicense", "public_domain", []


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog as ``(license, category, text)``: a few thousand rows, mostly one-line notices."""

    def build_notices(prefix: Column) -> Column:
        return transform("names", lambda name: concat_ws(" ", prefix, name))

    def build_entry(
        spdx_id: str, category: str, names: list[str], texts: list[str]
    ) -> Column:
        fields = {
            "license": spdx_id,
            "category": category,
            "names": names,
            "wordings": texts,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    entries = [
        build_entry("All-Rights-Reserved", "reserved", [], ["All rights reserved."])
    ]
    for spdx_id, category, aliases in _iter_licenses():
        titles = (
            "",
            f"{spdx_id} License",
            f"The {spdx_id} License",
            f"The {spdx_id} License ({spdx_id})",
        )
        texts = [
            f"SPDX-License-Identifier: {spdx_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        texts += [
            f"{title}\n{text}"
            for text in _LICENSE_TEXTS.get(spdx_id, ())
            for title in titles
        ]
        entries.append(
            build_entry(
                spdx_id, category, [spdx_id, f"{spdx_id} License", *aliases], texts
            )
        )

    licenses_df = spark.range(1, numPartitions=1).select(inline(array(*entries)))
    prefixes = [
        " ".join(words)
        for words in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES)
    ]
    notices = flatten(transform(lit(prefixes), build_notices))
    return licenses_df.select(
        "license", "category", explode(concat("wordings", notices)).alias("text")
    )


def load_licenses_from_files(
    spark: SparkSession, directory: str, category: str = "other"
) -> DataFrame:
    """Read ``(license, category, text)`` from a directory of files named ``<license>`` or ``<license>.txt``."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    texts_df = spark.read.text(directory, wholetext=True)
    return texts_df.select(
        license_name.alias("license"),
        lit(category).alias("category"),
        col("value").alias("text"),
    )
