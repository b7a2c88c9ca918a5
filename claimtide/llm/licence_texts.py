"""Reference licence texts and digests for licence detection, keyed by SPDX identifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from claimtide.llm.licences import compute_licence_digests

# One-line notices have the form "<subject> <verb> under <common licence name>".
_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "This content is",
    "Text is",
)
_VERBS = ("licensed", "released", "distributed", "published", "available")
_LICENCE_NAMES = {
    "MIT": ("MIT", "the MIT License"),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "Apache-2.0": (
        "Apache 2.0",
        "the Apache License 2.0",
        "the Apache License, Version 2.0",
    ),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ),
    "GPL-2.0-only": ("GPLv2", "the GNU General Public License, version 2"),
    "GPL-3.0-only": ("GPLv3", "the GNU General Public License, version 3"),
    "LGPL-3.0-only": ("LGPLv3", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0-only": ("AGPLv3", "the GNU Affero General Public License, version 3"),
    "CC0-1.0": ("CC0", "CC0 1.0"),
    "Unlicense": ("the Unlicense",),
    **{
        f"CC-{terms}-{version}": (f"CC {terms} {version}",)
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}

# Standard texts of the short licences, and the standard header notices of the long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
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
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = _BSD_TEMPLATE.format(third_clause="")
BSD_3_CLAUSE = _BSD_TEMPLATE.format(
    third_clause="""3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
)

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_LICENCE_TEXTS = (
    ("MIT", MIT, ("MIT License", "The MIT License", "The MIT License (MIT)")),
    ("ISC", ISC, ("ISC License",)),
    ("ISC", ISC.replace("and/or", "and"), ("ISC License",)),
    ("BSD-2-Clause", BSD_2_CLAUSE, ("BSD 2-Clause License",)),
    ("BSD-3-Clause", BSD_3_CLAUSE, ("BSD 3-Clause License",)),
    ("Apache-2.0", APACHE_NOTICE, ()),
    ("MPL-2.0", MOZILLA_NOTICE, ()),
    ("LicenseRef-all-rights-reserved", "All rights reserved.", ()),
)

# Precomputed digests of the long licences as published. Apache also has variants without the appendix and
# without the end-of-terms line. These must be recomputed whenever the canonicalization changes.
_LONG_LICENCE_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("Apache-2.0", "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    ("CC0-1.0", "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a"),
    (
        "GFDL-1.2-only",
        "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552",
    ),
    (
        "GFDL-1.3-only",
        "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff",
    ),
    (
        "GPL-2.0-only",
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
    ),
    (
        "GPL-3.0-only",
        "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
    ),
    (
        "LGPL-2.1-only",
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141"),
    ("MPL-2.0", "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363"),
)


def build_standard_digests(spark: SparkSession) -> DataFrame:
    """Build ``licence`` and ``digest`` rows for common licences, their headers, SPDX tags and one-line notices."""
    rows = [
        (licence, f"{title}\n{text}")
        for licence, text, titles in _LICENCE_TEXTS
        for title in ("", *titles)
    ]
    for licence, names in _LICENCE_NAMES.items():
        rows.append((licence, f"SPDX-License-Identifier: {licence}"))
        rows += [
            (licence, f"{subject} {verb} under {name}")
            for subject in _SUBJECTS
            for verb in _VERBS
            for name in names
        ]
    digests_df = compute_licence_digests(
        spark.createDataFrame(pa.table(list(zip(*rows)), names=["licence", "text"]))
    )
    return digests_df.union(
        spark.createDataFrame(
            pa.table(list(zip(*_LONG_LICENCE_DIGESTS)), names=digests_df.columns)
        )
    )


def read_licences(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Read ``licence`` and ``text`` from a directory with one ``<identifier>.txt`` per licence (the SPDX layout)."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return spark.read.text(licence_dir, wholetext=True).select(
        licence_id.alias("licence"), col("value").alias("text")
    )
