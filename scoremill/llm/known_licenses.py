"""The default licence catalogue, keyed by SPDX identifier and used when the caller does not provide one."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from scoremill.frames import create_small_df

# Standard texts of the short licences, without their copyright lines.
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

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Standard file headers for the long licences.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = [
    ("MIT", MIT),
    ("BSD-2-Clause", f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS}\n\n{BSD_NO_ENDORSEMENT}\n\n{BSD_DISCLAIMER}"),
    ("ISC", ISC),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", APACHE_HEADER.split("\n\n")[0]),
    (
        "GPL-2.0-or-later",
        GNU_HEADER.format(name="GNU General Public License", version=2),
    ),
    (
        "GPL-3.0-or-later",
        GNU_HEADER.format(name="GNU General Public License", version=3),
    ),
    (
        "LGPL-3.0-or-later",
        GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    ),
    (
        "AGPL-3.0-or-later",
        GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    ),
    ("MPL-2.0", MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# Licence names as they appear in titles and one-line notices.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "GPL-2.0-only": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0-only": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
} | {
    f"CC-{terms}-4.0": [
        f"CC {terms} 4.0",
        f"Creative Commons {'-'.join(map(CREATIVE_COMMONS_TERMS.get, terms.split('-')))} 4.0 International License",
    ]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This file is")
NOTICE_VERBS = ("licensed under", "released under", "distributed under")
ARTICLES = ("", "the", "a")

# Copies of a long licence often omit the "How to apply" appendix, and sometimes the end-of-terms line as well.
OPTIONAL_ENDING = re.compile(
    r"^\s*(?:END OF TERMS AND CONDITIONS|(?:APPENDIX|Appendix|ADDENDUM): How to|How to Apply These Terms)",
    re.MULTILINE,
)


def load_license_texts() -> list[tuple[str, str]]:
    """Load (identifier, text) pairs from ``license_texts``, both in full and truncated at each optional ending.

    Each file is named after its identifier. Additional variants append an underscore and a label.
    """
    license_texts = []
    for file in sorted(
        (files("scoremill.llm") / "license_texts").iterdir(), key=lambda file: file.name
    ):
        identifier, text = file.name.removesuffix(".txt").partition("_")[
            0
        ], file.read_text(encoding="utf-8")
        end_offsets = [match.start() for match in OPTIONAL_ENDING.finditer(text)]
        license_texts += [(identifier, text[:end]) for end in (*end_offsets, len(text))]
    return license_texts


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Build a row for each ``license`` and ``text`` variant: full text, titled text, notice or SPDX tag."""
    titled_texts = [
        (identifier, f"{article} {name}\n\n{text}")
        for identifier, text in LICENSE_TEXTS
        for name in LICENSE_NAMES.get(identifier, [])
        for article in ("", "The")
    ]
    notices = [
        (identifier, f"{subject} {verb} {article} {name}")
        for identifier, names in LICENSE_NAMES.items()
        for name in names
        for subject in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
        for article in ARTICLES
    ]
    texts = LICENSE_TEXTS + load_license_texts()
    tags = [
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in dict(texts) | LICENSE_NAMES
    ]
    return create_small_df(
        spark, texts + titled_texts + notices + tags, "license string, text string"
    )
