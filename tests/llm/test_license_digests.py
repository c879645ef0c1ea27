"""Tests that licence detection ignores formatting but rejects altered wording."""

from __future__ import annotations

import hashlib
import textwrap
from importlib.resources import files

from scoremill.llm import known_licenses as known
from scoremill.llm.license_digests import scan_licenses
from tests.llm.corpus import edge_case_documents, random_text
from tests.rows import to_multiset

BSD = f"{known.BSD_CONDITIONS}\n\n{known.BSD_NO_ENDORSEMENT}\n\n{known.BSD_DISCLAIMER}"
OLDER_BSD = BSD.replace("HOLDER", "OWNER").replace("2. ", "* ")
# The copyright holders in these notices are fictional.
CASES = [
    (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Ann Example\r\n\r\n{known.MIT.upper()}",
        "MIT",
        True,
    ),
    (
        textwrap.fill(
            known.MIT.replace(" and ", " & ").replace('"', "“"),
            18,
            break_long_words=False,
        ),
        "MIT",
        True,
    ),
    (f"# © 2001 Example\n# All rights reserved.\n{OLDER_BSD}", "BSD-3-Clause", True),
    (known.MIT.replace("free of charge", "for a fee"), None, False),
    (
        f"/*\n{textwrap.indent(known.APACHE_HEADER, ' * ', lambda _: True)}\n */\nint x;",
        "Apache-2.0",
        False,
    ),
    (
        f"{random_text(1, 40)}\nLicensed under CC BY-NC 4.0.\nreleased under the MIT licence",
        "CC-BY-NC-4.0,MIT",
        False,
    ),
    ("This is not released under the MIT License.", None, False),
    ("Copyright 2020 Nobody", None, False),
]


def test_detects_known_license_variants(table):
    result_df = scan_licenses(
        table([(n, text, "web") for n, (text, _, _) in enumerate(CASES)])
    )
    expected = [
        (n, names is not None, names, is_license_text)
        for n, (_, names, is_license_text) in enumerate(CASES)
    ]
    assert to_multiset(result_df.drop("digest")) == to_multiset(expected)


def test_detects_long_licenses_as_whole_documents(table):
    names = "Apache-2.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only MPL-2.0 CC0-1.0 CC-BY-SA-4.0".split()
    texts = {
        name: (files("scoremill.llm") / f"license_texts/{name}.txt").read_text("utf-8")
        for name in names
    }
    apache = texts["Apache-2.0"]
    end_marker = "END OF TERMS AND CONDITIONS"
    # The copyright holder and the altered wording are fictional.
    cases = [
        *texts.items(),
        (
            "Apache-2.0",
            apache.replace(
                "[yyyy] [name of copyright owner]", "2019 Ann Example"
            ).replace("\n", "\r\n"),
        ),
        ("Apache-2.0", apache.partition(end_marker)[0]),
        ("Apache-2.0", apache.partition(end_marker)[0] + end_marker),
        ("GPL-3.0-only", texts["GPL-3.0-only"].partition(end_marker)[0] + end_marker),
        (None, texts["LGPL-3.0-only"].replace("You may", "You may not")),
    ]
    docs_df = table([(n, text, "web") for n, (_, text) in enumerate(cases)])
    for (name, _), row in zip(
        cases, scan_licenses(docs_df).orderBy("doc_id").collect(), strict=True
    ):
        assert row.is_license_text == row.has_license == (name is not None)
        assert name is None or name in row.licenses.split(",")


def test_custom_catalogue_and_edge_case_rows(table):
    entries = [
        ("A", "one"),
        ("B", "One."),
        ("B", "One."),
        ("Empty", ""),
        ("Null", None),
        (None, random_text(9007, 40)),
    ]
    result_df = scan_licenses(
        table(edge_case_documents()), table(entries, "license string, text string")
    )
    assert to_multiset(result_df.select("doc_id", "licenses")) == to_multiset(
        (doc_id, "A,B" if text in ("one", "ONE") else None)
        for doc_id, text, _ in edge_case_documents()
    )
    assert (
        result_df.filter("doc_id = 9004").first().digest
        == hashlib.sha256(b"one").hexdigest()
    )


def test_empty_table(table):
    assert not to_multiset(scan_licenses(table([])))
