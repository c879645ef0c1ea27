"""Small input tables sampled from edge-case values to combine nulls, ties, duplicates and boundary values.

All data is synthetic, including the email addresses, phone numbers, identity numbers and malformed text.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scoremill import schemas
from scoremill.frames import to_struct_type
from scoremill.functions.identity import IDENTITY_HEADERS
from scoremill.queries.inputs import VIEWERS

Records = list[dict]
ValuePool = Sequence | Callable[[], object]

LARGEST_ID = 2**63 - 1
USER_IDS = [None, -LARGEST_ID - 1, -1, 0, LARGEST_ID, *range(1, 12)]
QUESTION_IDS = [None, -LARGEST_ID - 1, 0, LARGEST_ID, *range(1, 26)]
FLAGS = [None, 0, 0, 0, 1, 1, 1, 2, -1]
ACCESS_FLAGS = [None, False, False, True]
REGIONS = [
    None,
    "",
    "ALL",
    "all",
    "Velmora",
    "Velmora",
    " Velmora ",
    "Velmora\t",
    "Ostrel",
    "Ostrel",
    "Nørd",
]
DEPARTMENTS = [None, "", "ALL", "sales", "Sales", "care"]
DOMAINS = [
    None,
    "",
    " ",
    "optics",
    "optics",
    " Optics ",
    "ÉTUDES",
    "études",
    "law",
    "Ａ",
    "\U0001f600",
]
EMAIL_ADDRESSES = [
    None,
    "",
    "@",
    "nobody",
    "a@x.test",
    " A@X.test ",
    "b@y@z.test",
    "c@",
    "Ünal@x.test",
    "o'neil@x.test",
]
PRINCIPALS = [*VIEWERS, "Analyst@hq.example", "a@x.test", "o'neil@x.test", ""]
MULTILINE_TEXTS = ["two\nlines", "cr\r\nlf", "lone\rcr", "ends\r"]
TEXTS = [
    None,
    "",
    " ",
    "Why?",
    "a, b",
    'say "hi"',
    "back\\",
    '\\"',
    "#1",
    "光は波?",
    *MULTILINE_TEXTS,
]
OPTIONS = [
    *['["a","b","c"]'] * 4,
    ' [ " a " , "\\u00e9\\n", "", "q\\"q" ] ',
    *[
        None,
        "",
        "[]",
        "null",
        '["a",]',
        '["a", 1]',
        '["a", null]',
        "['a']",
        '["a"] x',
        '["a',
        '{"a": "b"}',
        '[["a"]]',
    ],
]
BOUNDARY_TIMESTAMPS = [
    datetime(2025, month, day, tzinfo=UTC) + timedelta(microseconds=offset)
    for month, day in [(3, 31), (4, 6), (4, 7), (4, 15), (5, 10), (5, 12)]
    for offset in (-1, 0)
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    *BOUNDARY_TIMESTAMPS,
]
TABLE_NAMES = [
    "learn_prod.study.dim_user",
    "learn_dev.study.dim_user",
    "learn_prod.study.raw_users",
    "dim-user",
    None,
]
GROUPS = [
    "pii_readers",
    "region_ALL",
    "region_Velmora",
    "region_",
    "region_all",
    *[f"team_{n}" for n in range(12)],
]

ID_CELLS = [
    *"123456",
    " 7 ",
    "+8",
    "-1",
    "007",
    "",
    " ",
    "1.0",
    "x",
    "２",
    "2147483648",
    str(2**63),
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:60:00",
    "2016-12-31 23:59:60",
]
TIMESTAMP_CELLS = [
    "2025-03-01 10:00:00",
    "2025-03-01T09:00:00Z",
    "2025-03-01",
    "",
    *INVALID_TIMESTAMPS,
]
EXPORT_CELLS = {
    "attempt_id": [*ID_CELLS, *map(str, range(1000, 1040))],
    "user_id": ID_CELLS,
    "session_id": TEXTS[1:],
    "mode": ["drill", " Drill", ""],
    "question_id": ID_CELLS,
    "is_correct": ["0", "1", "TRUE", "false", " y ", "No", "2", "skipped", ""],
    "answered_at": TIMESTAMP_CELLS,
    "confidence": ["0.5", "1", "-0.25", "", "1.", "1e3"],
    "note": TEXTS[1:],
}


def _generate_rows(rng: random.Random, num_rows: int, **pools: ValuePool) -> Records:
    return [
        {
            name: pool() if callable(pool) else rng.choice(pool)
            for name, pool in pools.items()
        }
        for _ in range(num_rows)
    ]


def _add_duplicates(rng: random.Random, rows: Records) -> Records:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _assign_unique_ids(
    rng: random.Random, id_column: str, rows: Records, id_type: type = int
) -> Records:
    row_ids = rng.sample(range(len(rows)), len(rows))
    return [
        row | {id_column: id_type(row_id)}
        for row, row_id in zip(rows, row_ids, strict=True)
    ]


def generate_export_csv(rng: random.Random) -> str:
    """Generate a CSV export with a random header, mixing in blank lines and rows with missing or extra fields."""
    columns = rng.sample(list(EXPORT_CELLS), rng.choice([1, 7, 8, 9, 9, 9]))
    records = [[rng.choice([name, name.upper()]) for name in columns]]
    for _ in range(rng.choice([0, 1, 2, 30])):
        cells = [*[rng.choice(EXPORT_CELLS[name]) for name in columns], "surplus"]
        records.append(cells[: rng.choice([0, 1, 3, *[len(columns)] * 8, len(cells)])])

    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    lines = [
        *rng.choice([[], [], [""]]),
        *map(to_csv_line, records),
        *rng.choice([[], [""]]),
    ]
    return "".join(line + rng.choice(line_endings) for line in lines[:-1]) + lines[-1]


def _generate_feeds(rng: random.Random) -> dict[str, Records]:
    pii_numbers = [
        None,
        "",
        "123",
        "1234",
        "+00 (12) 345-67x8",
        "000-00-0000",
        "١٢٣٤٥ 12345\n",
    ]
    attempts = _generate_rows(
        rng,
        500,
        attempt_id=[None, *[7] * 60, LARGEST_ID, *range(400)],
        user_id=[*USER_IDS, 99],
        session_id=[None, "", "s1", "Ａ", "\U0001f600"],
        mode=[None, "", "drill", " Drill"],
        question_id=[*QUESTION_IDS, 99, *[1] * 10],
        is_correct=FLAGS,
        answered_at=TIMESTAMPS,
        delivered_on=[
            date(2025, 3, 31),
            date(2025, 4, 1),
            date(2025, 4, 30),
            date(2025, 5, 1),
        ],
    )
    users = _generate_rows(
        rng,
        24,
        user_id=USER_IDS,
        display_name=TEXTS,
        email=EMAIL_ADDRESSES,
        region=REGIONS,
        department=DEPARTMENTS,
        is_owner=FLAGS,
        backup_email=EMAIL_ADDRESSES,
        phone=pii_numbers,
        ssn=pii_numbers,
    )
    questions = _generate_rows(
        rng,
        50,
        question_id=QUESTION_IDS,
        domain=DOMAINS,
        question=TEXTS,
        options_json=OPTIONS,
        answer=[None, -1, 0, 1, 2, 3, 2**31 - 1],
        explanation=TEXTS,
        concept=[None, "", "lens", " Lens", "tort"],
    )
    access = _generate_rows(
        rng,
        12,
        principal_email=EMAIL_ADDRESSES,
        allowed_region=REGIONS,
        pii_access=FLAGS,
    )
    feeds = {
        "raw_attempts": attempts,
        "raw_users": users,
        "raw_questions": questions,
        "raw_access_control": access,
    }
    return {name: _add_duplicates(rng, rows) for name, rows in feeds.items()}


def _generate_app_tables(rng: random.Random) -> dict[str, Records]:
    def generate_headers() -> list | None:
        names = [*IDENTITY_HEADERS, "X-FORWARDED-USER", None]
        entries = _generate_rows(
            rng, rng.randrange(4), header_name=names, header_value=EMAIL_ADDRESSES
        )
        return rng.choice([None, entries, entries, [None, *entries]])

    session_ids = ["", "s1", "S1", "s1 ", "1:s", *[f"app-{i}" for i in range(6)]]
    submissions = _generate_rows(
        rng,
        200,
        session_id=session_ids,
        slot=range(10),
        question_id=[*QUESTION_IDS, 99],
        selected=[None, -1, 0, 1, 2, 3, 9],
        headers=generate_headers,
        submitted_at=TIMESTAMPS[:5],
    )
    answers = _generate_rows(
        rng,
        150,
        principal=[*EMAIL_ADDRESSES[1:], "app_user", "1"],
        session_id=session_ids,
        mode=["app"],
        question_id=[*QUESTION_IDS, 99],
        domain=DOMAINS,
        is_correct=FLAGS,
        answered_at=TIMESTAMPS,
    )
    paths = [
        "",
        "a.csv",
        "A.csv",
        "_hidden",
        "../up",
        "with space/[x]*.csv",
        "50%.csv.gz",
        *map(str, range(12)),
    ]
    uploads = _generate_rows(
        rng,
        36,
        file_path=paths,
        uploaded_at=BOUNDARY_TIMESTAMPS,
        csv_text=lambda: generate_export_csv(rng) * (rng.random() > 0.1),
    )
    return {
        "app_submissions": _add_duplicates(rng, submissions),
        "app_attempts": _assign_unique_ids(rng, "attempt_id", answers, str),
        "export_files": _assign_unique_ids(rng, "upload_id", uploads),
    }


def _generate_governance_tables(rng: random.Random) -> dict[str, Records]:
    policy = _generate_rows(
        rng,
        24,
        principal=[*PRINCIPALS, None],
        pii_access=ACCESS_FLAGS,
        allowed_region=REGIONS,
        mask_level=[None, "none", "partial", "partial", "full", "None"],
        job_role=[None, "admin", "trainer", "learner", "Admin"],
        department=DEPARTMENTS,
    )
    changes = _generate_rows(
        rng,
        40,
        changed_at=BOUNDARY_TIMESTAMPS,
        change_type=[
            "register",
            "update",
            "update",
            "insert",
            "insert",
            "insert",
            "delete",
            "DELETE",
        ],
        principal=[*PRINCIPALS, "new@x.test"],
        pii_access=ACCESS_FLAGS,
        allowed_region=REGIONS,
    )
    members = _generate_rows(
        rng, 36, group_name=GROUPS, member_name=[*GROUPS, *PRINCIPALS]
    )
    tags = _generate_rows(
        rng,
        120,
        catalog_name=["learn_prod", "learn_prod", "learn_dev"],
        schema_name=["study", "study", "Study"],
        table_name=[
            "raw_users",
            "raw_users",
            "app_attempts",
            "raw_access_control",
            "dim_user",
        ],
        column_name=[
            None,
            "",
            "email",
            "Email",
            "phone",
            "ssn",
            "user_id",
            "region",
            "principal",
            "principal_email",
        ],
        tag_name=[
            "class.email_address",
            "class.phone_number",
            "class.ssn",
            "CLASS.SSN",
            "owner",
        ],
        tag_value=[None, "", "yes"],
    )
    readers = [*PRINCIPALS, "new@x.test", None]
    events = _generate_rows(
        rng,
        200,
        event_time=BOUNDARY_TIMESTAMPS,
        user_identity=[
            None,
            *[{"email": email, "subject_kind": "user"} for email in readers],
        ],
        action_name=[*["getTable"] * 5, "gettable", "listTables"],
        request_params=[
            None,
            *[
                {"full_name_arg": name, "client": None}
                for name in TABLE_NAMES + TABLE_NAMES[:1] * 4
            ],
        ],
    )
    return {
        "access_policy": _add_duplicates(rng, policy),
        "policy_changes": _assign_unique_ids(rng, "change_id", changes),
        "group_members": _add_duplicates(rng, members),
        "tag_assignments": _assign_unique_ids(rng, "assignment_id", tags),
        "audit_log": _add_duplicates(rng, _assign_unique_ids(rng, "event_id", events)),
    }


def generate_edge_case_tables(seed: int) -> dict[str, Records]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = random.Random(seed)
    tables = (
        _generate_feeds(rng)
        | _generate_app_tables(rng)
        | _generate_governance_tables(rng)
    )
    saves = _generate_rows(
        rng, 200, attempt_id=list(map(str, range(170))), saved_at=BOUNDARY_TIMESTAMPS
    )
    privileged = _generate_rows(
        rng,
        14,
        group_name=["everyone", "everyone", "hq_stewards"],
        member_name=GROUPS + PRINCIPALS,
    )
    tags = tables["tag_assignments"]
    pii_tags = [
        tag | {"tag_name": "pii", "assignment_id": -1 - tag["assignment_id"]}
        for tag in tags[:30]
    ]
    return tables | {
        "app_saves": _assign_unique_ids(rng, "save_id", saves),
        "group_members": tables["group_members"] + privileged,
        "tag_assignments": tags + pii_tags,
    }


def write_extracts(output_dir: Path, tables: Mapping[str, Records]) -> str:
    """Write one Parquet extract per table, leaving omitted tables empty. Requires an active Spark session."""
    for name, schema in schemas.BY_TABLE.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(to_struct_type(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write each file as UTF-8 without newline translation, creating directories as needed."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)
