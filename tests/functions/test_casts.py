"""Tests for casting and type inference. All malformed values are synthetic."""

from datetime import UTC, date, datetime

from scoremill.functions import casts, inference
from scoremill.functions.times import utc_date
from tests.awkward import INVALID_TIMESTAMPS
from tests.rows import records

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
NARROWEST_TYPES = {
    "0": "int",
    "-2147483648": "int",
    "2147483647": "int",
    "2147483648": "bigint",
    "-2147483649": "bigint",
    "-9223372036854775808": "bigint",
    "9223372036854775808": "double",
    "-0.50": "double",
    "2024-02-29 23:59:59": "timestamp",
    "2024-02-29": "date",
    "true": "boolean",
    "FALSE": "boolean",
}
MALFORMED_TIMESTAMPS = [
    "2025-02-29",
    "0000-01-01",
    "2025-03-01T12:00:00",
    *INVALID_TIMESTAMPS,
]
STRING_ONLY_VALUES = [
    "+1",
    " 1",
    "1 ",
    "1.",
    ".5",
    "-",
    "1-1",
    "--1",
    "1e3",
    "NaN",
    "２",
    "yes",
    *MALFORMED_TIMESTAMPS,
]


def _make_type_inferrer(lossless):
    return lambda col: inference.narrowest_type(
        inference.fitting_types(col, lossless), list(inference.TYPE_BITS)
    )


def test_strict_id_accepts_only_ascii_64_bit_integers(assert_maps):
    valid = {"7": 7, "+007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    assert_maps(
        casts.strict_id,
        valid | dict.fromkeys([str(2**63), "1.0", "1\n", "\t1", "２", "", None]),
    )


def test_strict_flag_accepts_only_known_boolean_strings(assert_maps):
    assert_maps(
        casts.strict_flag,
        {"1": True, "Y": True, "TRUE": True, "no": False, "2": None, "skipped": None},
    )


def test_strict_instant_accepts_only_valid_utc_timestamps(assert_maps):
    valid = dict.fromkeys(
        ["2025-03-01 12:00:00", "2025-03-01T12:00:00", "2025-03-01T12:00:00Z"], NOON
    )
    invalid = [*INVALID_TIMESTAMPS, "2025-03-01", "2025-03-01 12:00:00+01:00"]
    assert_maps(casts.strict_instant, valid | dict.fromkeys(invalid))


def test_utc_date_uses_utc_day_boundary(assert_maps):
    end_of_day_timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    assert_maps(
        utc_date,
        {ts: date(ts.year, 12, 31) for ts in end_of_day_timestamps},
        "timestamp",
    )


def test_conform_to_schema_casts_valid_values_and_adds_missing_columns(frame):
    raw_df = frame(
        "id string, flag string, at string",
        ("1", "2", "2025-03-01 12:00:00"),
        ("x", "0", "2025-03-01 13:00:00+01:00"),
        (None, "maybe", "soon"),
    )
    result_df = casts.conform_to_schema(
        raw_df, {"id": "bigint", "flag": "boolean", "at": "timestamp", "mode": "string"}
    )
    assert [tuple(row.values()) for row in records(result_df)] == [
        (1, True, NOON, None),
        (None, False, NOON, None),
        (None, None, None, None),
    ]


def test_infers_narrowest_compatible_type(assert_maps):
    lossy_cases = {
        "007": "int",
        "0" * 30 + "7": "int",
        "0" * 30 + "5000000000": "bigint",
        "1" * 25: "double",
    }
    assert_maps(
        _make_type_inferrer(lossless=False),
        NARROWEST_TYPES | dict.fromkeys(STRING_ONLY_VALUES, "string") | lossy_cases,
    )


def test_lossless_inference_keeps_zero_padded_and_oversized_integers_as_strings(
    assert_maps,
):
    string_values = ["007", str(2**63), "1" * 25, *STRING_ONLY_VALUES]
    assert_maps(
        _make_type_inferrer(lossless=True),
        NARROWEST_TYPES | dict.fromkeys(string_values, "string"),
    )
