from fractions import Fraction
from math import floor

from pyspark.sql.functions import col

from scoremill.functions.ratios import percentage, whole_percentage
from tests.rows import values

RATIO_CASES = [
    (part, total) for total in (*range(1, 81), 400, 2000) for part in range(total + 1)
]


def _apply_ratio(func, frame, cases):
    return values(
        frame("part bigint, whole bigint", *cases).select(
            func(col("part"), col("whole"))
        )
    )


def test_percentage_rounds_exact_quotient_half_up(frame):
    cases = [*RATIO_CASES, (10**12 - 1, 2 * 10**15), (10**12, 2 * 10**15)]
    expected = [
        floor(Fraction(1000 * part, total) + Fraction(1, 2)) / 10
        for part, total in cases
    ]
    assert _apply_ratio(percentage, frame, cases) == expected


def test_percentage_is_null_for_zero_denominator_or_null_numerator(frame):
    assert _apply_ratio(percentage, frame, [(0, 0), (None, 0), (None, 3)]) == [
        None,
        None,
        None,
    ]


def test_whole_percentage_rounds_half_to_even(frame):
    assert _apply_ratio(whole_percentage, frame, [(1, 8), (3, 8)]) == [12, 38]
    assert _apply_ratio(whole_percentage, frame, RATIO_CASES) == [
        round(Fraction(100 * part, total)) for part, total in RATIO_CASES
    ]
