"""Compute percentages from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, try_divide, when


def percentage(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded half up to one decimal place, or null if ``whole`` is 0.

    Rounding uses integer arithmetic because floating-point error can round ties in the wrong direction.
    """
    tenths = call_function("div", part.cast("bigint") * 2000 + whole, whole * 2)
    return when(whole > 0, tenths / 10.0)


def whole_percentage(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` as an integer, rounding half to even: 1 of 8 is 12, 3 of 8 is 38."""
    return bround(try_divide(part * 100, whole)).cast("int")
