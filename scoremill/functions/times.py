"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string without a time zone as UTC; null if invalid."""
    return concat(text, lit("Z")).try_cast("timestamp")


def utc_epoch_day(instant: Column) -> Column:
    """Return the number of days from the Unix epoch to a timestamp's UTC date."""
    return unix_date(utc_date(instant)).cast("bigint")
