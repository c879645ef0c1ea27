"""Cluster rows before writing to enable file skipping on selective reads."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# Target in-memory bytes sorted per task. Rows are several times larger in memory than in Parquet.
SORT_BYTES_PER_RANGE = 128 * 2**20
# Estimated in-memory sizes of a row's header and sort pointers, a fixed-width value, and a short string.
ROW_BYTES, FIXED_BYTES, TEXT_BYTES = 32, 8, 32


def estimate_sort_partitions(rows: DataFrame, count: int) -> int:
    """Estimate how many range partitions are needed to sort ``count`` rows of this schema in memory."""
    fixed_types = (BooleanType, DatetimeType, NumericType)
    row_size = ROW_BYTES + sum(
        FIXED_BYTES if isinstance(field.dataType, fixed_types) else TEXT_BYTES
        for field in rows.schema
    )
    return math.ceil(count * row_size / SORT_BYTES_PER_RANGE)


def clustered(
    rows: DataFrame,
    columns: Sequence[str],
    num_files: int | None = None,
    tie_breaker: Column | None = None,
) -> DataFrame:
    """Range-partition and sort rows by ``columns``, so that Parquet min/max statistics enable file skipping.

    The tie-breaker, by default a row hash, spreads a hot value over adjacent files to avoid skew. It must be
    deterministic across task retries. Without ``num_files``, adaptive query execution sizes the partitions.
    """
    range_keys = [
        *columns,
        xxhash64(*rows.columns) if tie_breaker is None else tie_breaker,
    ]
    partitioned = (
        rows.repartitionByRange(num_files, *range_keys)
        if num_files
        else rows.repartitionByRange(*range_keys)
    )
    return partitioned.sortWithinPartitions(*columns)
