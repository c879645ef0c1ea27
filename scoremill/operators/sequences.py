"""Running aggregates over ordered groups, including skewed groups too large for one task.

A standard window processes each group in a single task, so it is only used directly for non-skewed groups. Hot groups
are range-partitioned by their sort order; each range is computed independently and then combined with the aggregates
of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from scoremill.frames import create_small_df
from scoremill.operators.joins import join_null_safe
from scoremill.scratch import materialize

HOT_GROUP_ROWS = 200_000
# Expected number of rows sampled from a group of HOT_GROUP_ROWS rows during skew detection.
SAMPLED_ROWS_PER_HOT_GROUP = 100
# Caps the broadcast size. Any group past the cap holds under 0.001% of the rows and uses the standard window.
MAX_HOT_GROUPS = 100_000
NUMBERING_BUCKETS = 4096


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_GROUP_ROWS
) -> DataFrame | None:
    """Return the keys with approximately ``min_rows`` rows or more, or None if there are none.

    This only affects the execution strategy, never the output, so a sample of uncleaned rows is sufficient.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / min_rows)
    key_columns = rows.select(*keys)
    sizes = key_columns.sample(fraction, seed=0).groupBy(*keys).count()
    largest = (
        sizes.filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_GROUPS)
    )
    hot_keys = largest.select(*keys).collect()
    return (
        create_small_df(rows.sparkSession, hot_keys, key_columns.schema)
        if hot_keys
        else None
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class LookBack:
    """Running aggregates over the preceding rows of each group, excluding the current row.

    ``order`` sorts ascending with nulls first. ``sums`` maps output names to expressions to sum (0 for the first row);
    ``latest`` maps output names to expressions whose last non-null value is carried forward.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sums: Mapping[str, Column] = field(default_factory=dict)
    latest: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, rows: DataFrame, hot_groups: DataFrame | None) -> DataFrame:
        """Add the running aggregate columns to ``rows``; ``hot_groups`` comes from :func:`find_hot_groups`."""
        if hot_groups is None:
            return self._in_one_window(rows)
        regular_rows = join_null_safe(
            rows, broadcast(hot_groups), self.keys, "left_anti"
        )
        hot_rows = join_null_safe(rows, broadcast(hot_groups), self.keys, "left_semi")
        return self._in_one_window(regular_rows).unionByName(self.in_ranges(hot_rows))

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Add the same columns as :meth:`apply`, treating every group as hot."""
        # Spark samples the range boundaries, so materialize once to give both consumers the same partitions.
        repartitioned = rows.repartitionByRange(*self.keys, *self.order)
        with_range_id = materialize(
            repartitioned.withColumn("_range", spark_partition_id())
        )
        range_keys = [*self.keys, "_range"]
        partial_aggs = LookBack(
            range_keys, self.order, self.sums, self.latest
        )._in_one_window(with_range_id)
        joined = join_null_safe(
            partial_aggs, self._carried_into_ranges(with_range_id), range_keys
        )
        prefix_aggs = col("_carried")
        sums = {name: col(name) + prefix_aggs[name] for name in self.sums}
        latest = {name: coalesce(name, prefix_aggs[name]) for name in self.latest}
        return joined.withColumns(sums | latest).drop("_range", "_carried")

    def _in_one_window(self, rows: DataFrame) -> DataFrame:
        window = _preceding_rows_window(self.keys, self.order)
        sums = {
            name: coalesce(F.sum(value).over(window), lit(0))
            for name, value in self.sums.items()
        }
        latest = {
            name: last(value, ignorenulls=True).over(window)
            for name, value in self.latest.items()
        }
        return rows.withColumns(sums | latest)

    def _carried_into_ranges(self, with_range_id: DataFrame) -> DataFrame:
        sort_key = struct(*self.order)
        range_aggs = with_range_id.groupBy(*self.keys, "_range").agg(
            *[F.sum(value).alias(name) for name, value in self.sums.items()],
            *[
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in self.latest.items()
            ],
        )
        range_lookback = LookBack(
            self.keys,
            ["_range"],
            sums={name: col(name) for name in self.sums},
            latest={name: col(name) for name in self.latest},
        )
        prefix_aggs = struct(*self.sums, *self.latest).alias("_carried")
        return range_lookback._in_one_window(range_aggs).select(
            *self.keys, "_range", prefix_aggs
        )


def number_distinct(
    rows: DataFrame, column: str, index_column: str
) -> tuple[DataFrame, int]:
    """Return a column's distinct values with contiguous zero-based indexes, along with the distinct count.

    Values are numbered within a fixed number of hash buckets, each offset by the total size of the preceding buckets.
    This avoids a single-partition window and makes the indexes independent of input order and partitioning.
    """
    bucket = pmod(xxhash64(column), lit(NUMBERING_BUCKETS)).alias("_bucket")
    values = rows.select(column).distinct().select(column, bucket)
    sizes = sorted(values.groupBy("_bucket").count().collect())
    *starts, total = accumulate((size for _, size in sizes), initial=0)
    bucket_starts = [
        (bucket_id, start) for (bucket_id, _), start in zip(sizes, starts, strict=True)
    ]
    offsets = create_small_df(
        rows.sparkSession, bucket_starts, "_bucket bigint, _start bigint"
    )
    local_index = row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    indexed = values.join(broadcast(offsets), "_bucket").select(
        column, (col("_start") + local_index).alias(index_column)
    )
    return indexed, total
