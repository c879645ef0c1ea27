"""Equi-joins for inputs of unknown size and skew."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# Tables up to this estimated size are cheaper to join directly than to prefilter.
SMALL_TABLE_BYTES = 32 * 2**20
# Inputs up to this size are shuffled in full instead of being scanned for duplicate keys first.
SHUFFLED_WHOLE_BYTES = 4 * 2**20
# Approximate number of distinct keys each task counts in memory, and how many of them are sampled beforehand.
KEYS_PER_TASK, PROBES_PER_TASK = 400_000, 20
# Maximum number of keys collected from an incremental batch and pushed down to the scan.
MAX_LISTED_KEYS = 2000
# Maximum number of 64-bit rows in a Bloom filter, which bounds its broadcast size regardless of the key count.
FILTER_CELLS = 2**21
# Limits for broadcasting a lookup of known size: in-memory bytes and fraction of the application's heap.
MAX_BROADCAST_BYTES = 192 * 2**20
MAX_BROADCAST_HEAP_SHARE = 0.1
# Maximum lookup file bytes per shuffle partition for a shuffle hash join, since its hash table cannot spill.
MAX_HASHED_BYTES = 16 * 2**20
_SHUFFLING_STEP = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Distinct|Join|Repartition\w*|Window) ",
    re.MULTILINE,
)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may have hot keys to a lookup that may be too large to broadcast.

    Spark broadcasts the lookup if it is small enough; otherwise adaptive query execution (AQE) splits skewed
    partitions across tasks. That requires both sides to be shuffled for the join itself, which is not the case for a
    lookup just grouped by the same keys. Wrapping the keys in a no-op expression hides that partitioning and keeps
    skew handling available. Scan-only lookups are left unchanged to preserve predicate pushdown on their keys.
    """
    if _SHUFFLING_STEP.search(lookup._jdf.queryExecution().analyzed().toString()):
        lookup = lookup.withColumns({key: greatest(key, key) for key in keys})
    return rows.join(lookup, list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a plan's inputs. Unlike the output estimate, this is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_if_bounded(lookup: DataFrame) -> DataFrame:
    """Measure a lookup and mark it for broadcast if it fits, unless the session has turned broadcasts off.

    Spark judges a few narrow columns by the size of their whole files, and would shuffle a far larger table instead.
    A lookup that is not broadcast is left to :func:`hashed_if_bounded`, so that the larger table need not be sorted.
    """
    threshold = _broadcast_threshold(lookup)
    if threshold < 0 or estimated_bytes(lookup) <= threshold:
        return shuffle_hash_if_bounded(lookup)
    widths = [
        16 + zeroifnull(octet_length(name)) if dtype == "string" else 8
        for name, dtype in lookup.dtypes
    ]
    (size_bytes,) = lookup.select(zeroifnull(F.sum(sum(widths, lit(16))))).first()
    heap_bytes = lookup.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    can_broadcast = size_bytes <= min(
        MAX_BROADCAST_BYTES, heap_bytes * MAX_BROADCAST_HEAP_SHARE
    )
    return broadcast(lookup) if can_broadcast else shuffle_hash_if_bounded(lookup)


def shuffle_hash_if_bounded(lookup: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if the lookup is too large to broadcast but small enough per partition.

    The other side is then streamed instead of sorted, so hot keys need no extra memory.
    """
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        estimated_bytes(lookup) <= _broadcast_threshold(lookup)
        or input_bytes(lookup) > num_partitions * MAX_HASHED_BYTES
    ):
        return lookup
    return lookup.hint("shuffle_hash")


def _bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column, Column]:
    """Build a Bloom filter on ``key`` and return its broadcast DataFrame, join condition and membership predicate."""
    bucket = pmod(xxhash64(key), lit(FILTER_CELLS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom = lookup.groupBy(bucket.alias("_cell")).agg(bit_or(bitmask).alias("_bits"))
    return (
        broadcast(bloom),
        bucket == col("_cell"),
        col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask),
    )


def likely_among(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``lookup``, plus a few false positives, using a Bloom filter to avoid a shuffle."""
    bloom, join_condition, might_contain = _bloom_filter(lookup, key)
    return rows.join(bloom, join_condition & might_contain, "left_semi")


def is_worth_splitting(*tables: DataFrame) -> bool:
    """Return whether the tables are large enough to justify the extra scans in :func:`split_by_key_uniqueness`."""
    return sum(map(input_bytes, tables)) > SHUFFLED_WHOLE_BYTES


def _find_duplicate_keys(all_keys: DataFrame) -> DataFrame:
    """Return the exact set of duplicate keys, scaling the partition count with key cardinality.

    A plain ``groupBy`` would make one task hold all keys of a file split, and then all that compress into a shuffle
    partition, so keys are repartitioned before counting. Only hot keys are pre-aggregated, to avoid sending all their
    rows to one task. A sample determines the partition count and the hot keys; it does not affect the result.
    """
    keys = all_keys.columns
    key_hash = xxhash64(*all_keys.columns)
    sample_counts = (
        all_keys.sample(PROBES_PER_TASK / KEYS_PER_TASK, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    num_distinct, hot_hashes = sample_counts.select(
        count("*"), collect_list(when(col("count") > 1, col("digest")))
    ).first()
    num_partitions = max(
        all_keys.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_distinct / PROBES_PER_TASK),
    )
    subsets = all_keys.filter(~key_hash.isin(hot_hashes)).repartition(
        num_partitions, *keys
    ), all_keys.filter(key_hash.isin(hot_hashes))
    counts = (
        subset.groupBy(*keys).agg(count("*").alias("_rows")) for subset in subsets
    )
    return reduce(DataFrame.union, counts).filter("_rows > 1").drop("_rows")


def split_by_key_uniqueness(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Split each table into rows whose key is unique across all tables and possible duplicates.

    The second part contains every row with a duplicate key, including null keys, plus a few false positives. Only keys
    are shuffled, so when duplicates are rare most rows can skip the downstream window or join. Key types must match.
    """
    key_struct = struct(*keys).alias("_key")
    duplicate_keys = _find_duplicate_keys(
        reduce(DataFrame.union, (rows.select(*keys) for rows in tables))
    )
    bloom, join_condition, might_contain = _bloom_filter(
        duplicate_keys.select(key_struct), "_key"
    )

    def split_table(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined = rows.select("*", key_struct).join(bloom, join_condition, "left")
        return joined.filter(~might_contain).drop(
            "_key", *bloom.columns
        ), joined.filter(might_contain).drop("_key", *bloom.columns)

    return list(map(split_table, tables))


def prefilter_by_keys(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return a superset of the existing rows whose non-null key is in ``incoming``, to avoid shuffling all history.

    Short key lists are pushed down to the scan, where Parquet dictionaries and Bloom filters enable data skipping.
    """
    if estimated_bytes(existing) <= SMALL_TABLE_BYTES:
        return existing
    key_values = [
        value for (value,) in incoming.select(key).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    if len(key_values) <= MAX_LISTED_KEYS:
        return existing.filter(col(key).isin(key_values))
    return likely_among(existing, incoming, key)


def anti_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``lookup``. Null keys never match, so they are kept."""
    return join_lookup(rows, lookup.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``lookup``."""
    return join_lookup(rows, lookup.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )
