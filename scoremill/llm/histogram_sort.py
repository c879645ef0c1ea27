"""Split documents into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by text hash and then id hash, which randomises their order and keeps duplicate texts adjacent.
Each pass scans only the keys to count the exact bytes below candidate boundaries (probes), and adds finer probes
wherever a splitter is still too far from its target. The documents themselves are shuffled only once.

Each shard is sorted in several partitions with their own splitters, so no task has to process a whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from scoremill.llm.columns import let, null_to_empty, pack_row, unpack_rows
from scoremill.scratch import temporary_steps

# A sort key is (text hash, id hash), each in the range [0, HASH_SPACE_SIZE).
type Key = tuple[int, int]
HASH_SPACE_SIZE = 2**63
# New probes per pass, divided among the ranges that are still too coarse. Only their aggregates are collected.
PROBES_PER_PASS = 2048
MIN_PROBES_PER_RANGE = 8


@dataclass(frozen=True)
class Splitter:
    """A boundary key with the exact byte and row counts of all smaller keys."""

    key: Key
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class _Range:
    """The key range between two adjacent probes, with the (min, max) text and id hashes of its rows."""

    lower: Splitter
    upper: Splitter
    texts: tuple[int, int]
    ids: tuple[int, int]

    def is_one_text(self) -> bool:
        return self.texts[0] == self.texts[1]

    def is_one_key(self) -> bool:
        return self.is_one_text() and self.ids[0] == self.ids[1]

    def probes(self, count: int) -> set[Key]:
        """Return evenly spaced keys that split the range by text hash, or by id hash if all its texts are the same."""
        min_hash, max_hash = self.ids if self.is_one_text() else self.texts
        split_points = {
            max_hash - (max_hash - min_hash) * step // count for step in range(count)
        }
        return {
            (self.texts[0], point) if self.is_one_text() else (point, 0)
            for point in split_points
        }


def shard_by_bytes(
    docs_df: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (a contiguous index within the shard) to every row.

    Each boundary is off by at most ``tolerance`` of a shard's bytes or half the largest document, whichever is greater.
    Duplicate texts share a shard unless that bound requires splitting them. Rows with the same text and id always stay
    together, in nondeterministic order. Null text is treated as empty, and a null id like any other id. Some shards are
    empty if there are too few rows. Existing columns with the same names as the three new ones are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs_df.sparkSession
    partitions_per_shard = -(
        -int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards
    )
    n_partitions = n_shards * partitions_per_shard
    keyed_df = docs_df.select(
        pack_row(),
        shiftrightunsigned(xxhash64(null_to_empty("text")), 1).alias("text_hash"),
        shiftrightunsigned(xxhash64("doc_id"), 1).alias("id_hash"),
        (octet_length(null_to_empty("text")).cast("bigint") + 1).alias("size"),
    )
    with temporary_steps(spark) as steps:
        keys_df, metrics = steps.store_measured(
            keyed_df.drop("row"), total=F.sum("size"), largest=F.max("size")
        )
        total_bytes = metrics["total"] or 0
        max_doc_bytes = metrics["largest"] or 0
        tolerance_bytes = tolerance * total_bytes / n_shards
        # Find the shard splitters separately so that they do not depend on the number of partitions.
        targets = {
            partition: total_bytes * partition / n_partitions
            for partition in range(1, n_partitions)
            if total_bytes
        }
        shard_targets = [
            target
            for partition, target in targets.items()
            if partition % partitions_per_shard == 0
        ]
        intra_shard_targets = [
            target
            for partition, target in targets.items()
            if partition % partitions_per_shard != 0
        ]
        shard_splitters = find_splitters(
            keys_df,
            shard_targets,
            tolerance_bytes,
            max(tolerance_bytes, max_doc_bytes / 2),
        )
        intra_shard_splitters = find_splitters(
            keys_df,
            intra_shard_targets,
            total_bytes / n_partitions / 4,
            total_bytes / n_partitions / 4,
        )
    all_splitters = sorted(
        shard_splitters + intra_shard_splitters, key=lambda splitter: splitter.key
    )

    assigned_df = keyed_df.withColumns(
        {
            "shard": _find_range_index([s.key for s in shard_splitters]),
            "part": _find_range_index([s.key for s in all_splitters]),
        }
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("part").orderBy("text_hash", "id_hash"))
        - 1
    )
    slot = (
        _range_row_offset("part", all_splitters)
        + index_in_partition
        - _range_row_offset("shard", shard_splitters)
    )
    return unpack_rows(
        assigned_df.repartitionById(n_partitions, "part").withColumn("slot", slot),
        "size",
        "shard",
        "slot",
    )


def write_shards(
    docs_df: DataFrame, folder: str, n_shards: int, tolerance: float = 0.001
) -> None:
    """Write the output of :func:`shard_by_bytes` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_df = shard_by_bytes(docs_df, n_shards, tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_splitters(
    keys_df: DataFrame,
    targets: Sequence[float],
    tolerance_bytes: float,
    duplicate_tolerance_bytes: float,
) -> list[Splitter]:
    """Find a splitter near each cumulative byte count in ``targets``, which must be in ascending order.

    A range is refined until one end is within ``tolerance_bytes`` of the target, or within
    ``duplicate_tolerance_bytes`` if it contains only duplicates of one text.
    """
    probes = {
        (HASH_SPACE_SIZE * step // PROBES_PER_PASS, 0)
        for step in range(1, PROBES_PER_PASS)
    }
    splitters = []
    while targets:
        ranges = _compute_histogram(keys_df, sorted(probes))
        start_offsets = [key_range.lower.bytes_below for key_range in ranges]
        splitters = []
        coarse_ranges = set()
        probes = set()
        for target in targets:
            target_range = ranges[bisect_right(start_offsets, target) - 1]
            lower_error = target - target_range.lower.bytes_below
            upper_error = target_range.upper.bytes_below - target
            splitters.append(
                target_range.lower if lower_error <= upper_error else target_range.upper
            )
            probes |= {target_range.lower.key, target_range.upper.key}
            if (
                min(lower_error, upper_error)
                > (
                    duplicate_tolerance_bytes
                    if target_range.is_one_text()
                    else tolerance_bytes
                )
                and not target_range.is_one_key()
            ):
                coarse_ranges.add(target_range)
        if not coarse_ranges:
            break
        for target_range in coarse_ranges:
            probes |= target_range.probes(
                max(MIN_PROBES_PER_RANGE, PROBES_PER_PASS // len(coarse_ranges))
            )
    return splitters


def _compute_histogram(keys_df: DataFrame, probes: list[Key]) -> list[_Range]:
    histogram_df = keys_df.groupBy(_find_range_index(probes)).agg(
        F.sum("size"),
        F.count("*"),
        F.min("text_hash"),
        F.max("text_hash"),
        F.min("id_hash"),
        F.max("id_hash"),
    )
    edges = [(0, 0), *probes, (HASH_SPACE_SIZE, 0)]
    ranges, bytes_below, rows_below = [], 0, 0
    for (
        range_index,
        n_bytes,
        n_rows,
        min_text_hash,
        max_text_hash,
        min_id_hash,
        max_id_hash,
    ) in sorted(histogram_df.collect()):
        lower = Splitter(edges[range_index], bytes_below, rows_below)
        bytes_below = bytes_below + n_bytes
        rows_below = rows_below + n_rows
        upper = Splitter(edges[range_index + 1], bytes_below, rows_below)
        ranges.append(
            _Range(
                lower, upper, (min_text_hash, max_text_hash), (min_id_hash, max_id_hash)
            )
        )
    return ranges


def _find_range_index(boundaries: Sequence[Key]) -> Column:
    """Count the sorted boundaries at or below the row's key, using binary search over hex-encoded keys."""
    if not boundaries:
        return lit(0)
    hex_key = concat(lpad(F.hex("text_hash"), 16, "0"), lpad(F.hex("id_hash"), 16, "0"))
    hex_boundaries = split(
        lit(
            ",".join(
                f"{text_hash:016X}{id_hash:016X}" for text_hash, id_hash in boundaries
            )
        ),
        ",",
    )
    strides = lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def binary_search(key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(hex_boundaries, index + stride - 1) <= key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(hex_key, binary_search)


def _range_row_offset(range_column: str, splitters: Sequence[Splitter]) -> Column:
    row_offsets = ",".join(["0", *(str(splitter.rows_below) for splitter in splitters)])
    return split(lit(row_offsets), ",").cast("array<bigint>")[col(range_column)]
