"""Compute corpus-wide n-gram counts and return them to the blocks that contain those n-grams.

Each block pre-aggregates its n-grams and sends each distinct one to the shard that owns its hash range. Each shard sums
the counts and returns the totals to each block in request order. Even a very frequent n-gram is sent only once per
block, and the full count table is never held in one place.

N-grams are identified by 64-bit hashes: with ten trillion distinct n-grams, one in two million collides with another.
The high bits of a hash only select its shard, so only the low bits are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from scoremill.llm.word_blocks import Corpus, WordBlock, from_varints, to_varints
from scoremill.llm.workers import (
    Batches,
    concat_bytes,
    map_batches,
    iter_single_row_batches,
    split_bytes,
)
from scoremill.scratch import MaterializedSteps

# A block's distinct hashes in ascending order, and named arrays holding one count per hash.
type Tally = tuple[np.ndarray, dict[str, np.ndarray]]

# Approximate maximum number of n-grams per shard. Determines the shard count and bounds per-task memory.
SHARD_GRAMS = 1_000_000


def count_ngrams(
    steps: MaterializedSteps,
    corpus: Corpus,
    tally: Callable[[WordBlock], Tally],
    count_names: Sequence[str],
    hash_bytes: int = 6,
) -> tuple[DataFrame, dict[str, int]]:
    """Sum the named counts produced by ``tally`` across all blocks.

    Returns a DataFrame of ``totals`` for each ``block_id`` that has n-grams (see :func:`decode_totals`), and the number
    of distinct n-grams with a nonzero count for each name. With ``hash_bytes=6``, one n-gram in 300 million collides
    with another in its shard; with ``hash_bytes=4``, one in four thousand does.
    """
    n_partitions = int(
        corpus.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = corpus.n_words // SHARD_GRAMS + 1
    count_fields = ", ".join(f"{name} binary" for name in count_names)
    distinct_fields = ", ".join(f"distinct_{name} bigint" for name in count_names)
    schema = f"block_id bigint, shard int, hashes binary, {count_fields}"
    requests_df = map_batches(
        corpus.blocks,
        _build_count_requests,
        schema,
        tally=tally,
        n_shards=n_shards,
        hash_bytes=hash_bytes,
    )
    requests_by_shard = requests_df.repartitionById(
        min(n_partitions, n_shards), "shard"
    ).groupBy("shard")
    responses_df = requests_by_shard.applyInArrow(
        lambda requests: _aggregate_count_requests(requests, hash_bytes),
        f"block_id bigint, shard int, {count_fields}, {distinct_fields}",
    )
    block_totals_df = responses_df.groupBy("block_id").agg(
        sort_array(collect_list(struct("shard", *count_names))).alias("totals"),
        *[F.sum(f"distinct_{name}").alias(name) for name in count_names],
    )
    stored_df, metrics = steps.store_measured(
        block_totals_df, bulky=True, **{name: F.sum(name) for name in count_names}
    )
    return stored_df.select("block_id", "totals"), {
        name: metrics[name] or 0 for name in count_names
    }


def decode_totals(totals: pa.ListScalar, name: str) -> np.ndarray:
    """Decode the corpus-wide counts for ``name``, one for each of a block's distinct hashes."""
    if not totals.is_valid:
        return np.zeros(0, np.int64)
    return from_varints(concat_bytes(totals.values.field(name))[0])


def _build_count_requests(
    batches: Batches,
    tally: Callable[[WordBlock], Tally],
    n_shards: int,
    hash_bytes: int,
) -> Batches:
    for row in iter_single_row_batches(batches):
        hashes, counts = tally(WordBlock.from_row(row))
        shard_ids = (
            (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).astype(np.int32)
        boundaries = np.append(
            np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(hashes)
        )
        low_bytes = (
            hashes.astype("<u8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, :hash_bytes]
        )
        columns = {
            "block_id": np.full(
                len(boundaries) - 1, row["block_id"][0].as_py(), np.int64
            ),
            "shard": shard_ids[boundaries[:-1]],
            "hashes": split_bytes(low_bytes.ravel(), hash_bytes * boundaries),
        }
        yield pa.record_batch(
            columns
            | {
                name: _split_into_packets(values, boundaries)
                for name, values in counts.items()
            }
        )


def _aggregate_count_requests(requests: pa.Table, hash_bytes: int) -> pa.Table:
    low_bytes, offsets = concat_bytes(requests["hashes"])
    hashes = (
        np.pad(low_bytes.reshape(-1, hash_bytes), [(0, 0), (0, 8 - hash_bytes)])
        .ravel()
        .view("<u8")
    )
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    columns = {"block_id": requests["block_id"], "shard": requests["shard"]}
    for name in requests.drop_columns(["block_id", "shard", "hashes"]).column_names:
        totals = np.zeros(len(unique_hashes), np.int64)
        np.add.at(totals, inverse, from_varints(concat_bytes(requests[name])[0]))
        columns[name] = _split_into_packets(totals[inverse], offsets // hash_bytes)
        columns[f"distinct_{name}"] = np.pad(
            [np.count_nonzero(totals)], (0, len(requests) - 1)
        )
    return pa.table(columns)


def _split_into_packets(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    data, offsets = to_varints(values)
    return split_bytes(data, offsets[boundaries])
