"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots with equal word counts. Each source owns a share of the unit interval, and slot ``i`` is
assigned to the source whose share contains the point ``i / golden ratio mod 1``. This keeps each source within a few
slots of its share in every contiguous range of the mix, not just overall. The k-th slot of a source holds the k-th
block of that source's shuffled documents.

On its own, this schedule would miss a source's quota by a few blocks and often omit rare sources. A slot is therefore
skipped if its source has less than one block of quota left, and any quota remaining after the last point is appended
in trailing slots, where each source's final slot may be partial. Block size thus affects only the order of the words.

Ranks and cumulative sums are range-partitioned, so they scale to any number of sources and to heavily skewed ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    signum,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from scoremill.llm.columns import pack_row, row_key, unpack_rows, word_count
from scoremill.operators.joins import join_lookup, join_null_safe
from scoremill.operators.sequences import LookBack
from scoremill.scratch import materialize, materialize_with_metrics

INVERSE_GOLDEN_RATIO = Decimal("0.618033988749894848")
# Fixed-point scale for shares. Integer widths cover the interval without rounding gaps.
INTERVAL_PARTS = 2**44
MIN_CELLS = 4096
# Default block size in words, reduced if the mix would otherwise have fewer than MIN_SLOTS slots.
BLOCK_WORDS = 1024
MIN_SLOTS = 65_536


@dataclass(frozen=True)
class MixPlan:
    """Slot assignments and per-document statistics for a mix.

    ``pieces`` lists the document spans in each ``slot``: ``n_words`` words from ``first_word``, placed at ``offset``.

    ``documents`` has one row per input row with its ``size`` and ``source_size``, its source's ``target``, the number
    of words ``taken`` from it, and ``copies``, the number of epochs that use at least half of it. The words taken from
    a source sum to its target rounded to the nearest word, with a minimum of one if the target is positive.
    """

    pieces: DataFrame
    documents: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("missing", isnull("source"))
    ranked = LookBack([], ["missing", "source"], sums={"rank": lit(1)}).in_ranges(
        sources
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked.select("source", weights[col("rank") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Schedule ``budget_share`` of the words in ``docs`` according to the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. A null
    source is a separate source, and sources without a positive weight are not sampled. Null and empty texts have size
    0 and are never sampled; a long text spans multiple blocks. Every row is a document, even if its id is null or
    duplicated. Extra columns are ignored, empty input yields an empty mix, and the same ``seed`` yields the same mix.
    """
    word_counts = docs.select(
        row_key("text", "source"), "source", word_count("text").alias("size")
    )
    doc_sizes, corpus_metrics = materialize_with_metrics(
        word_counts.withColumn("row_id", monotonically_increasing_id()),
        words=F.sum("size"),
    )
    targets = _allocate_word_targets(
        doc_sizes, weights, budget_share * (corpus_metrics["words"] or 0), max_epochs
    )
    quota = greatest(F.round("target"), signum("target")).cast("bigint")
    sources, mix_metrics = materialize_with_metrics(
        targets.withColumn("quota", quota), words=F.sum("target")
    )
    mix_words = mix_metrics["words"] or 0.0
    block_words = block_words or min(BLOCK_WORDS, max(1, round(mix_words) // MIN_SLOTS))
    slots = _assign_slots(sources, mix_words, block_words)
    source_docs = join_null_safe(doc_sizes, sources, ["source"])
    pieces = materialize(
        _split_into_blocks(source_docs, max_epochs, block_words, seed).join(
            slots, ["source_id", "block"]
        )
    )

    sampled_counts = pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    documents = join_lookup(source_docs, sampled_counts, ["row_id"], "left").fillna(
        {"taken": 0}
    )
    copies = coalesce(F.round(try_divide("taken", "size")).cast("int"), lit(0)).alias(
        "copies"
    )
    return MixPlan(
        pieces.select(
            "slot", "offset", "source", "doc_id", "epoch", "first_word", "n_words"
        ),
        documents.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            copies,
            "source",
            "key",
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count in the mix, preserving its full text and all columns."""
    copy_counts = (
        mix.documents.filter(col("copies") > 0)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    rows = join_lookup(
        docs.select(row_key("text", "source"), pack_row()), copy_counts, ["key"]
    )
    # Distribute copies round-robin across rows with the same id, text and source.
    key_window = Window.partitionBy("key").orderBy("key")
    row_number = F.row_number().over(key_window)
    n_rows = count("*").over(key_window)
    allocated = rows.select(
        "row",
        floor((col("copies") + n_rows - row_number) / n_rows)
        .cast("int")
        .alias("copies"),
    )
    return unpack_rows(allocated.select("row", explode(array_repeat(lit(0), "copies"))))


def _allocate_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources cover the rest."""
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("row_id").alias("source_id")
    )
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_null_safe(source_totals, positive_weights, ["source"], "left").fillna(
            {"weight": 0}
        )
    )
    capacity = max_epochs * col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= words_per_weight * col("weight")
        n_capped, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                least(capacity.cast("double"), words_per_weight * col("weight")),
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _assign_slots(sources: DataFrame, mix_words: float, block_words: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each source's ``quota``, appending unscheduled blocks at the end."""
    n_points = round(mix_words) // block_words
    ranked = _rank_slots(sources, mix_words, n_points)
    candidates = join_lookup(
        ranked, sources.select("source_id", "quota"), ["source_id"]
    )
    scheduled = materialize(
        candidates.filter((col("block") + 1) * block_words <= col("quota")).drop(
            "quota"
        )
    )

    slot_counts = scheduled.groupBy("source_id").agg(count("*").alias("served"))
    n_scheduled = zeroifnull("served")
    last_block = floor((col("quota") - 1) / block_words)
    under_quota = sources.join(slot_counts, "source_id", "left").filter(
        n_scheduled <= last_block
    )
    unscheduled = under_quota.select(
        "source_id",
        "source",
        posexplode(sequence(n_scheduled, last_block)).alias("turn", "block"),
    )
    trailing = LookBack([], ["turn", "source"], sums={"rank": lit(1)}).in_ranges(
        unscheduled
    )
    return scheduled.unionByName(
        trailing.select("source_id", "block", (col("rank") + n_points).alias("slot"))
    )


def _rank_slots(sources: DataFrame, mix_words: float, n_slots: int) -> DataFrame:
    """Map each ``slot`` to the ``source_id`` whose share contains its point, ranked within the source as ``block``."""
    width = F.round(col("target") * (INTERVAL_PARTS / max(round(mix_words), 1))).cast(
        "bigint"
    )
    widths = sources.select("source", "source_id", width.alias("width")).filter(
        col("width") > 0
    )
    intervals = LookBack([], ["source"], sums={"low": col("width")}).in_ranges(widths)
    n_sources, total_width = widths.select(
        count("*"), coalesce(F.sum("width"), lit(1))
    ).first()

    # Bin points and intervals into equal-width cells to turn the range join into an evenly distributed equi-join.
    cell_width = total_width // max(n_sources, MIN_CELLS) + 1
    low = col("low")
    high = col("low") + col("width") - 1
    cells = intervals.withColumn(
        "cell", explode(sequence(floor(low / cell_width), floor(high / cell_width)))
    )
    fraction = (col("id").cast("decimal(19,0)") * lit(INVERSE_GOLDEN_RATIO)) % 1
    point = floor(fraction * lit(Decimal(total_width))).cast("bigint")
    points = sources.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    joined = points.withColumn("cell", floor(col("point") / cell_width)).join(
        cells, "cell"
    )
    slots = joined.filter(col("point").between(low, high)).select("source_id", "slot")
    return LookBack(["source_id"], ["slot"], sums={"block": lit(1)}).in_ranges(slots)


def _split_into_blocks(
    source_docs: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents up to its quota, reshuffling every epoch, and split them into blocks."""
    size = col("size")
    start = col("start")
    quota = col("quota")
    epoch = explode(lit(list(range(max_epochs)))).alias("epoch")
    doc_epochs = source_docs.filter((size > 0) & (quota > 0)).select(
        "source_id", "source", "key", "row_id", "size", "quota", epoch
    )
    shuffled = doc_epochs.withColumn("draw", xxhash64("key", "epoch", lit(seed)))
    doc_offsets = LookBack(
        ["source_id"], ["epoch", "draw", "row_id"], sums={"start": size}
    ).in_ranges(shuffled)
    stop = least(start + size, quota)
    spanned_blocks = sequence(
        floor(start / block_words), floor((stop - 1) / block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_end = least(stop, block_start + block_words)
    within_quota = doc_offsets.filter(start < quota)
    return within_quota.withColumn("block", explode(spanned_blocks)).select(
        "source_id",
        "block",
        "source",
        "row_id",
        "key.doc_id",
        "epoch",
        (span_start - block_start).alias("offset"),
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )
