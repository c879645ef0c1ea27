"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Documents and benchmark items are
joined on their seeds, and each hit is verified against the surrounding words. The masks guarantee a hit for every
overlap within the tolerance (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005).

The corpus is scanned once. Only seeds that pass a fixed-size Bloom filter are shuffled, each with a few words of
context. The filter is first probed with the words at the positions common to all masks, so most positions cost one
short hash and one probe regardless of the number of masks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    upper,
    when,
    xxhash64,
)

from scoremill.llm.columns import null_to_empty, pack_row, row_key, unpack_rows
from scoremill.operators.joins import join_lookup, likely_among
from scoremill.scratch import materialize, temporary_steps

TOKEN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedFamily:
    """Seed ``masks`` that must detect every overlap of ``window`` words with at most ``substitutions`` mismatches."""

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap that differs at positions {mismatches}"
                )

    @property
    def reach(self) -> int:
        """Maximum number of words before a seed at which a window containing it can start."""
        return self.window - min(map(len, self.masks))

    @property
    def core(self) -> str:
        """Intersection of all masks. If it has no hit at a position, no mask does."""
        return "".join(
            "1" if set(bits) == {"1"} else "0"
            for bits in zip(*self.masks, strict=False)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row for each alignment of a document and a benchmark item that contains an overlap.

    ``first_word`` and ``end_word`` span the overlaps in the document, and ``item_word`` is their start position in the
    item. Words are runs of letters and digits, compared case-insensitively. Items shorter than the window must match
    exactly and in full; items shorter than every mask are indistinguishable from chance matches and never reported.
    Null and empty texts never match, ids may be null, duplicate rows are reported once, and extra columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, family).select(
        "key.doc_id", "item_id", "first_word", "end_word", "item_word"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Summarize the :func:`find_overlaps` results for every row of ``docs``, including duplicates."""
    overlaps = _compute_overlaps(docs, benchmark, family)
    summary = overlaps.groupBy("key").agg(
        count("*").alias("n_overlaps"),
        F.max(col("end_word") - col("first_word"))
        .cast("bigint")
        .alias("longest_overlap"),
        F.min("item_id").alias("first_item"),
    )
    flagged = join_lookup(docs.select(row_key("text")), summary, ["key"], "left")
    return flagged.select(
        "key.doc_id",
        isnotnull("n_overlaps").alias("contaminated"),
        "n_overlaps",
        "longest_overlap",
        "first_item",
    ).fillna({"n_overlaps": 0, "longest_overlap": 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_overlaps` detects an overlap, preserving all columns."""
    contaminated_keys = materialize(
        _compute_overlaps(docs, benchmark, family).select("key").distinct()
    )
    return unpack_rows(
        docs.select(row_key("text"), pack_row()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    with temporary_steps(docs.sparkSession) as steps:
        item_seeds = _generate_seeds(
            _explode_positions(benchmark.select("item_id", _hashed_words())), family
        ).select(
            "seed",
            _seed_hash(family.core).alias("core"),
            "item_id",
            col("at").alias("item_at"),
            size("words").alias("item_size"),
            _context_words(family).alias("item_words"),
        )
        item_seeds = steps.store(item_seeds)
        # Core and seed hashes share one Bloom filter, so executors only hold a single broadcast.
        bloom_keys = item_seeds.select(explode(array("core", "seed")).alias("seed"))
        cores = _explode_positions(
            docs.select(row_key("text"), _hashed_words())
        ).withColumn("seed", _seed_hash(family.core))
        candidate_positions = likely_among(cores, bloom_keys, "seed").drop("seed")
        candidates = likely_among(
            _generate_seeds(candidate_positions, family), bloom_keys, "seed"
        )
        hits = candidates.select(
            "seed", "key", "at", _context_words(family).alias("words")
        ).join(item_seeds, "seed")
        spans = _verify_hits(hits, family).groupBy("key", "item_id", "diagonal")
        merged = spans.agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        return materialize(
            merged.withColumn("item_word", col("first_word") - col("diagonal"))
        )


def _hashed_words() -> Column:
    # Uppercasing folds more variants than lowercasing: it also maps the German sharp s to SS.
    tokens = regexp_extract_all(upper(null_to_empty("text")), lit(TOKEN), 0)
    return transform(tokens, lambda token: F.hash(token)).alias("words")


def _word_at_offset(offset: int) -> Column:
    return get("words", col("at") + offset)


def _explode_positions(texts: DataFrame) -> DataFrame:
    return texts.withColumn("at", explode(sequence(lit(0), size("words"))))


def _seed_hash(mask: str) -> Column:
    seed_words = [
        _word_at_offset(offset) for offset, bit in enumerate(mask) if bit == "1"
    ]
    return when(
        col("at") + len(mask) <= size("words"), xxhash64(lit(int(mask, 2)), *seed_words)
    )


def _generate_seeds(positions: DataFrame, family: SeedFamily) -> DataFrame:
    """Explode each position ``at`` into one row per mask that fits within the text."""
    return positions.withColumn(
        "seed", explode(array(*map(_seed_hash, family.masks)))
    ).filter(isnotnull("seed"))


def _context_words(family: SeedFamily) -> Column:
    """Return the words spanned by all windows containing a seed, padded with nulls beyond the text boundaries."""
    return array(*map(_word_at_offset, range(-family.reach, family.window)))


def _verify_hits(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Drop false-positive hits and return the span of every overlap around each remaining hit."""
    word_matches = [
        col("words")[i] == col("item_words")[i]
        for i in range(family.reach + family.window)
    ]
    alignments = hits.select(
        "key",
        "item_id",
        (col("at") - col("item_at")).alias("diagonal"),
        (col("at") - family.reach).alias("origin"),
        least("item_size", lit(family.window)).alias("width"),
        sum(
            is_match.isNotNull().cast("bigint") * 2**i
            for i, is_match in enumerate(word_matches)
        ).alias("aligned"),
        sum(
            is_match.eqNullSafe(False).cast("bigint") * 2**i
            for i, is_match in enumerate(word_matches)
        ).alias("different"),
    )
    max_mismatches = when(
        col("width") == family.window, family.substitutions
    ).otherwise(0)

    def get_overlap_start(shift: int) -> Column:
        window_mask = expr(f"shiftleft(shiftleft(1L, width) - 1, {shift})")
        in_bounds = col("aligned").bitwiseAND(window_mask) == window_mask
        within_tolerance = (
            bit_count(col("different").bitwiseAND(window_mask)) <= max_mismatches
        )
        return when(in_bounds & within_tolerance, col("origin") + shift)

    starts = explode(array(*map(get_overlap_start, range(family.reach + 1))))
    overlaps = alignments.withColumn("first_word", starts).filter(
        isnotnull("first_word")
    )
    return overlaps.withColumn("end_word", col("first_word") + col("width"))
