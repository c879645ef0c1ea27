"""Represent documents as sets of word shingles, sorted by ascending document frequency, with adaptive prefix lengths."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from scoremill.llm.columns import row_key
from scoremill.llm.gram_counts import Tally, count_ngrams, decode_totals
from scoremill.llm.word_blocks import BLOCK_TEXT_BYTES, WordBlock, store_corpus
from scoremill.llm.workers import (
    Batches,
    map_batches,
    lengths_to_offsets,
    iter_single_row_batches,
)
from scoremill.scratch import MaterializedSteps

# Cost model: verifying this many shingles of a candidate pair costs about as much as joining one row.
SHINGLES_PER_JOINED_ROW = 4
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``max_matches`` and ``block_bytes`` only affect performance. ``max_matches`` caps the number of shared prefix
    shingles that a set can require of a candidate.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 8
    block_bytes: int = BLOCK_TEXT_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and max_matches at least 1"
            )


def shingle_sets(
    steps: MaterializedSteps, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build a shingle profile for each row of ``docs``, including its ``key`` and shingle set ``size``.

    Only those two columns apply to sets with too many unique shingles to reach the threshold with any other set. The
    remaining sets also have a ``digest``, ``shared`` (their shared shingles by ascending document frequency),
    ``typical`` (the mean log document frequency of the prefix) and ``matches`` (the required number of prefix matches).

    Equal-sized sets that differ only in their unique shingles have the same overlap with every other set. If they also
    match each other, they get the same digest so that they can be deduplicated to one representative.
    """
    corpus = store_corpus(steps, docs, row_key("text"), similarity.block_bytes)
    # Short hashes are sufficient: an overestimated frequency costs a little time but never causes a missed match.
    count_fn = partial(_count_document_frequencies, width=similarity.shingle_words)
    frequencies, _ = count_ngrams(steps, corpus, count_fn, ["documents"], hash_bytes=4)
    key_type = corpus.blocks.schema["labels"].dataType.elementType.simpleString()
    schema = f"key {key_type}, size bigint, digest binary, shared array<bigint>, typical double, matches bigint"
    return map_batches(
        corpus.blocks.join(frequencies, "block_id", "left"),
        _build_shingle_profiles,
        schema,
        similarity=similarity,
    )


def choose_min_cost_match_counts(
    posting_sizes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    min_overlaps: np.ndarray,
    max_matches: int,
) -> np.ndarray:
    """Return the match count that minimizes each set's combined prefix join and candidate verification cost.

    ``posting_sizes`` holds the number of other documents containing each shingle, concatenated across sets. Each extra
    match adds one posting list to the join. A candidate must appear in ``m`` lists, so the number of candidates is at
    most ``1/m`` of the number of postings.
    """
    match_counts = np.arange(1, max_matches + 1)
    prefix_sizes = np.minimum(
        (sizes - min_overlaps)[:, None] + match_counts, sizes[:, None]
    )
    posting_offsets = lengths_to_offsets(posting_sizes)
    n_joined_rows = (
        posting_offsets[starts[:, None] + prefix_sizes] - posting_offsets[starts, None]
    )
    max_candidates = np.minimum.accumulate(n_joined_rows / match_counts, axis=1)
    cost = n_joined_rows + max_candidates * sizes[:, None] / SHINGLES_PER_JOINED_ROW
    return 1 + np.where(match_counts <= min_overlaps[:, None], cost, np.inf).argmin(
        axis=1
    )


def _distinct_doc_shingles(
    block: WordBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes and its distinct (document, shingle) index pairs as two arrays."""
    first_shingle_end = block.offsets[:-1] + np.minimum(block.lengths, width) - 1
    is_shingle_end = np.arange(len(block.words)) >= np.repeat(
        first_shingle_end, block.lengths
    )
    hashes, shingle_indices = np.unique(
        block.grams(width)[is_shingle_end], return_inverse=True
    )
    pairs = np.sort(block.documents[is_shingle_end] << 32 | shingle_indices)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return hashes, pairs >> 32, pairs & _LOW_32_BITS_MASK


def _count_document_frequencies(block: WordBlock, width: int) -> Tally:
    hashes, _, shingle_indices = _distinct_doc_shingles(block, width)
    return hashes, {"documents": np.bincount(shingle_indices, minlength=len(hashes))}


def _build_shingle_profiles(
    batches: Batches, similarity: SimilaritySettings
) -> Batches:
    for row in iter_single_row_batches(batches):
        block = WordBlock.from_row(row)
        hashes, doc_indices, shingle_indices = _distinct_doc_shingles(
            block, similarity.shingle_words
        )
        doc_frequencies = decode_totals(row["totals"][0], "documents")
        # The hashes are already sorted, so a stable sort breaks ties consistently across blocks.
        frequency_order = np.argsort(doc_frequencies, kind="stable")
        rank = np.empty_like(frequency_order)
        rank[frequency_order] = np.arange(len(rank))
        sorted_indices = frequency_order[
            np.sort(doc_indices << 32 | rank[shingle_indices]) & _LOW_32_BITS_MASK
        ]
        shingles, posting_sizes = (
            hashes[sorted_indices].view(np.int64),
            doc_frequencies[sorted_indices] - 1,
        )

        sizes = np.bincount(doc_indices, minlength=len(block.lengths))
        n_shared = np.bincount(doc_indices[posting_sizes > 0], minlength=len(sizes))
        starts, min_overlaps = lengths_to_offsets(sizes)[:-1], -(
            -sizes * similarity.percent // 100
        )
        can_match = (sizes > 0) & (n_shared >= min_overlaps)
        # Most candidates are about the same size as the set, which requires a larger overlap and so a shorter prefix.
        peer_overlaps = -(-2 * sizes * similarity.percent // (100 + similarity.percent))
        match_counts = choose_min_cost_match_counts(
            posting_sizes, starts, sizes, peer_overlaps, similarity.max_matches
        )
        n_to_hash = np.where(n_shared >= peer_overlaps, n_shared, sizes)
        digests = [
            (
                xxhash.xxh3_128_digest(shingles[end - length : end], seed=int(size))
                if needs_digest
                else None
            )
            for end, length, size, needs_digest in zip(
                starts + sizes, n_to_hash, sizes, can_match, strict=True
            )
        ]
        log_sums = np.append(0, np.log1p(posting_sizes).cumsum())
        prefix_sizes = np.minimum(sizes - peer_overlaps + 1, sizes)
        shared = shingles[can_match[doc_indices] & (posting_sizes > 0)]
        yield pa.record_batch(
            {
                "key": block.labels,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shared * can_match).astype(np.int32), shared
                ),
                "typical": (log_sums[starts + prefix_sizes] - log_sums[starts])
                / np.maximum(prefix_sizes, 1),
                "matches": np.minimum(match_counts, min_overlaps),
            }
        )
