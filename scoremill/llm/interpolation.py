"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the length and frequency of the longest context seen in training. To learn them, a subset of the
training documents is deleted from the counts, and expectation-maximisation finds the weights that maximise the subset's
likelihood under the remaining counts. The final model uses these weights with the counts of all training documents.

No n-grams are pruned. Only the weight table, a few hundred values, is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from scoremill.llm.gram_counts import Tally, count_ngrams, decode_totals
from scoremill.llm.word_blocks import BLOCK_TEXT_BYTES, WordBlock, store_corpus
from scoremill.llm.workers import Batches, map_batches, iter_single_row_batches
from scoremill.scratch import materialize, temporary_steps

# "training" counts cover all training documents; "retained" counts exclude the deleted subset.
COUNT_NAMES = ("training", "retained")
# Contexts are bucketed by the bit length of their count.
FREQUENCY_BUCKETS = 64
# Pseudo-count that shrinks each bucket's weights towards the pooled weights for the same context length.
PRIOR_TOKENS = 2.0
BASE_SMOOTHING = 0.1
SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class InterpolationSettings:
    """Model settings. One in ``deleted_one_in`` training documents is deleted from the counts to learn the weights.

    Training stops when an iteration improves the natural log-likelihood by less than ``tolerance`` per token.
    """

    order: int = 3
    deleted_one_in: int = 10
    tolerance: float = 1e-3
    block_bytes: int = BLOCK_TEXT_BYTES


@dataclass(frozen=True)
class ScoringResult:
    """Document ``scores`` and model ``weights``, indexed by [number of orders with a seen context, frequency bucket, order]."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _CorpusStats:
    """Document count, token count and vocabulary size for one of ``COUNT_NAMES``."""

    name: str
    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    settings: InterpolationSettings = InterpolationSettings(),
) -> ScoringResult:
    """Train on the rows of ``docs_df`` where ``held_out`` is false or null, then score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-document token is appended. ``score`` is the
    model's log10 probability of all tokens, ``base_score`` is that of a unigram model with add-0.1 smoothing, and
    ``n_known`` counts the tokens seen in training. All out-of-vocabulary words map to a single unknown token.

    Null or empty text has only the end token, and long text is never truncated. Duplicate rows are counted and scored
    once per occurrence, ids may be null, and extra columns are ignored. With no training rows, every token is unknown
    and all scores are 0. Empty input produces no scores.
    """
    is_training = ~coalesce(held_out, lit(False))
    is_retained = is_training & (
        pmod(xxhash64("doc_id"), lit(settings.deleted_one_in)) != 0
    )
    label = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        is_training.alias("training"),
        is_retained.alias("retained"),
    )
    with temporary_steps(docs_df.sparkSession) as steps:
        corpus = store_corpus(steps, docs_df, label, settings.block_bytes)
        block_counts_df = corpus.blocks
        for order in range(settings.order, 0, -1):
            totals_df, distinct_counts = count_ngrams(
                steps, corpus, partial(_count_block_ngrams, order=order), COUNT_NAMES
            )
            block_counts_df = block_counts_df.join(
                totals_df.withColumnRenamed("totals", f"totals_{order}"), "block_id"
            )
        corpus_stats = _compute_corpus_stats(corpus.blocks, distinct_counts)

        predictions_df = map_batches(
            block_counts_df,
            _predict_deleted,
            "buckets binary, estimates binary",
            order=settings.order,
            sizes=corpus_stats["retained"],
        )
        weights = _learn_weights(steps.store(predictions_df, bulky=True), settings)
        scores_df = map_batches(
            block_counts_df,
            _score_batches,
            SCORES_SCHEMA,
            weights=weights,
            sizes=corpus_stats["training"],
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return ScoringResult(
            materialize(scores_df).withColumn("perplexity", perplexity), weights
        )


def _get_label_mask(block: WordBlock, name: str) -> np.ndarray:
    return block.labels.field(name).to_numpy(zero_copy_only=False)


def _count_block_ngrams(words: WordBlock, order: int) -> Tally:
    block = words.with_ends()
    hashes, inverse = np.unique(block.grams(order), return_inverse=True)
    indices_by_name = {
        name: inverse[np.repeat(_get_label_mask(block, name), block.lengths)]
        for name in COUNT_NAMES
    }
    return hashes, {
        name: np.bincount(indices, minlength=len(hashes))
        for name, indices in indices_by_name.items()
    }


def _compute_corpus_stats(
    blocks_df: DataFrame, vocab_sizes: dict[str, int]
) -> dict[str, _CorpusStats]:
    docs_df = blocks_df.select(inline(arrays_zip("labels", "lengths"))).select(
        "labels.*", "lengths"
    )
    token_counts = {
        name: F.sum(when(col(name), col("lengths") + 1)) for name in COUNT_NAMES
    }
    totals = docs_df.select(
        *[array(count_if(name), token_counts[name]).alias(name) for name in COUNT_NAMES]
    ).first()
    return {
        name: _CorpusStats(
            name, totals[name][0], totals[name][1] or 0, vocab_sizes[name]
        )
        for name in COUNT_NAMES
    }


def _estimate_probabilities(
    row: pa.RecordBatch,
    block: WordBlock,
    order: int,
    sizes: _CorpusStats,
    selection: np.ndarray | slice,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected tokens' buckets and probability estimates, with one row per order (row 0 is uniform)."""
    context_counts = np.full(len(block.words), sizes.tokens)[selection]
    buckets = np.zeros(len(context_counts), np.int16)
    estimates = np.empty((order + 1, len(context_counts)))
    estimates[0] = 1 / (sizes.vocabulary + 1)
    for length in range(1, order + 1):
        _, inverse = np.unique(block.grams(length), return_inverse=True)
        counts = decode_totals(row[f"totals_{length}"][0], sizes.name)[inverse]
        estimates[length] = counts[selection] / np.maximum(context_counts, 1)
        np.copyto(
            buckets,
            length * FREQUENCY_BUCKETS + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        # Every word is followed by another token, so an n-gram's count as a context equals its own count.
        context_counts = block.preceding(counts, sizes.documents)[selection]
    return buckets, estimates


def _predict_deleted(batches: Batches, order: int, sizes: _CorpusStats) -> Batches:
    for row in iter_single_row_batches(batches):
        block = WordBlock.from_row(row).with_ends()
        deleted_mask = np.repeat(
            _get_label_mask(block, "training") & ~_get_label_mask(block, "retained"),
            block.lengths,
        )
        buckets, estimates = _estimate_probabilities(
            row, block, order, sizes, deleted_mask
        )
        yield pa.record_batch(
            {
                "buckets": [buckets.astype("<i2").tobytes()],
                "estimates": [estimates.astype("<f4").tobytes()],
            }
        )


def _learn_weights(
    predictions_df: DataFrame, settings: InterpolationSettings
) -> np.ndarray:
    """Fit the interpolation weights by expectation-maximisation, with one pass over the deleted tokens per iteration."""
    # An order with an unseen context has no estimate, so its weight starts at zero and stays there.
    uniform_weights = _normalise_weights(np.tri(settings.order + 1)[:, None, :])
    weights = np.repeat(uniform_weights, FREQUENCY_BUCKETS, axis=1)
    mean_log_likelihood = -np.inf
    while True:
        partial_sums_df = map_batches(
            predictions_df,
            _run_expectation_step,
            "cell int, share double, log_likelihood double",
            weights=weights,
        )
        cell_totals = (
            partial_sums_df.groupBy("cell").sum("share", "log_likelihood").collect()
        )
        if not cell_totals:
            return weights
        expected_counts = np.zeros_like(weights)
        log_likelihood = 0.0
        for cell, expected_count, cell_log_likelihood in cell_totals:
            expected_counts.flat[cell] = expected_count
            log_likelihood += cell_log_likelihood
        pooled_weights = _normalise_weights(
            expected_counts.sum(axis=1, keepdims=True) + PRIOR_TOKENS * uniform_weights
        )
        weights = _normalise_weights(expected_counts + PRIOR_TOKENS * pooled_weights)
        prev_mean_log_likelihood = mean_log_likelihood
        mean_log_likelihood = log_likelihood / expected_counts.sum()
        if mean_log_likelihood - prev_mean_log_likelihood < settings.tolerance:
            return weights


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _apply_weights(
    weights: np.ndarray, buckets: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    return weights.reshape(-1, len(estimates)).T.take(buckets, axis=1) * estimates


def _run_expectation_step(batches: Batches, weights: np.ndarray) -> Batches:
    """Compute expected token counts per (bucket, order). Each bucket's log-likelihood is stored in its order-0 cell."""
    n_orders = weights.shape[-1]
    expected_counts, log_likelihood = np.zeros((2, weights.size // n_orders, n_orders))
    for row in iter_single_row_batches(batches):
        buckets = np.frombuffer(row["buckets"][0].as_py(), "<i2").astype(np.intp)
        estimates = np.frombuffer(row["estimates"][0].as_py(), "<f4").reshape(
            n_orders, -1
        )
        components = _apply_weights(weights, buckets, estimates)
        probability = components.sum(axis=0)
        log_likelihood[:, 0] += np.bincount(
            buckets, np.log(probability), len(expected_counts)
        )
        for order, component in enumerate(components):
            expected_counts[:, order] += np.bincount(
                buckets, component / probability, len(expected_counts)
            )
    cells = np.flatnonzero(expected_counts).astype(np.int32)
    yield pa.record_batch(
        {
            "cell": cells,
            "share": expected_counts.flat[cells],
            "log_likelihood": log_likelihood.flat[cells],
        }
    )


def _score_batches(
    batches: Batches, weights: np.ndarray, sizes: _CorpusStats
) -> Batches:
    for row in iter_single_row_batches(batches):
        block = WordBlock.from_row(row).with_ends()
        buckets, estimates = _estimate_probabilities(
            row, block, weights.shape[-1] - 1, sizes, slice(None)
        )
        unigram_counts = np.rint(estimates[1] * sizes.tokens)
        base_probabilities = (unigram_counts + BASE_SMOOTHING) / (
            sizes.tokens + BASE_SMOOTHING * (sizes.vocabulary + 1)
        )
        doc_starts = block.offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": block.labels.field("doc_id"),
                "held_out": ~_get_label_mask(block, "training"),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    unigram_counts > 0, doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_starts), sizes.tokens, np.int64),
                "base_score": np.add.reduceat(np.log10(base_probabilities), doc_starts),
                "score": np.add.reduceat(
                    np.log10(_apply_weights(weights, buckets, estimates).sum(axis=0)),
                    doc_starts,
                ),
            }
        )
