"""Tests for deleted interpolation against an in-memory reference n-gram model."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from scoremill.llm.interpolation import InterpolationSettings, score_documents
from scoremill.llm.word_blocks import from_varints, to_varints
from tests.llm.corpus import ASCII_LOWER, edge_case_documents, split_words
from tests.rows import to_multiset, records

HOLDOUT_FILTER = "doc_id % 5 = 0"


def generate_markov_text(seed: int) -> str:
    """Generate text where 80% of words are determined by the previous two, and none by a single word alone."""
    rng = random.Random(seed)
    words = [rng.randrange(12), rng.randrange(12)]
    for _ in range(80):
        words.append(
            (words[-1] + words[-2]) % 12 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(f"W{word}" for word in words)


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_words((text or "").translate(ASCII_LOWER)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def expected_scores(rows: list[tuple], weights: np.ndarray) -> list[tuple]:
    ngram_counts = Counter()
    context_counts = Counter()
    for ngram in (
        ngram
        for doc_id, text, _ in rows
        if doc_id is None or doc_id % 5
        for ngram in trigrams(text)
    ):
        ngram_counts.update(ngram[start:] for start in range(3))
        context_counts.update(ngram[start:2] for start in range(3))
    train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def compute_probability(ngram: tuple) -> float:
        context_starts = [
            start for start in (2, 1, 0) if context_counts[ngram[start:2]]
        ]
        estimates = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[ngram[start:]] / context_counts[ngram[start:2]]
                for start in context_starts
            ),
        ]
        mixture_weights = weights[
            len(context_starts),
            context_counts[ngram[context_starts[-1] : 2]].bit_length(),
            : len(estimates),
        ]
        assert math.isclose(mixture_weights.sum(), 1)
        return mixture_weights @ estimates

    return [
        (
            len(doc_trigrams := trigrams(text)),
            sum(
                math.log10(
                    (ngram_counts[ngram[2:]] + 0.1)
                    / (train_tokens + 0.1 * (vocab_size + 1))
                )
                for ngram in doc_trigrams
            ),
            sum(math.log10(compute_probability(ngram)) for ngram in doc_trigrams),
            sum(ngram_counts[ngram[2:]] > 0 for ngram in doc_trigrams),
            train_tokens,
        )
        for _, text, _ in rows
    ]


def test_scores_match_brute_force_over_many_blocks_and_shards(table, monkeypatch):
    monkeypatch.setattr("scoremill.llm.gram_counts.SHARD_GRAMS", 5000)
    rows = [
        (n, generate_markov_text(n), "web") for n in range(200)
    ] + edge_case_documents()
    result = score_documents(
        table(rows), expr(HOLDOUT_FILTER), InterpolationSettings(block_bytes=4000)
    )
    actual_rows = result.scores.select(
        "doc_id", "n_tokens", "base_score", "score", "n_known", "train_tokens"
    ).collect()
    assert len(actual_rows) == len(rows)
    for (doc_id, _, _), expected in zip(
        rows, expected_scores(rows, result.weights), strict=True
    ):
        assert any(
            row[1:] == pytest.approx(expected)
            for row in actual_rows
            if row.doc_id == doc_id
        )


def test_learned_weights_favour_ngram_order_that_predicts_held_out_text(table):
    result = score_documents(
        table([(n, generate_markov_text(n), "web") for n in range(400)]),
        expr(HOLDOUT_FILTER),
    )
    score, base_score = (
        result.scores.filter("held_out")
        .select(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > 0.5 * base_score
    assert result.weights[3, 8, 3] > 0.85


def test_empty_training_set_and_empty_input(table):
    untrained_df = score_documents(
        table([(5, "a b", "web"), (10, None, None)]), expr(HOLDOUT_FILTER)
    ).scores
    assert [
        (row["n_known"], row["train_tokens"], row["score"])
        for row in records(untrained_df)
    ] == [(0, 0, 0.0)] * 2
    assert not to_multiset(score_documents(table([]), expr(HOLDOUT_FILTER)).scores)


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(numbers):
    assert from_varints(to_varints(np.array(numbers, np.int64))[0]).tolist() == numbers
