"""Check mix targets against hand-computed values and the schedule against a reference implementation."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest

from scoremill.llm.mixing import (
    INVERSE_GOLDEN_RATIO,
    assign_cyclic_weights,
    apply_mix,
    plan_mix,
)
from tests.llm.corpus import edge_case_documents, random_text, split_words
from tests.rows import to_multiset, records

# Of 10,000 words, "A" (weight 5) is capped at 300, then "b" (2) at 2,400; "é" (1) and null (5) split the remaining 7,300.
SIZES = {"A": 100, "b": 800, "é": 6100, None: 3000}
TARGETS = {"A": 300, "b": 2400, "é": 7300 / 6, None: 7300 * 5 / 6}
SOURCES = [source for source, size in SIZES.items() for _ in range(size // 25)]
ROWS = [(n, random_text(n, 25), source) for n, source in enumerate(SOURCES)]
BLOCK = 10


def build_mix_plan(docs, **settings):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), **settings)


@pytest.fixture(scope="module")
def mix(table):
    return build_mix_plan(table(ROWS), block_words=BLOCK)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(mix):
    documents = records(mix.documents)
    words_by_source = Counter()
    for row in documents:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (SIZES[row["source"]], TARGETS[row["source"]])
        )
        assert row["taken"] <= 3 * row["size"]
        words_by_source[row["source"]] += row["taken"]
    assert dict(words_by_source) == {
        source: round(target) for source, target in TARGETS.items()
    }


def test_slots_follow_golden_ratio_schedule_with_fixed_size_blocks(mix):
    pieces, actual = records(mix.pieces), Counter()
    sources = [None, "A", "b", "é"]
    bounds = list(accumulate(TARGETS[source] / 10_000 for source in sources))
    n_points = 10_000 // BLOCK
    remaining = {source: round(TARGETS[source]) for source in sources}
    expected = {}
    for slot in range(n_points):
        source = sources[bisect_right(bounds, slot * INVERSE_GOLDEN_RATIO % 1)]
        if remaining[source] >= BLOCK:
            expected[slot, source] = BLOCK
            remaining[source] -= BLOCK
    assert len(expected) >= 995
    offsets = range(0, max(remaining.values()), BLOCK)
    tail_blocks = [
        (source, min(BLOCK, remaining[source] - offset))
        for offset in offsets
        for source in sources
        if remaining[source] > offset
    ]
    expected |= {
        (slot, source): n_words
        for slot, (source, n_words) in enumerate(tail_blocks, n_points)
    }
    for piece in pieces:
        actual[piece["slot"], piece["source"]] += piece["n_words"]
    assert dict(actual) == expected
    scheduled_words = [
        (p["doc_id"], p["epoch"], p["first_word"] + offset)
        for p in pieces
        for offset in range(p["n_words"])
    ]
    assert len(scheduled_words) == len(set(scheduled_words))


@pytest.mark.parametrize("block_words", [1024, 100_000])
def test_sources_smaller_than_a_block_reach_their_target(table, block_words):
    # Of 22,000 words, twenty single-document sources contribute 300 each, and "web" the remaining 16,000.
    docs = table(
        [(n, random_text(n, 100), f"rare{n}" if n < 20 else "web") for n in range(220)]
    )
    mix = build_mix_plan(docs, block_words=block_words)
    words_by_source = Counter()
    for row in records(mix.documents):
        words_by_source[row["source"]] += row["taken"]
    assert dict(words_by_source) == {f"rare{n}": 300 for n in range(20)} | {
        "web": 16_000
    }
    copies = Counter(row["source"] for row in records(apply_mix(docs, mix)))
    assert dict(copies) == {f"rare{n}": 3 for n in range(20)} | {"web": 160}


def test_plan_depends_on_seed_but_not_row_order(mix, table):
    assert to_multiset(
        build_mix_plan(table(reversed(ROWS)).repartition(5), block_words=BLOCK).pieces
    ) == to_multiset(mix.pieces)
    assert to_multiset(
        build_mix_plan(table(ROWS), block_words=BLOCK, seed=1).pieces
    ) != to_multiset(mix.pieces)


def test_edge_case_rows_are_mixed_unmodified(table):
    docs = table(edge_case_documents())
    mix = build_mix_plan(docs)
    planned = records(mix.documents)
    assert to_multiset((row["doc_id"], row["size"]) for row in planned) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in edge_case_documents()
    )
    mixed = to_multiset(apply_mix(docs, mix))
    assert set(mixed) <= set(to_multiset(docs))
    assert to_multiset((row[0], row[2]) for row in mixed.elements()) == to_multiset(
        (row["doc_id"], row["source"]) for row in planned for _ in range(row["copies"])
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, " ", None)]])
def test_empty_or_blank_corpus_has_zero_targets(table, rows):
    assert to_multiset(
        build_mix_plan(table(rows)).documents.select("target", "taken")
    ) == to_multiset([(0.0, 0)] * len(rows))
