"""Check the adaptive prefix join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import chain, combinations, permutations, product

import numpy as np
import pytest

from scoremill.llm import prefix_join
from scoremill.llm.prefix_join import (
    drop_near_duplicates,
    jaccard_components,
    build_similarity_graph,
)
from scoremill.llm.shingle_sets import SimilaritySettings, choose_min_cost_match_counts
from tests.llm.corpus import ASCII_LOWER, edge_case_documents, random_text, split_words
from tests.rows import to_multiset


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate documents by repeated small edits so that many pairs are close to the similarity threshold."""
    rng, texts = random.Random(seed), []
    for text_seed, length in enumerate([2, 6, 12, 21, 40, 70, 150, 300]):
        variants = [random_text(text_seed, length).split()]
        for _ in range(45):
            words = list(rng.choice(variants))
            pos = rng.choice([0, length, rng.randrange(length)])
            words[pos : pos + rng.randrange(3)] = random_text(
                rng.randrange(6) + 100, rng.randrange(3)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [(n, text, "web") for n, text in enumerate(texts)]


def build_shingle_sets(rows: list[tuple], width: int) -> list[set]:
    shingle_sets = []
    for _, text, _ in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    return shingle_sets


def find_similar_pairs(shingle_sets: list[set], percent: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if (n_common := len(left_set & right_set))
        and 100 * n_common >= percent * (len(left_set) + len(right_set) - n_common)
    ]


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = build_shingle_sets(rows, width)
    clusters = [{n} for n in range(len(rows))]
    for left, right in find_similar_pairs(shingle_sets, percent):
        for member in (merged := clusters[left] | clusters[right]):
            clusters[member] = merged
    min_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 95)])
def test_components_match_brute_force(table, monkeypatch, width, percent):
    monkeypatch.setattr(prefix_join, "TILE_POSTINGS", 3)
    rows = generate_near_duplicates(width) + edge_case_documents()
    components_df = jaccard_components(
        table(rows), SimilaritySettings(width, percent, block_bytes=20_000)
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force_clusters(rows, width, percent)
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_graph_expands_to_all_similar_pairs(
    table, monkeypatch, width, percent
):
    monkeypatch.setattr(prefix_join, "TILE_POSTINGS", 3)
    rows = generate_near_duplicates(width)
    shingle_sets = build_shingle_sets(rows, width)
    graph = build_similarity_graph(
        table(rows), SimilaritySettings(width, percent, block_bytes=20_000)
    )
    classes = defaultdict(list)
    for member in graph.members.collect():
        classes[member.representative].append(member.doc_id)
    assert all(
        representative == min(members) for representative, members in classes.items()
    )

    expanded_pairs = [
        pair for members in classes.values() for pair in combinations(members, 2)
    ]
    for pair in graph.pairs.collect():
        assert pair.representative < pair.other
        for left, right in product(classes[pair.representative], classes[pair.other]):
            n_common = len(shingle_sets[left] & shingle_sets[right])
            n_union = len(shingle_sets[left] | shingle_sets[right])
            assert (pair.n_common, pair.n_either, pair.similarity) == (
                n_common,
                n_union,
                n_common / n_union,
            )
            expanded_pairs.append((left, right))
    assert to_multiset(tuple(sorted(pair)) for pair in expanded_pairs) == to_multiset(
        find_similar_pairs(shingle_sets, percent)
    )


def test_degrees_of_edge_cases_and_near_duplicates_are_computed_without_expanding_pairs(
    table,
):
    rows = edge_case_documents() + [
        (n, f"{random_text(9007, 40)} copy{n}", "web") for n in range(300)
    ]
    shingle_sets = build_shingle_sets(rows, 5)
    graph = build_similarity_graph(table(rows))
    degrees = Counter(chain.from_iterable(find_similar_pairs(shingle_sets, 80)))
    expected = [
        (row[0], len(shingle_sets[n]), degrees[n]) for n, row in enumerate(rows)
    ]
    assert to_multiset(graph.members.drop("representative")) == to_multiset(expected)
    assert to_multiset(graph.pairs) == to_multiset([(0, 9007, 36, 37, 36 / 37)])


@pytest.fixture
def met(monkeypatch) -> list[int]:
    """Record the number of posting pairs generated by each pass of the join."""
    pair_counts = []
    original_candidates = prefix_join._candidates
    monkeypatch.setattr(
        prefix_join,
        "_candidates",
        lambda df, arg: pair_counts.append(df.count()) or original_candidates(df, arg),
    )
    return pair_counts


def test_cluster_not_connected_by_its_leader_avoids_all_pairs_expansion(
    table, monkeypatch, met
):
    monkeypatch.setattr(prefix_join, "TILE_POSTINGS", 8)
    suffixes = [" ".join(pair) for pair in permutations(map(str, range(30)), 2)]
    rows = [
        (n, f"{random_text(1, 60)} {suffix}", "web")
        for n, suffix in enumerate(suffixes)
    ]
    rows += [
        (1000 + n, " ".join(random_text(1, 60).split()[n : n + 5]), "web")
        for n in range(0, 60, 5)
    ]
    assert to_multiset(
        jaccard_components(table(rows), SimilaritySettings(1, 85))
    ) == to_multiset(brute_force_clusters(rows, 1, 85))
    assert sum(met) < len(suffixes) ** 2 / 2


def test_near_duplicates_and_shared_templates_avoid_all_pairs_expansion(table, met):
    rows = [(n, f"{random_text(1, 100)} copy{n}", "web") for n in range(600)]
    rows += [
        (n, f"{random_text(2, 100)} {random_text(n, 8)}", "web")
        for n in range(600, 1200)
    ]
    components_df = jaccard_components(table(rows), SimilaritySettings(3, 90)).select(
        "doc_id", "component_id"
    )
    assert to_multiset(components_df) == to_multiset(
        (n, n if n >= 600 else 0) for n in range(1200)
    )
    assert sum(met) < 20 * len(rows)


def test_documents_with_unique_words_at_the_same_positions_are_joined_once(
    table, monkeypatch
):
    words = random_text(1, 120).split()
    edit_positions = [(5 + n % 20 * 5,) for n in range(300)] + [
        (5, 50),
        (6, 52),
        (7, 52, 92),
        (7, 52, 92),
    ]
    texts = [
        " ".join(
            f"#{n}" if pos in positions else word for pos, word in enumerate(words)
        )
        for n, positions in enumerate(edit_positions)
    ]
    rows = [(n, text, "web") for n, text in enumerate(texts)]
    join_input_counts = []
    original_roots = prefix_join._roots
    monkeypatch.setattr(
        prefix_join,
        "_roots",
        lambda *args: join_input_counts.append(args[1].count())
        or original_roots(*args),
    )
    assert to_multiset(
        jaccard_components(table(rows), SimilaritySettings(3, 90))
    ) == to_multiset(brute_force_clusters(rows, 3, 90))
    assert join_input_counts == [24]


def test_prefixes_are_extended_only_when_it_reduces_cost():
    unique_prefix = [0] * 11 + [5] * 89
    uniform = [50] * 100
    skewed = [1] * 11 + [10_000] * 89
    sizes = np.full(3, 100)
    match_counts = choose_min_cost_match_counts(
        np.array(unique_prefix + uniform + skewed),
        np.array([0, 100, 200]),
        sizes,
        sizes - 10,
        8,
    )
    assert match_counts.tolist() == [1, 8, 1]


def test_deduplication_keeps_one_row_per_cluster(table):
    docs = table(
        [*edge_case_documents(), (1, f"{random_text(9007, 40)} more", "books")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        row
        for row in to_multiset(docs).elements()
        if row[1] not in (random_text(9007, 40), "ONE")
    )


def test_empty_table(table):
    assert not to_multiset(jaccard_components(table([])))
    graph = build_similarity_graph(table([]))
    assert not to_multiset(graph.members) and not to_multiset(graph.pairs)
