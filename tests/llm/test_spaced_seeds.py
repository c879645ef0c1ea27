"""Check spaced seed matching against a brute-force comparison of all document and benchmark item windows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from scoremill.llm import spaced_seeds
from scoremill.llm.spaced_seeds import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from scoremill.operators.joins import likely_among
from tests.llm.corpus import edge_case_documents, random_text
from tests.rows import to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"


def replace_words(text: str, positions) -> str:
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(text.split())
    )


def brute_force_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    matches = []
    for doc_id, doc_words in (
        (doc_id, re.findall(r"\w+", text.upper())) for doc_id, text, _ in docs
    ):
        for item_id, item_words in (
            (item_id, re.findall(r"\w+", text.upper())) for item_id, text in items
        ):
            width, max_mismatches = min(len(item_words), 13), 2 * (
                len(item_words) >= 13
            )
            for shift in range(-len(item_words), len(doc_words)) if width >= 7 else ():
                starts = [
                    start
                    for start in range(
                        max(shift, 0),
                        min(len(doc_words), shift + len(item_words)) - width + 1,
                    )
                    if sum(
                        doc_words[n] != item_words[n - shift]
                        for n in range(start, start + width)
                    )
                    <= max_mismatches
                ]
                matches += (
                    [
                        (
                            doc_id,
                            item_id,
                            starts[0],
                            starts[-1] + width,
                            starts[0] - shift,
                        )
                    ]
                    if starts
                    else []
                )
    return matches


def test_overlaps_match_brute_force(table, frame):
    rng = random.Random(1)
    items = [
        (n, random_text(n, length))
        for n, length in enumerate([13, 6, 7, 12, 14, 30, 45])
    ]
    docs = [
        (n, replace_words(items[0][1], pair), "web")
        for n, pair in enumerate(combinations(range(13), 2))
    ]
    for n in range(100, 300):
        edited = replace_words(
            rng.choice(items)[1], rng.sample(range(45), rng.randrange(12))
        )
        passage = edited.split()[rng.choice([0, 0, 3]) :]
        docs.append(
            (
                n,
                f"{random_text(n, rng.randrange(9))} {' '.join(passage)} {random_text(n + 999, rng.randrange(9))}",
                "web",
            )
        )
    expected = brute_force_matches(docs, items)
    assert 100 < len(expected) < len(docs)
    assert to_multiset(
        find_overlaps(table(docs), frame(ITEMS_SCHEMA, *items))
    ) == to_multiset(expected)


def test_matching_ignores_case_and_punctuation_and_handles_edge_case_rows(table):
    passage = f"{random_text(1, 4)} straße {random_text(2, 4)}"
    contaminated = [
        (None, passage.upper().replace(" ", "!\n"), None),
        *[(9007, f"{random_text(5, 50_000)} {passage}", "web")] * 2,
    ]
    docs = table(edge_case_documents() + contaminated)
    benchmark = table(
        [(None, passage), (None, passage), (1, None), (2, ""), (3, "one")], ITEMS_SCHEMA
    )
    flagged_df = flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "longest_overlap"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(row[0], False, 0) for row in edge_case_documents()]
        + [(row[0], True, 9) for row in contaminated]
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        table(edge_case_documents())
    )


def test_empty_tables(table):
    docs = table([(1, random_text(1, 20), "web")])
    assert to_multiset(drop_contaminated(docs, table([], ITEMS_SCHEMA))) == to_multiset(
        docs
    )
    assert not to_multiset(
        flag_contamination(table([]), table([(1, random_text(1, 20))], ITEMS_SCHEMA))
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SeedFamily(masks=("1111111",))


def test_clean_text_needs_about_one_probe_per_word(table, monkeypatch):
    probe_counts = []

    def spy_likely_among(probe_df, lookup_df, key):
        probe_counts.append(probe_df.count())
        return likely_among(probe_df, lookup_df, key)

    monkeypatch.setattr(spaced_seeds, "likely_among", spy_likely_among)
    assert not to_multiset(
        find_overlaps(
            table([(1, random_text(1, 2000), "web")]),
            table([(1, random_text(2, 40))], ITEMS_SCHEMA),
        )
    )
    assert 1900 < sum(probe_counts) < 2200


def test_matches_substitutions_in_seed_core_with_null_and_duplicate_ids(table):
    item = random_text(1, 13)
    contaminated = [
        (None, replace_words(item, (0, 1)), None),
        *[(1, replace_words(item, (1, 4)), "web")] * 2,
    ]
    clean = [
        (1, replace_words(item, (0, 1, 4)), "web"),
        (None, None, None),
        (2, "", "web"),
        (3, "?!", "web"),
    ]
    docs = table(contaminated + clean)
    benchmark = table([(7, item), (7, item), (None, None)], ITEMS_SCHEMA)
    expected = [(row[0], True, 1, 13, 7) for row in contaminated] + [
        (row[0], False, 0, 0, None) for row in clean
    ]
    assert to_multiset(flag_contamination(docs, benchmark)) == to_multiset(expected)


def test_supports_disjoint_masks(table):
    family = SeedFamily(masks=("111000", "000111"), window=6, substitutions=1)
    item = random_text(1, 6)
    docs = table([(pos, replace_words(item, [pos]), "web") for pos in range(6)])
    assert to_multiset(
        find_overlaps(docs, table([(1, item)], ITEMS_SCHEMA), family)
    ) == to_multiset((pos, 1, 0, 6, 0) for pos in range(6))
