"""Tests that frequent-line removal and base document statistics match their definitions."""

from __future__ import annotations

import random
from collections import Counter

from scoremill.llm.line_frequency import (
    LineRules,
    evaluate_documents,
    filter_and_clean_documents,
)
from tests.llm.corpus import edge_case_documents, random_text, split_words
from tests.rows import to_multiset, records

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_statistics_match_reference_implementation(table):
    rng, tokens = random.Random(1), ["a ", "b ", "a\n", " ", "#\n"]
    rows = [
        (n, "".join(rng.choices(tokens, [9, 9, 2, 1, 1], k=2 * n)), "web")
        for n in range(60)
    ]
    rows += [
        *edge_case_documents(),
        (70, "x " * 9, "web"),
        (71, "x " * 8, "web"),
        (72, (random_text(1, 9) + "\n") * 5000, "web"),
    ]
    assert to_multiset(
        evaluate_documents(table(rows)).select(BASE_COLUMNS)
    ) == to_multiset(base_statistics(*row[:2]) for row in rows)


def test_removes_frequent_lines_per_host_and_drops_documents_left_too_short(table):
    banner = "Cookies help us deliver our services, page {}. By reading on you agree to every one of them."
    rows = [(n, f"{random_text(n, 30)}\n\n{banner.format(n)}", "web") for n in range(5)]
    rows += [(5, f"  {banner.format(5).upper()}!\n{random_text(5, 19)}", "web")]
    rows += [(6, f"{random_text(6, 30)}\n{banner.format(6)}", None)]
    docs_by_id = {
        row["doc_id"]: row for row in records(evaluate_documents(table(rows)))
    }
    assert [docs_by_id[n]["text"] for n in range(5)] == [
        f"{random_text(n, 30)}\n" for n in range(5)
    ]
    assert [docs_by_id[n]["kept"] for n in range(7)] == [True] * 5 + [False, True]
    assert (
        docs_by_id[5]["base_failed"],
        docs_by_id[5]["n_words_left"],
        docs_by_id[6]["text"],
    ) == (False, 19, rows[6][1])


def test_line_must_exceed_both_thresholds_and_duplicates_count_once(table):
    rows = [
        (n, f"{random_text(n, 30)}\nshared line\nshared line", "web") for n in range(3)
    ]
    rows += [(n, random_text(n, 30), "web") for n in range(3, 9)] + [
        (n, random_text(9, 30), "web") for n in range(9, 40)
    ]

    def get_modified_doc_ids(**thresholds) -> Counter:
        return to_multiset(
            evaluate_documents(table(rows), LineRules(**thresholds))
            .filter("n_lines_removed > 0")
            .select("doc_id")
        )

    assert get_modified_doc_ids(max_documents=2, max_share=0.25) == to_multiset(
        [(0,), (1,), (2,)]
    )
    assert not get_modified_doc_ids(max_documents=3, max_share=0.25)
    assert not get_modified_doc_ids(max_documents=2, max_share=0.35)


def test_retained_rows_are_unchanged(table):
    docs_df = table(edge_case_documents())
    filtered_df = filter_and_clean_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df) == to_multiset(
        row for row in to_multiset(docs_df).elements() if len(split_words(row[1])) >= 20
    )


def test_empty_table(table):
    assert not to_multiset(evaluate_documents(table([])))
