"""Synthetic texts and documents for the corpus operator tests."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SYLLABLES = ["ka", "lo", "mi", "nu", "Pe", "ré", "so", "ti", "Üv", "wa", "xe", "yo"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "ROW",
    "size",
    "shard",
    "part",
    "words",
    "n_words",
    "kept",
    "host",
    "copies",
    "digest",
    "a.b",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate text from random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, unusual whitespace, ties and duplicates."""
    return [
        (9000, None, "web"),
        (9001, "", "web"),
        (9001, "", "web"),
        (9002, " \t\n\v\f\r", None),
        (9003, "one", "web"),
        (9004, "ONE", "books"),
        (9005, "no break wide\x1cseparator 😀 #1 <b>&|$%*\r\n\r\nend ", "web"),
        (9006, random_text(9006, 60_000), "books"),
        (9007, random_text(9007, 40), "web"),
        (9007, random_text(9007, 40), "web"),
        (9008, random_text(9007, 40), None),
        (9009, random_text(9009, 30), "web"),
        (9009, random_text(9010, 30), "books"),
        (None, random_text(9011, 50), "web"),
        (None, random_text(9007, 40), "web"),
        (None, None, None),
        (-(2**62), random_text(9012, 25), "😀"),
    ]
