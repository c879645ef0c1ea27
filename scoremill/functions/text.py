"""Text helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    trim,
    when,
)

# A word is a sequence of letters and digits. Scripts written without spaces are tokenized per character.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping it because file headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing addresses and domains."""
    return lower(trim(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in order, or an empty string if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def words(text: Column) -> Column:
    """Tokenize text into an array of lowercase words, preserving order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
