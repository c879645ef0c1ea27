"""Quality rules: remove boilerplate lines repeated across a host's documents, and reject documents left too short.

Only line hashes are shuffled, partitioned by line rather than by host alone, so a dominant host does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scoremill.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    pack_row,
    row_key,
    unpack_rows,
    word_count,
    words,
)
from scoremill.operators.joins import join_lookup
from scoremill.scratch import materialize, temporary_steps

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class LineRules:
    """Thresholds for boilerplate line removal and document filtering.

    A line is removed if it appears in more than ``max_documents`` of its host's documents and in more than
    ``max_share`` of them.

    A document with removed lines is rejected if fewer than ``min_words`` or less than ``min_share_left`` of its words
    remain. A document fails the base rules if its original text has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are covered by repeated word 8-grams.
    """

    host_column: str = "source"
    max_documents: int = 5
    max_share: float = 0.005
    min_words: int = 20
    min_share_left: float = 0.3
    max_repeat_percent: int = 30


def evaluate_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return one row per input row with its statistics, a ``kept`` flag and its ``text`` without frequent lines.

    Lines are compared by their lowercased letters and digits, treating all digits as equal; a line with neither is
    never removed. Identical texts count as one document, so duplicates do not inflate line frequencies, and duplicate
    rows get the same result. Null hosts are grouped as one host. A null or empty text has no words and fails the base
    rules. Ids may be null or duplicated, texts may have any length, and extra columns are ignored.
    """
    evaluated = _apply_line_rules(docs, rules)
    return evaluated.select(
        "key.doc_id",
        *[name for name in evaluated.columns if name not in ("key", "row")],
    )


def filter_and_clean_documents(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all columns preserved and frequent lines removed."""
    return unpack_rows(_apply_line_rules(docs, rules).filter("kept"), "text")


def _apply_line_rules(docs: DataFrame, rules: LineRules) -> DataFrame:
    text = null_to_empty("text")
    statistics = inline(
        transform(array(words(text)), lambda tokens: _compute_text_stats(text, tokens))
    )
    doc_stats = docs.select(row_key("text", rules.host_column), pack_row(), statistics)
    joined = join_lookup(doc_stats, _find_lines_to_remove(docs, rules), ["key"], "left")

    n_words = col("n_words")
    has_removals = isnotnull("removed")
    n_words_left = n_words - coalesce("removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_too_short = has_removals & (
        (n_words_left < rules.min_words)
        | (n_words_left < rules.min_share_left * n_words)
    )
    return joined.select(
        *doc_stats.columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_too_short).alias("kept"),
        coalesce(array_size("removed"), lit(0)).cast("bigint").alias("n_lines_removed"),
        n_words_left.alias("n_words_left"),
        when(has_removals, _remove_lines(col("row.text"), col("removed")))
        .otherwise(col("row.text"))
        .alias("text"),
    )


def _find_lines_to_remove(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return the line numbers to remove (``removed``) and their total word count for each affected ``key``."""
    with temporary_steps(docs.sparkSession) as steps:
        lines = steps.store(_hash_lines(docs, rules.host_column))
        host_counts = (
            lines.filter(col("number") == 0)
            .groupBy("host")
            .agg(count_distinct("key.content").alias("of_host"))
        )
        doc_freqs = (
            lines.dropna(subset="line")
            .groupBy("host", "line")
            .agg(count_distinct("key.content").alias("n"))
        )
        repeated_lines = join_lookup(
            doc_freqs.filter(col("n") > rules.max_documents), host_counts, ["host"]
        )
        frequent_lines = steps.store(
            repeated_lines.filter(col("n") > rules.max_share * col("of_host")).select(
                "host", "line"
            )
        )
        lines_to_remove = (
            lines.join(frequent_lines, ["host", "line"], "left_semi")
            .select("key", "number", "n_words")
            .distinct()
        )
        return materialize(
            lines_to_remove.groupBy("key").agg(
                collect_list("number").alias("removed"),
                F.sum("n_words").alias("removed_words"),
            )
        )


def _hash_lines(docs: DataFrame, host_column: str) -> DataFrame:
    lines = docs.select(
        row_key("text", host_column),
        xxhash64(host_column).alias("host"),
        null_to_empty("text").alias("text"),
    ).select("key", "host", posexplode(split("text", "\n")).alias("number", "text"))
    normalised = regexp_replace(
        regexp_replace(lower("text"), r"[^\p{L}\p{M}\p{N}]+", ""), "[1-9]", "0"
    )
    line_hash = let(normalised, lambda line: when(line != "", xxhash64(line)))
    return lines.select(
        "key",
        "host",
        "number",
        line_hash.alias("line"),
        word_count("text").alias("n_words"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def _compute_text_stats(text: Column, tokens: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    statistics = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines_with_words, _count_duplicates),
        "n_repeat_words": _count_words_in_repeated_windows(tokens),
    }
    return struct(
        *[value.cast("bigint").alias(name) for name, value in statistics.items()]
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out repeats in most texts. For the rest, the n-grams are sorted to find exact duplicates.
    """
    starts = sequence(lit(1), size(tokens) - WINDOW_WORDS + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(tokens, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(tokens, start, WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(ngrams, i - 1)["text"]) | (
                ngram["text"] == get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(size(tokens) <= WINDOW_WORDS, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
