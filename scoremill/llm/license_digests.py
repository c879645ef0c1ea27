"""Detect licences by the digest of their canonical form, based on the SPDX matching guidelines.

Canonicalisation lowercases the text, strips copyright lines and list numbers, normalises spelling variants and keeps
only letters and digits. Matching therefore ignores layout, comment markers and the copyright holder's name, but is
sensitive to any change in wording.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    bool_or,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from scoremill.llm.columns import let, null_to_empty, row_key
from scoremill.llm.known_licenses import build_license_catalogue
from scoremill.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|&"
_LINE_PREFIX = r"[^\p{L}\p{N}\r\n]*?"
# Match "copyright" followed by a symbol, year or placeholder, the copyright symbol itself, or "(c)" followed by a year.
# A wrapped line that starts with "copyright notice" does not match.
_COPYRIGHT = r"(?:copyright:? *(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\) *[0-9]{4})"
COPYRIGHT_LINE = rf"{_COPYRIGHT}.*(?:\R{_LINE_PREFIX}all rights reserved\.?)?"
LIST_NUMBER = r"[0-9]{1,2}[.)] "
# Spelling variants that are equivalent in a licence, mapped to their canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the full text's canonical form."""
    return sha2(array_join(_canonicalise_lines(text), ""), 256)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each row of ``docs`` by digest against a catalogue with ``license`` and ``text`` columns.

    ``digest`` is the full-text digest, and ``is_license_text`` is true if it is in the catalogue. Paragraphs and lines
    are also matched, to detect notices embedded in other documents. ``licenses`` is a sorted, comma-separated list of
    all matches, or null if there are none. A text catalogued under several names matches all of them.

    Null and empty texts never match, whether in ``docs`` or in the catalogue. Ids may be null, each duplicate row gets
    its own result, texts may have any length, and extra columns are ignored.
    """
    catalogue = (
        build_license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    by_digest = catalogue.filter(isnotnull("license")).groupBy(
        canonical_digest("text").alias("digest")
    )
    known_digests = materialize(by_digest.agg(collect_set("license").alias("names")))
    known_digests = known_digests.filter(col("digest") != sha2(lit(""), 256))

    texts = docs.select(row_key("text"), "text")
    candidates = texts.select(
        "key",
        posexplode(let(_canonicalise_lines("text"), _extract_match_candidates)).alias(
            "number", "unit"
        ),
    )
    joined = candidates.select("key", "number", sha2("unit", 256).alias("digest")).join(
        known_digests, "digest", "left"
    )
    is_full_text = col("number") == 0
    is_match = isnotnull("names")
    by_key = joined.filter(is_full_text | is_match).groupBy("key")
    summary = by_key.agg(
        sort_array(array_distinct(flatten(collect_set("names")))).alias("names"),
        bool_or(is_full_text & is_match).alias("is_license_text"),
        F.max(when(is_full_text, col("digest"))).alias("digest"),
        count_if(is_full_text).cast("int").alias("copies"),
    )
    has_license = size("names") > 0
    return summary.withColumn("copy", explode(array_repeat(lit(0), "copies"))).select(
        "key.doc_id",
        has_license.alias("has_license"),
        when(has_license, array_join("names", ",")).alias("licenses"),
        "is_license_text",
        "digest",
    )


def _canonicalise_lines(text: Column | str) -> Column:
    stripped = regexp_replace(
        lower(null_to_empty(text)),
        f"(?m)^{_LINE_PREFIX}(?:{COPYRIGHT_LINE}|{LIST_NUMBER})",
        "",
    )
    spelling_map = create_map(*map(lit, chain.from_iterable(EQUIVALENT_WORDS.items())))

    def normalise_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(word)

    def canonicalise_line(line: Column) -> Column:
        return array_join(
            transform(
                regexp_extract_all(line, lit(TOKEN_PATTERN), 0), normalise_spelling
            ),
            "",
        )

    return transform(split(stripped, "\n"), canonicalise_line)


def _extract_match_candidates(lines: Column) -> Column:
    """Return a deduplicated array with the full text first, followed by its paragraphs and lines."""
    wrapped_paragraphs = split(array_join(lines, "\n"), "\n\n")
    paragraphs = transform(
        wrapped_paragraphs, lambda paragraph: replace(paragraph, lit("\n"))
    )
    return array_distinct(concat(array(array_join(lines, "")), paragraphs, lines))
