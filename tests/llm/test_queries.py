"""Check the corpus queries on the sample tables against reference SQL or standard library implementations."""

from __future__ import annotations

import html
import re

import duckdb
import pytest

from scoremill.llm import queries, queries_sql
from tests.rows import to_multiset, records


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.line_frequency, queries_sql.LINE_FREQUENCY_SQL),
        (queries.adaptive_prefix_join, queries_sql.NEAR_COPY_COMPONENTS_SQL),
    ],
    ids=["line_frequency", "adaptive_prefix_join"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, definition):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert to_multiset(query(spark, sample_dir)) == to_multiset(
            connection.sql(definition).fetchall()
        )


def test_extracted_text_matches_article_element(spark, sample_dir):
    def extract_expected_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = records(queries.read_table(spark, sample_dir, "pages"))
    articles_df = queries.wrapper_induction(spark, sample_dir).select("page_id", "text")
    assert to_multiset(articles_df) == to_multiset(
        (page["page_id"], extract_expected_text(page["html"])) for page in pages
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        item["text"].upper()
        for item in records(queries.read_table(spark, sample_dir, "benchmark"))
    ]
    docs = records(queries.read_table(spark, sample_dir, "documents"))
    flagged_df = queries.spaced_seeds(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(flagged_df) == to_multiset(
        (doc["doc_id"], any(map(doc["text"].upper().count, items))) for doc in docs
    )
