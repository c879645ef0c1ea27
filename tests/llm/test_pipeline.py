"""End-to-end pipeline tests on a corpus that exercises every stage."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from scoremill.llm.token_archive import default_tokenizer
from tests.llm.corpus import edge_case_documents, random_text
from tests.rows import to_multiset, records

PASSAGE = random_text(7000, 20)


def write_input_folder(table, folder: Path, rows: list[tuple]) -> str:
    table(rows).write.parquet(str(folder / "documents.parquet"))
    table([(1, PASSAGE)], "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    # After filtering, "a" (weight 5) has 25 documents and "b" (weight 2) has 45: the mix includes "a" twice and samples 20 from "b".
    rows = [
        (n, f"{random_text(n, 100)}\nSubscribe now", "a" if n < 25 else "b")
        for n in range(70)
    ]
    rows += [
        (100, "too short", "a"),
        (101, f"{random_text(3, 100)} again", "a"),
        (102, f"{random_text(102, 80)} {PASSAGE}", "a"),
    ]
    output_rows = records(
        corpus_pipeline.run(spark, write_input_folder(table, tmp_path, rows))
    )
    copies = Counter(row["doc_id"] for row in output_rows)
    assert [copies[n] for n in (*range(25), 100, 101, 102)] == [2] * 25 + [0] * 3
    assert sorted(copies[n] for n in range(25, 70)) == [0] * 25 + [1] * 20
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in output_rows:
        assert row["ids_crc32"] == zlib.crc32(
            np.array([*tokenizer.encode(random_text(row["doc_id"], 100)).ids, 2], "<u4")
        )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, table, tmp_path):
    folder = write_input_folder(table, tmp_path, edge_case_documents())
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, docs, folder)
        assert filtered_df.dtypes == docs.dtypes
        assert set() < set(to_multiset(filtered_df)) <= set(to_multiset(docs))
    assert encode(spark, docs, folder).count() == len(edge_case_documents())


def test_empty_corpus(spark, table, tmp_path):
    assert not to_multiset(
        corpus_pipeline.run(spark, write_input_folder(table, tmp_path, []))
    )
