"""Queries that run each corpus operator with production settings on Parquet tables and return per-document results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from scoremill.llm import mixing, token_archive, web_archive, wrappers
from scoremill.llm.columns import null_to_empty
from scoremill.llm.histogram_sort import shard_by_bytes
from scoremill.llm.interpolation import score_documents
from scoremill.llm.license_digests import scan_licenses
from scoremill.llm.line_frequency import evaluate_documents
from scoremill.llm.prefix_join import jaccard_components
from scoremill.llm.shingle_sets import SimilaritySettings
from scoremill.llm.spaced_seeds import flag_contamination
from scoremill.scratch import new_scratch_path

EOS_TOKEN_ID = 2
WEIGHT_CYCLE = (5, 2, 1)
N_SHARDS = 16
FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough remains after removing its source's frequent lines."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).drop("text")


def wrapper_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each page using a wrapper induced from pages on the same host."""
    pages = read_table(spark, data_dir, "pages")
    return wrappers.extract_articles(pages, wrappers.induce_wrappers(pages))


def round_trip_token_archive(docs: DataFrame) -> DataFrame:
    """Write token ids to a new archive in the shared scratch folder, read it back and summarize each document."""
    archive_dir = new_scratch_path(docs.sparkSession, "tokens")
    token_archive.write_token_archive(
        docs, archive_dir, token_archive.default_tokenizer(), EOS_TOKEN_ID
    )
    decoded = token_archive.read_token_archive(docs.sparkSession, archive_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rans_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the rANS token archive and a checksum of its decoded ids."""
    return round_trip_token_archive(read_table(spark, data_dir, "documents"))


def zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP packages and read each WARC record back by byte range."""
    archive_dir = new_scratch_path(spark, "packages")
    web_archive.write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    records = web_archive.resolve_revisits(
        web_archive.read_records(web_archive.read_index(spark, archive_dir))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def deleted_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on 90% of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    return score_documents(read_table(spark, data_dir, "documents"), held_out).scores


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    ).documents.drop("key")


def histogram_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into 16 byte-balanced shards; return each one's shard, slot and post-shuffle text checksum."""
    sharded = shard_by_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), N_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def adaptive_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, percent=90),
    )


def spaced_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing up to two substitutions in a 13-word window."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices that match all or part of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
