"""Build training token files from raw documents: clean, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last returns the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scoremill.llm.line_frequency import filter_and_clean_documents
from scoremill.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from scoremill.llm.prefix_join import drop_near_duplicates
from scoremill.llm.queries import WEIGHT_CYCLE, round_trip_token_archive, read_table
from scoremill.llm.spaced_seeds import drop_contaminated
from scoremill.scratch import materialize, temporary_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's frequent lines, filter out low-quality documents and recompute ``n_chars``.

    Documents are dropped if their text is null, empty, repetitive or has too little left after cleaning.
    Null sources form one group, and duplicate rows are either all kept or all dropped.
    """
    return filter_and_clean_documents(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Duplicate rows collapse to one. Null and empty texts never match, so all of them are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a ``benchmark`` passage. All other rows are kept, including null texts and duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights that cycle through 5, 2 and 1.

    Upsampled copies keep their ``doc_id``. A null source is ordered last, and null and empty texts are never sampled.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token IDs of every row, including duplicates, and return each row's location in the token files.

    A null text is encoded as just the end-of-document token.
    """
    return round_trip_token_archive(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_copies", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_steps(spark) as steps:
        for _, stage in filter_stages:
            docs = steps.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
