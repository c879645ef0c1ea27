"""Segment learners by k-means clustering on their accuracy in each domain."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from scoremill.operators.joins import join_lookup
from scoremill.operators.sequences import number_distinct
from scoremill.operators.tallies import count_attempts
from scoremill.scratch import materialize, new_scratch_path

DEFAULT_NUM_SEGMENTS = 4
UNTRIED_STRENGTH = 0.5


def _build_feature_vectors(counts: DataFrame, num_features: int) -> DataFrame:
    """Build sparse vectors of smoothed accuracy, shifted so unattempted domains are zero. Distances are preserved."""
    deviation = (col("correct") + 1) / (col("attempts") + 2) - UNTRIED_STRENGTH
    entries = sort_array(
        collect_list(
            struct(
                col("position").cast("int").alias("position"), deviation.alias("lead")
            )
        )
    )
    vector_struct = struct(
        lit(0), lit(num_features), entries["position"], entries["lead"]
    )
    vector = vector_struct.cast(
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    learners = counts.groupBy("user_id").agg(
        F.sum("attempts").alias("attempts"), vector.alias("features")
    )
    # Spark SQL has no sparse vector constructor, so round-trip through Parquet, which stores vectors as this struct.
    spark = counts.sparkSession
    path = new_scratch_path(counts.sparkSession, "profiles")
    learners.write.parquet(path)
    return spark.read.schema(
        learners.drop("features").schema.add("features", VectorUDT())
    ).parquet(path)


def segment_learners(
    fact: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each learner a ``segment``.

    Accuracy is smoothed as ``(correct + 1) / (attempts + 2)`` to limit the influence of small samples.
    """
    counts = materialize(
        count_attempts(
            fact.dropna(subset=["domain", "is_correct"]), ["user_id", "domain"]
        )
    )
    domains, num_features = number_distinct(counts, "domain", "position")
    if not num_features:
        return counts.select("user_id", "attempts", lit(0).alias("segment"))
    features = _build_feature_vectors(
        join_lookup(counts, domains, ["domain"]), num_features
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).select("user_id", "attempts", "segment")
