"""Approximate reports that use sketches to keep shuffles small regardless of the number of attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from scoremill.functions.times import utc_date
from scoremill.plans.accuracy import TRAILING_DAYS

# 2**14 buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.01


def _distinct_estimate(sketch: Column) -> Column:
    # Self-union for determinism: an unmerged sketch's estimate depends on update order, while a merged one's does not.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def active_actors(attempts: DataFrame) -> DataFrame:
    """Compute exact attempt counts and approximate daily and rolling 7-day distinct actors per domain and UTC day.

    A single scan builds one HLL sketch per domain and day, which is then exploded into the seven windows containing it.
    """
    timestamped = attempts.filter(col("answered_at").isNotNull())
    daily_sketches = timestamped.groupBy(
        "domain", utc_date(col("answered_at")).alias("day")
    ).agg(
        count("*").alias("attempts"),
        hll_sketch_agg(xxhash64("source", "actor"), DISTINCT_SKETCH_BITS).alias(
            "actors"
        ),
    )
    exploded = daily_sketches.withColumn(
        "days_later", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    )
    is_same_day = col("days_later") == 0
    rolling_counts = exploded.groupBy(
        "domain", date_add("day", "days_later").alias("answer_date")
    ).agg(
        F.max(when(is_same_day, col("attempts"))).alias("attempts"),
        F.max(when(is_same_day, _distinct_estimate(col("actors")))).alias("actors_day"),
        _distinct_estimate(hll_union_agg("actors")).alias("actors_7d"),
    )
    return rolling_counts.filter(col("attempts").isNotNull())


def accuracy_percentiles(user_domain_accuracy: DataFrame) -> DataFrame:
    """Compute approximate accuracy percentiles per domain, weighting every learner equally."""
    scored = user_domain_accuracy.filter(col("accuracy_pct").isNotNull())
    quantiles = percentile_approx("accuracy_pct", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return scored.groupBy("domain").agg(
        count("*").alias("learners"),
        quantiles[0].alias("p10"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p90"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the values of each ID column that account for at least ``min_share`` of all rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false negatives. A second
    scan counts the candidates and groups all other values together, so each pass shuffles only a few rows per task.
    """
    candidates = dict(
        zip(columns, df.freqItems(list(columns), min_share / 2).first(), strict=True)
    )
    candidate_keys = df.select(
        *[
            when(col(name).isin(candidates[name]), col(name)).alias(name)
            for name in columns
        ]
    )
    counts = (
        candidate_keys.unpivot([], list(columns), "key_column", "key_id")
        .groupBy("key_column", "key_id")
        .count()
    )
    shares = counts.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy("key_column"))
    )
    heavy_hitters = shares.filter(
        col("key_id").isNotNull() & (col("share") >= min_share)
    )
    return heavy_hitters.select(
        "key_column", "key_id", col("count").alias("rows_estimate")
    )
