"""Identity resolution: a learner may have several user ids and is identified in the app by email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from scoremill.functions.ratios import percentage
from scoremill.functions.text import normalise_text
from scoremill.operators.graph import component_roots
from scoremill.operators.joins import join_lookup
from scoremill.operators.quality import filter_valid_rows
from scoremill.operators.tallies import count_attempts
from scoremill.scratch import materialize


def linked_accounts(users: DataFrame) -> DataFrame:
    """Cluster user ids transitively linked by shared emails, using the smallest user id as the cluster id.

    Each email is represented by its smallest user id (its *hub*), so the edge count stays linear even if millions of
    accounts share it. Only accounts with several hubs merge clusters, so only their edges enter the iterative
    connected components step.
    """
    user_emails = (
        users.filter(col("email").contains("@")).select("user_id", "email").distinct()
    )
    hubs = user_emails.groupBy("email").agg(
        F.min("user_id").alias("hub"), count("*").alias("accounts")
    )
    user_hubs = materialize(
        join_lookup(user_emails, hubs.filter(col("accounts") > 1), ["email"]).select(
            "user_id", "hub"
        )
    )

    min_hubs = user_hubs.groupBy("user_id").agg(F.min("hub").alias("node"))
    edges = join_lookup(user_hubs, min_hubs, ["user_id"]).select(
        col("hub").alias("source"), col("node").alias("target")
    )
    clustered = join_lookup(min_hubs, component_roots(edges), ["node"], "left").select(
        "user_id", coalesce("root", "node").alias("cluster_id")
    )
    with_size = join_lookup(
        clustered,
        clustered.groupBy("cluster_id").agg(count("*").alias("cluster_size")),
        ["cluster_id"],
    )
    return (
        users.select("user_id")
        .distinct()
        .join(with_size, "user_id", "left")
        .select(
            "user_id",
            coalesce("cluster_id", "user_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def history_versus_app(
    users: DataFrame, fact: DataFrame, answers: DataFrame
) -> DataFrame:
    """Compare historical accuracy across accounts with app accuracy for each registered email with app answers."""
    accounts = (
        users.filter(col("email").isNotNull()).select("email", "user_id").distinct()
    )
    history_stats = (
        join_lookup(accounts, count_attempts(fact, ["user_id"]), ["user_id"], "left")
        .groupBy("email")
        .agg(
            count("*").alias("accounts"),
            coalesce(F.sum("graded"), lit(0)).alias("history_rows"),
            percentage(F.sum("correct"), F.sum("graded")).alias("history_pct"),
        )
    )
    app_stats = count_attempts(
        filter_valid_rows(answers), [normalise_text("principal").alias("email")]
    ).select(
        "email",
        col("attempts").alias("app_rows"),
        percentage(col("correct"), col("attempts")).alias("app_pct"),
    )
    return history_stats.join(app_stats, "email")
