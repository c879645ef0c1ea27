"""Recommend unseen questions that learners at the same level tend to miss.

A *peer group* contains all learners at the same accuracy level in a domain. Questions are ranked once per peer group,
and each learner is joined to just enough top ranks to allow for questions already seen. There is no cross join between
learners or with the question bank, so the cost is linear in the number of attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    sequence,
    when,
    zeroifnull,
)

from scoremill.functions.identity import DEFAULT_PRINCIPAL
from scoremill.functions.text import normalise_text
from scoremill.operators.dedup import top_n_per_key
from scoremill.operators.joins import join_lookup, semi_join
from scoremill.operators.sequences import LookBack, find_hot_groups
from scoremill.operators.tallies import count_attempts
from scoremill.plans.people import linked_accounts
from scoremill.scratch import materialize

DEFAULT_NUM_RECOMMENDATIONS = 5
NUM_LEVELS = 4
# Pseudo-count of peers that smooths a question's miss rate towards the baseline for their level.
PRIOR_PEERS = 4
LEARNER_KEYS = ("actor", "source")
PEER_GROUP_KEYS = ("domain", "level")


def resolve_identities(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Map attempts to one canonical ``source`` and ``actor`` per person, dropping anonymous app users.

    Accounts that share an email address, and app users who sign in with it, resolve to the lowest account ID.
    """
    person = col("cluster_id").cast("string").alias("person")
    accounts = materialize(linked_accounts(users))
    emails = join_lookup(
        users.filter(col("email").contains("@")), accounts, ["user_id"]
    )
    identities = accounts.select(
        lit("seed").alias("source"),
        col("user_id").cast("string").alias("actor"),
        person,
    )
    identities = identities.union(emails.select(lit("app"), "email", person).distinct())
    identified = attempts.filter(col("actor") != DEFAULT_PRINCIPAL).withColumn(
        "actor", normalise_text("actor")
    )
    source = when(isnull("person"), col("source")).otherwise("seed")
    matched = join_lookup(identified, identities, ["source", "actor"], "left")
    return matched.withColumns(
        {"source": source, "actor": coalesce("person", "actor")}
    ).drop("person")


def question_history(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Count attempts per learner and question, for questions that have a domain."""
    domains = (
        questions.filter(col("domain").isNotNull())
        .groupBy("question_id")
        .agg(F.min("domain").alias("domain"))
    )
    return join_lookup(
        count_attempts(attempts, [*LEARNER_KEYS, "question_id"]),
        domains,
        ["question_id"],
    )


def learner_levels(history: DataFrame) -> DataFrame:
    """Return the number of questions ``seen`` and the accuracy ``level`` (0 is lowest) per learner and domain."""
    smoothed_accuracy = (zeroifnull(F.sum("correct")) + 1) / (F.sum("graded") + 2)
    level = floor(smoothed_accuracy * NUM_LEVELS).alias("level")
    return history.groupBy(*LEARNER_KEYS, "domain").agg(count("*").alias("seen"), level)


def estimate_miss_probabilities(history: DataFrame, learners: DataFrame) -> DataFrame:
    """Estimate ``miss_chance`` per peer group and question, weighting peers equally regardless of attempt count.

    Questions that have never been answered correctly are excluded, as they are likely to be faulty.
    """
    graded = join_lookup(
        history.filter(col("graded") > 0), learners, [*LEARNER_KEYS, "domain"]
    )
    missed_per_mille = F.round(1000 - 1000 * col("correct") / col("graded"))
    prior_miss_rate = 1 - (col("level") + 0.5) / NUM_LEVELS
    miss_prob = (F.sum(missed_per_mille) / 1000 + PRIOR_PEERS * prior_miss_rate) / (
        count("*") + PRIOR_PEERS
    )
    miss_probs = graded.groupBy(*PEER_GROUP_KEYS, "question_id").agg(
        count("*").alias("peers"), miss_prob.alias("miss_chance")
    )
    return semi_join(miss_probs, history.filter(col("correct") > 0), ["question_id"])


def _rank_bucket(rank: Column) -> Column:
    """Bucket ranks on a log2 scale, so that any top-N range maps to only a few equi-join keys."""
    return floor(log2(rank + 1))


def recommend_questions(
    attempts: DataFrame,
    questions: DataFrame,
    per_learner: int = DEFAULT_NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return up to ``per_learner`` unseen questions from each learner's domains, highest miss probability first."""
    history = materialize(question_history(attempts, questions))
    learners = materialize(learner_levels(history))
    miss_probs = materialize(estimate_miss_probabilities(history, learners)).withColumn(
        "ease", -col("miss_chance")
    )
    ranking = LookBack(PEER_GROUP_KEYS, ["ease", "question_id"], sums={"rank": lit(1)})
    ranked = ranking.apply(
        miss_probs, find_hot_groups(miss_probs, PEER_GROUP_KEYS)
    ).withColumn("stretch", _rank_bucket(col("rank")))

    max_rank = col("seen") + per_learner - 1
    learner_buckets = learners.withColumn(
        "stretch", explode(sequence(lit(0), _rank_bucket(max_rank)))
    )
    candidates = join_lookup(
        learner_buckets, ranked, [*PEER_GROUP_KEYS, "stretch"]
    ).filter(col("rank") <= max_rank)
    unseen = candidates.join(history, ["question_id", *LEARNER_KEYS], "left_anti")
    recommendations = top_n_per_key(
        unseen, LEARNER_KEYS, ["ease", "question_id"], per_learner
    )
    return recommendations.select(
        "source", "actor", "place", "question_id", "domain", "miss_chance", "peers"
    )
