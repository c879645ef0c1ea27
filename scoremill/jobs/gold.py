"""Rebuild the gold tables from silver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from scoremill.jobs.maintenance import replace_clustered
from scoremill.jobs.views import publish_views
from scoremill.operators.joins import broadcast_if_bounded
from scoremill.plans import gold
from scoremill.session import run_concurrently
from scoremill.sources.namespace import Namespace

DIMENSION_SOURCES = {"dim_user": ["silver_users"], "dim_question": ["silver_questions"]}


def select_question_domains(questions: DataFrame) -> DataFrame:
    """Return the question-to-domain lookup for fact tables. If it fits in memory, broadcast it to avoid a shuffle."""
    return broadcast_if_bounded(questions.select("question_id", "domain"))


def build_fact(
    namespace: Namespace,
    attempts: DataFrame,
    questions: DataFrame,
    tally_by: Sequence[str] = (),
) -> None:
    """Overwrite ``fact_attempt``, clustered by domain and user. Also store counts grouped by ``tally_by``, if set."""
    fact_df = gold.attempt_fact(attempts, select_question_domains(questions))
    replace_clustered(
        namespace.table("fact_attempt"), fact_df, gold.FACT_CLUSTERING, tally_by
    )


def build_extended_fact(
    namespace: Namespace, attempts: DataFrame, answers: DataFrame, questions: DataFrame
) -> None:
    """Overwrite ``fact_attempt_extended``, which combines historical attempts with app answers."""
    fact_df = gold.extended_fact(attempts, answers, select_question_domains(questions))
    replace_clustered(
        namespace.table("fact_attempt_extended"), fact_df, gold.FACT_CLUSTERING
    )


def build_fact_and_aggregate(
    namespace: Namespace, tally_by: Sequence[str] = ()
) -> None:
    """Rebuild the fact table from silver, then the user-by-domain aggregate from the persisted fact table."""
    build_fact(
        namespace,
        namespace.read("silver_attempts"),
        namespace.read("silver_questions"),
        tally_by,
    )
    namespace.table("agg_domain_accuracy").replace(
        gold.user_domain_accuracy(namespace.read("fact_attempt"))
    )


def build_dimensions(
    namespace: Namespace, names: Iterable[str] = DIMENSION_SOURCES
) -> None:
    """Overwrite the dimension tables. Their row filters, tags and masks are stored separately and still apply."""
    for name in names:
        (source,) = DIMENSION_SOURCES[name]
        namespace.table(name).replace(namespace.read(source))


def build_gold(
    namespace: Namespace,
    dimensions: Iterable[str] = DIMENSION_SOURCES,
    tally_by: Sequence[str] = (),
) -> None:
    """Rebuild the dimension, fact and aggregate tables, and publish the view of attempts enriched with user details."""
    builds = [
        partial(build_dimensions, namespace, dimensions),
        partial(build_fact_and_aggregate, namespace, tally_by),
    ]
    run_concurrently(namespace.spark, call, builds)
    publish_views(namespace, ["v_attempt_enriched"])
