"""Analyst-facing views. A view stores no data, only the name of its builder and the names of its inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from scoremill.plans import accuracy, gold
from scoremill.sources.namespace import Namespace

VIEW_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "enriched_attempts": gold.enriched_attempts,
    "all_attempts": gold.all_attempts,
    "domain_summary": accuracy.domain_summary,
    "region_summary": accuracy.region_summary,
    "hard_questions": accuracy.hard_questions,
}


class View(NamedTuple):
    """A view definition: a key in ``VIEW_BUILDERS`` and its input tables or views, in argument order."""

    plan: str
    inputs: Sequence[str]


VIEWS = {
    "v_attempt_enriched": View("enriched_attempts", ["fact_attempt", "dim_user"]),
    "v_all_attempts": View("all_attempts", ["fact_attempt", "app_attempts"]),
    "v_domain_summary": View("domain_summary", ["v_all_attempts"]),
    "v_region_summary": View("region_summary", ["fact_attempt", "dim_user"]),
    "v_hard_questions": View("hard_questions", ["v_all_attempts", "dim_question"]),
}
ANALYSIS_VIEWS = (
    "v_all_attempts",
    "v_domain_summary",
    "v_region_summary",
    "v_hard_questions",
)


def publish_views(namespace: Namespace, names: Sequence[str] = ANALYSIS_VIEWS) -> None:
    """Save view definitions to a namespace, replacing existing views with the same names."""
    namespace.journal("views").update(**{name: VIEWS[name]._asdict() for name in names})


def get_published_views(namespace: Namespace) -> dict[str, View]:
    """Return the views published in a namespace, keyed by name."""
    _, definitions = namespace.journal("views").latest()
    return {name: View(**definition) for name, definition in definitions.items()}
