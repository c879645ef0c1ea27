"""The daily pipeline from CSV feeds to governed views, with support for repairing failed runs.

Tasks run sequentially and share data only through persisted tables. Each task is idempotent and the run state is also
persisted, so any process can resume a failed run from the task that failed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from scoremill.frames import create_small_df
from scoremill.jobs.app import get_or_create_answer_table
from scoremill.jobs.bronze import FEEDS, load_bronze
from scoremill.jobs.gold import DIMENSION_SOURCES, build_gold
from scoremill.jobs.governance import protect_user_dimension, set_up_governance
from scoremill.jobs.maintenance import rebuilding, get_row_counts
from scoremill.jobs.policy import get_or_create_policy_table, update_principal
from scoremill.jobs.silver import SILVER_SOURCES, build_silver, read_bronze
from scoremill.jobs.views import publish_views
from scoremill.sources.namespace import Namespace

log = logging.getLogger(__name__)

RUN_RECORD = "daily_run"


@dataclass(frozen=True)
class RunSettings:
    """The feed location and the steward running the job. ``steward_region`` restricts the steward to that region.

    A run triggered by file arrival sets ``waiting_feeds`` and is a catch-up run: it loads only those feeds, skips
    up-to-date silver tables and dimensions, and stores the fact table's per-domain counts for the live metric.
    """

    csv_folder: str
    steward: str
    steward_region: str | None = None
    waiting_feeds: Sequence[str] | None = None

    @property
    def catches_up(self) -> bool:
        """Whether this is a catch-up run rather than a full refresh."""
        return self.waiting_feeds is not None


Task = Callable[[Namespace, RunSettings], object]


def _run_setup(namespace: Namespace, _: RunSettings) -> None:
    """Ensure the policy and answer tables exist, and protect the user dimension before its first load."""
    get_or_create_policy_table(namespace)
    get_or_create_answer_table(namespace)
    protect_user_dimension(namespace)


def _run_bronze(namespace: Namespace, settings: RunSettings) -> None:
    feeds = settings.waiting_feeds if settings.catches_up else FEEDS
    load_bronze(namespace, settings.csv_folder, feeds, count_total=False)


def _run_silver(namespace: Namespace, settings: RunSettings) -> None:
    with rebuilding(
        namespace, SILVER_SOURCES, keep_current=settings.catches_up
    ) as tables:
        build_silver(
            namespace,
            read_bronze(namespace, [name.removeprefix("silver_") for name in tables]),
        )


def _run_gold(namespace: Namespace, settings: RunSettings) -> None:
    with rebuilding(
        namespace, DIMENSION_SOURCES, keep_current=settings.catches_up
    ) as dimensions:
        build_gold(
            namespace, dimensions, tally_by=["domain"] if settings.catches_up else []
        )


def _run_governance(namespace: Namespace, settings: RunSettings) -> None:
    set_up_governance(namespace, settings.steward)
    if settings.steward_region:
        update_principal(
            namespace,
            settings.steward,
            pii_access=False,
            allowed_region=settings.steward_region,
        )


TASKS: dict[str, Task] = {
    "setup": _run_setup,
    "bronze": _run_bronze,
    "silver": _run_silver,
    "gold": _run_gold,
    "governance": _run_governance,
    "views": lambda namespace, _: publish_views(namespace),
}

LAYER_TABLES = {
    "bronze": [f"bronze_{feed}" for feed in FEEDS],
    "silver": [f"silver_{feed}" for feed in FEEDS],
    "gold": ["dim_user", "dim_question", "fact_attempt", "agg_domain_accuracy"],
}


class TaskFailedError(RuntimeError):
    """A task failed and its downstream tasks were skipped. Use :func:`repair_run` to resume the run."""


def run_daily(
    namespace: Namespace, settings: RunSettings, tasks: Mapping[str, Task] = TASKS
) -> None:
    """Start a new run of all tasks in the given catalog and schema."""
    states = {name: {"starts": 0, "outcome": "waiting"} for name in tasks}
    namespace.journal(RUN_RECORD).update(settings=asdict(settings), tasks=states)
    repair_run(namespace, tasks)


def repair_run(namespace: Namespace, tasks: Mapping[str, Task] = TASKS) -> None:
    """Resume the latest run with its original settings, running only the tasks that have not succeeded."""
    journal = namespace.journal(RUN_RECORD)
    version, record = journal.latest()
    if not version:
        raise LookupError(
            f"there is no run to repair in {namespace.catalog}.{namespace.schema}"
        )
    settings = RunSettings(**record["settings"])
    states = record["tasks"]
    pending_tasks = [name for name in tasks if states[name]["outcome"] != "succeeded"]
    for index, name in enumerate(pending_tasks):
        log.info("starting task %s in %s.%s", name, namespace.catalog, namespace.schema)
        states[name] = {"starts": states[name]["starts"] + 1, "outcome": "running"}
        journal.update(tasks=states)
        try:
            tasks[name](namespace, settings)
            states[name]["outcome"] = "succeeded"
        except Exception as error:
            states[name]["outcome"] = "failed"
            for downstream_task in pending_tasks[index + 1 :]:
                states[downstream_task]["outcome"] = "skipped"
            raise TaskFailedError(f"task {name} failed: {error}") from error
        finally:
            journal.update(tasks=states)


def is_run_incomplete(namespace: Namespace) -> bool:
    """Return whether the latest run has a task that has not succeeded."""
    _, record = namespace.journal(RUN_RECORD).latest()
    return any(
        state["outcome"] != "succeeded" for state in record.get("tasks", {}).values()
    )


def get_task_states(namespace: Namespace) -> DataFrame:
    """Return the start count and outcome of each task in the latest run."""
    _, record = namespace.journal(RUN_RECORD).latest()
    rows = [
        (name, state["starts"], state["outcome"])
        for name, state in record.get("tasks", {}).items()
    ]
    return create_small_df(
        namespace.spark, rows, "task string, task_starts int, outcome string"
    )


def build_run_report(namespace: Namespace) -> DataFrame:
    """Report the row count of each bronze, silver and gold table, with its task's start count in the latest run."""
    producers = {
        table: task for task, tables in LAYER_TABLES.items() for table in tables
    }
    tasks = create_small_df(
        namespace.spark, producers.items(), "table_name string, task string"
    )
    report = get_row_counts(namespace, list(producers)).join(
        tasks.join(get_task_states(namespace), "task"), "table_name"
    )
    return report.select("table_name", "task", "row_count", "task_starts")
