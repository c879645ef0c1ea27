"""Trigger the daily job on feed file arrival and keep live metrics consistent with the rebuilt history."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, lit

from scoremill.frames import create_small_df
from scoremill.jobs import daily
from scoremill.jobs.bronze import FEEDS, get_feed_files
from scoremill.scratch import materialize_with_metrics
from scoremill.sources.csv_loader import find_modified_files
from scoremill.sources.namespace import Namespace
from scoremill.streaming.metrics import refresh_live_metrics

RUN_HISTORY = "run_history"
RUN_SCHEMA = "run_no bigint, started_at timestamp, seconds double, outcome string, new_files bigint"
RUN_FILES = "run_files"
RUN_FILES_SCHEMA = "run_no bigint, feed string, path string"


def run_on_arrival(
    namespace: Namespace,
    settings: daily.RunSettings,
    tasks: Mapping[str, daily.Task] = daily.TASKS,
) -> bool:
    """Run the daily job if any feed has new files or the last run is incomplete, and return whether it ran.

    Up-to-date tables are not rebuilt. Every run is recorded in ``run_history``, including failed runs.
    """
    pending_files = reduce(
        DataFrame.union,
        (_list_pending_files(namespace, settings.csv_folder, feed) for feed in FEEDS),
    )
    files, file_metrics = materialize_with_metrics(
        pending_files, count=count("*"), feeds=collect_set("feed")
    )
    if not file_metrics["count"] and not daily.is_run_incomplete(namespace):
        return False
    # A feed with no files still needs its empty bronze table to be created.
    pending_feeds = [
        feed
        for feed in FEEDS
        if feed in file_metrics["feeds"]
        or not namespace.table(f"bronze_{feed}").exists()
    ]
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    outcome = "failed"
    try:
        daily.run_daily(
            namespace, replace(settings, waiting_feeds=pending_feeds), tasks
        )
        outcome = "succeeded"
    finally:
        with namespace.table(RUN_HISTORY).commit() as commit:
            run_record = (
                commit.version,
                started_at,
                time.monotonic() - timer_start,
                outcome,
                file_metrics["count"],
            )
            commit.append(create_small_df(namespace.spark, [run_record], RUN_SCHEMA))
            commit.append(
                files.select(lit(commit.version).cast("bigint").alias("run_no"), "*"),
                RUN_FILES,
            )
    return True


def run_cycle(namespace: Namespace, settings: daily.RunSettings) -> bool:
    """Ingest new files, then new app answers, and refresh live metrics. Return whether the daily job ran."""
    daily_job_ran = run_on_arrival(namespace, settings)
    if namespace.table("fact_attempt").exists():
        refresh_live_metrics(namespace)
    return daily_job_ran


def get_run_files(namespace: Namespace) -> DataFrame:
    """Return the new files that triggered each recorded run."""
    return (
        namespace.table(RUN_HISTORY).snapshot().side_table(RUN_FILES, RUN_FILES_SCHEMA)
    )


def _list_pending_files(namespace: Namespace, csv_folder: str, feed: str) -> DataFrame:
    modified_files = find_modified_files(
        namespace.table(f"bronze_{feed}").snapshot(),
        get_feed_files(namespace, csv_folder, feed),
    )
    return modified_files.filter("is_waiting").select(lit(feed).alias("feed"), "path")
