from dataclasses import replace
from pathlib import Path

import pytest

from scoremill import AccessDeniedError, Reader, schemas
from scoremill.jobs import arrival, daily
from scoremill.jobs.bronze import load_bronze
from scoremill.jobs.gold import build_dimensions
from scoremill.jobs.incremental import merge_attempts
from scoremill.jobs.silver import TYPED_EXPORTS
from scoremill.streaming.metrics import refresh_domain_accuracy
from tests.awkward import write_files
from tests.effort import effort
from tests.rows import to_multiset
from tests.school import DOMAIN_SUMMARY, FEEDS, STEWARD, answer, attempt

HEADER = "attempt_id,user_id,question_id,is_correct,answered_at\n"


def _get_table_versions(namespace, *tasks):
    return {
        name: namespace.table(name).snapshot().version
        for task in tasks
        for name in daily.LAYER_TABLES[task]
    }


def _land_attempts(csv_folder, count):
    lines = (f"{attempt_id},1,10,1,\n" for attempt_id in range(100, 100 + count))
    write_files(Path(csv_folder), {"attempts/many.csv": HEADER + "".join(lines)})


def test_daily_run_builds_governed_views_and_ingests_each_file_once(
    namespace, csv_folder
):
    settings = daily.RunSettings(csv_folder, STEWARD, steward_region="north")
    reader = Reader(namespace, STEWARD)
    daily.run_daily(namespace, settings)
    assert to_multiset(reader.read("v_domain_summary")) == to_multiset(DOMAIN_SUMMARY)
    assert to_multiset(reader.read("v_region_summary")) == to_multiset(
        [("north", 3, 66.7)]
    )
    assert to_multiset(reader.read("v_hard_questions")) == to_multiset(
        [(10, "optics", "Is light\na wave?", 3, 66.7)]
    )
    assert to_multiset(
        reader.read("v_attempt_enriched").select("email")
    ) == to_multiset([("***@north.test",)] * 3)
    assert dict(namespace.read("bronze_attempts").dtypes)["answered_at"] == "timestamp"

    write_files(
        Path(csv_folder),
        {
            "attempts/day-2.csv": "question_id,user_id,attempt_id,is_correct,os\n20,2,8,0,x\n"
        },
    )
    daily.run_daily(namespace, settings)
    assert namespace.read("bronze_attempts").count() == 9
    assert to_multiset(reader.read("v_domain_summary")) == to_multiset(
        [("optics", 3, 2, 66.7), ("law", 3, 1, 33.3)]
    )
    assert namespace.read("access_policy").count() == 1


def test_repair_resumes_from_failed_task(namespace, csv_folder):
    def failing_gold_task(namespace, _):
        build_dimensions(namespace)
        raise InterruptedError

    with pytest.raises(daily.TaskFailedError, match="gold"):
        daily.run_daily(
            namespace,
            daily.RunSettings(csv_folder, STEWARD),
            daily.TASKS | {"gold": failing_gold_task},
        )
    upstream_states = [(task, 1, "succeeded") for task in ("setup", "bronze", "silver")]
    remaining_states = [
        ("gold", 1, "failed"),
        ("governance", 0, "skipped"),
        ("views", 0, "skipped"),
    ]
    assert to_multiset(daily.get_task_states(namespace)) == to_multiset(
        upstream_states + remaining_states
    )
    with pytest.raises(AccessDeniedError):
        Reader(namespace, "stranger").read("dim_user")
    versions = _get_table_versions(namespace, "bronze", "silver")

    daily.repair_run(namespace)
    remaining_states = [
        ("gold", 2, "succeeded"),
        ("governance", 1, "succeeded"),
        ("views", 1, "succeeded"),
    ]
    assert to_multiset(daily.get_task_states(namespace)) == to_multiset(
        upstream_states + remaining_states
    )
    assert _get_table_versions(namespace, "bronze", "silver") == versions
    assert to_multiset(
        Reader(namespace, STEWARD).read("v_domain_summary")
    ) == to_multiset(DOMAIN_SUMMARY)


def test_missing_feed_fails_run(namespace, tmp_path):
    with pytest.raises(LookupError, match="no run to repair"):
        daily.repair_run(namespace)
    with pytest.raises(daily.TaskFailedError, match="bronze.*users.csv"):
        daily.run_daily(
            namespace, daily.RunSettings(write_files(tmp_path / "nothing", {}), STEWARD)
        )


def test_catalogs_isolate_tables_load_records_and_policies(
    frame, namespace, csv_folder
):
    dev_namespace = replace(namespace, catalog="learn_dev")
    namespace.table("app_attempts").append(frame(schemas.APP_ATTEMPTS, answer("a")))
    daily.run_daily(dev_namespace, daily.RunSettings(csv_folder, "developer"))
    daily.run_daily(namespace, daily.RunSettings(csv_folder, STEWARD))

    assert Reader(namespace, STEWARD).read("v_all_attempts").count() == 6
    assert Reader(dev_namespace, "developer").read("v_all_attempts").count() == 5
    assert [
        Reader(catalog, "developer").read("dim_user").count()
        for catalog in (dev_namespace, namespace)
    ] == [2, 0]


def test_guest_cannot_read_pii_from_any_layer_or_file(namespace, csv_folder):
    daily.run_daily(namespace, daily.RunSettings(csv_folder, STEWARD))
    guest = Reader(namespace, "guest")
    assert (
        guest.read("dim_user").isEmpty()
        and guest.sql("SELECT email FROM v_attempt_enriched").isEmpty()
    )
    for name in (
        "bronze_users",
        "silver_users",
        "access_policy",
        "app_attempts",
        "v_all_attempts",
    ):
        with pytest.raises(AccessDeniedError):
            guest.read(name)
    for source in (
        "bronze_users",
        f"parquet.`{namespace.table('dim_user').path}/v0000000001/rows`",
    ):
        with pytest.raises(AccessDeniedError):
            guest.sql(f"SELECT email FROM {source}")


def test_job_triggers_only_on_new_files_or_after_failure(frame, namespace, csv_folder):
    settings = daily.RunSettings(csv_folder, STEWARD)
    with pytest.raises(daily.TaskFailedError):
        arrival.run_on_arrival(
            namespace, settings, daily.TASKS | {"silver": lambda *_: 1 / 0}
        )
    assert arrival.run_cycle(namespace, settings)
    assert to_multiset(namespace.read("live_domain_accuracy")) == to_multiset(
        DOMAIN_SUMMARY
    )
    namespace.table("app_attempts").append(frame(schemas.APP_ATTEMPTS, answer("a")))
    assert not arrival.run_cycle(namespace, settings)
    assert ("optics", 4, 3, 75.0) in to_multiset(namespace.read("live_domain_accuracy"))
    history_df = (
        namespace.read(arrival.RUN_HISTORY)
        .filter("seconds > 0")
        .select("run_no", "outcome", "new_files")
    )
    assert to_multiset(history_df) == to_multiset(
        [(1, "failed", 4), (2, "succeeded", 0)]
    )
    assert to_multiset(
        arrival.get_run_files(namespace).select("run_no")
    ) == to_multiset([(1,)] * 4)


def test_cycle_rebuilds_only_stale_tables_and_matches_full_run(namespace, csv_folder):
    settings = daily.RunSettings(csv_folder, STEWARD)
    arrival.run_cycle(namespace, settings)
    old_versions = _get_table_versions(namespace, "silver", "gold")
    # Synthetic data: a correction, a duplicate row, null keys and results, a null domain and a reworded question.
    attempts = "1,1,10,0,2025-02-01 10:00:00\n8,1,20,1,\n8,1,20,1,\n,1,10,1,\n9,1,,1,\n10,2,30,,\n"
    questions = "question_id,domain,question\n30,,\n20,law,And a crime?\n,law,Lost\n"
    write_files(
        Path(csv_folder),
        {"attempts/day-2.csv": HEADER + attempts, "questions/more.csv": questions},
    )

    arrival.run_cycle(namespace, settings)
    new_versions = _get_table_versions(namespace, "silver", "gold")
    unchanged_tables = {
        name for name in old_versions if old_versions[name] == new_versions[name]
    }
    assert unchanged_tables == {"silver_users", "silver_access_control", "dim_user"}
    expected_accuracy = [
        ("optics", 3, 1, 33.3),
        ("law", 6, 4, 66.7),
        (None, 1, None, None),
    ]
    assert to_multiset(namespace.read("live_domain_accuracy")) == to_multiset(
        expected_accuracy
    )

    contents = {name: to_multiset(namespace.read(name)) for name in new_versions}
    daily.run_daily(namespace, settings)
    assert _get_table_versions(namespace, "silver", "gold") == {
        name: version + 1 for name, version in new_versions.items()
    }
    assert {
        name: to_multiset(namespace.read(name)) for name in new_versions
    } == contents


def test_cycle_rebuilds_tables_invalidated_by_other_jobs(frame, namespace, csv_folder):
    settings = daily.RunSettings(csv_folder, STEWARD)
    arrival.run_on_arrival(namespace, settings)
    merge_attempts(namespace, frame(schemas.RAW_ATTEMPTS, attempt(50, 1, 10, 1)), 1)
    namespace.table("dim_user").replace(namespace.read("dim_user").limit(1))
    write_files(
        Path(csv_folder), {"access_control/again.csv": FEEDS["access_control.csv"]}
    )
    arrival.run_on_arrival(namespace, settings)
    assert [namespace.read(name).count() for name in ("dim_user", "fact_attempt")] == [
        2,
        5,
    ]

    namespace.table(TYPED_EXPORTS).replace(
        frame(schemas.RAW_ATTEMPTS, attempt(51, 1, 10, 1))
    )
    write_files(
        Path(csv_folder), {"access_control/once-more.csv": FEEDS["access_control.csv"]}
    )
    arrival.run_on_arrival(namespace, settings)
    assert namespace.read("fact_attempt").count() == 6


def test_cycle_creates_empty_tables_for_feed_without_files(namespace, tmp_path):
    folder = write_files(
        tmp_path / "feeds",
        {name: text for name, text in FEEDS.items() if "attempts" not in name},
    )
    Path(folder, "attempts").mkdir()
    assert arrival.run_cycle(namespace, daily.RunSettings(folder, STEWARD))
    assert all(
        namespace.read(name).isEmpty()
        for name in ("bronze_attempts", "fact_attempt", "live_domain_accuracy")
    )


def test_live_metric_scans_fact_table_only_if_changed_since_run(
    spark, namespace, csv_folder
):
    _land_attempts(csv_folder, 997)
    arrival.run_on_arrival(namespace, daily.RunSettings(csv_folder, STEWARD))
    with effort(spark) as task_metrics:
        refresh_domain_accuracy(namespace)
    assert 0 < task_metrics.read_rows < 100
    assert to_multiset(namespace.read("live_domain_accuracy")) == to_multiset(
        [("optics", 1000, 999, 99.9), ("law", 2, 1, 50.0)]
    )

    namespace.table("fact_attempt").append(
        namespace.read("fact_attempt").filter("domain = 'law'")
    )
    refresh_domain_accuracy(namespace)
    assert ("law", 4, 2, 50.0) in to_multiset(namespace.read("live_domain_accuracy"))


def test_bronze_task_does_not_rescan_loaded_rows(spark, namespace, csv_folder):
    settings = daily.RunSettings(csv_folder, STEWARD)
    bronze_only = {"bronze": daily.TASKS["bronze"]}
    _land_attempts(csv_folder, 989)
    # Synthetic data: an empty file, a duplicate row and an all-null row.
    write_files(
        Path(csv_folder),
        {
            "attempts/empty.csv": "",
            "attempts/odd.csv": HEADER + "8,1,20,,\n" * 2 + ",,,,\n",
        },
    )
    daily.run_daily(namespace, settings, bronze_only)
    with effort(spark) as task_metrics:
        daily.run_daily(namespace, settings, bronze_only)
    assert 0 < task_metrics.read_rows < 100
    row_counts = [
        (report.rows_added, report.rows_total)
        for report in load_bronze(namespace, csv_folder).values()
    ]
    assert row_counts == [(0, 4), (0, 2), (0, 1000), (0, 1)]
