import math
from threading import Event

import pytest

from scoremill import schemas
from scoremill.jobs.app import get_or_create_answer_table
from scoremill.jobs.maintenance import recluster
from scoremill.streaming import metrics, pacing
from tests.rows import to_multiset
from tests.school import answer

FACT_SCHEMA = "domain string, is_correct boolean"


@pytest.fixture
def save(frame, namespace):
    return lambda *rows: get_or_create_answer_table(namespace).append(
        frame(schemas.APP_ATTEMPTS, *rows)
    )


def test_evaluates_all_quality_rules_for_each_answer(frame, namespace, save):
    namespace.table("fact_attempt").replace(frame(FACT_SCHEMA, ("optics", False)))
    save(
        answer("good"),
        answer("two", result=2),
        answer("all null", None, None, None),
        answer("untimed", at=None),
    )
    expected = [
        ("valid_is_correct", 2, 2),
        ("valid_question_id", 3, 1),
        ("valid_answered_at", 2, 2),
        ("all_rules", 1, 3),
    ]
    assert to_multiset(metrics.refresh_live_metrics(namespace)) == to_multiset(expected)
    assert to_multiset(namespace.read(metrics.DOMAIN_ACCURACY)) == to_multiset(
        [("optics", 2, 1, 50.0)]
    )


def test_domain_accuracy_reflects_fact_rebuild_and_ignores_compaction(
    frame, namespace, save
):
    namespace.table("fact_attempt").replace(frame(FACT_SCHEMA, ("optics", False)))
    save(answer("a"))
    metrics.refresh_live_metrics(namespace)
    namespace.table("fact_attempt").replace(frame(FACT_SCHEMA, ("law", None)))
    recluster(get_or_create_answer_table(namespace), ["answered_at"])
    save(answer("b", result=0))
    metrics.refresh_live_metrics(namespace)
    assert to_multiset(namespace.read(metrics.DOMAIN_ACCURACY)) == to_multiset(
        [("optics", 2, 1, 50.0), ("law", 1, None, None)]
    )


@pytest.mark.parametrize(
    ("saved_at", "restarted_at", "refreshed_at"),
    [
        ([0], None, [30]),
        ([0, 20, 40], None, [70]),
        ([0, 40], None, [30, 90]),
        ([0, 100], None, [30, 130]),
        ([0], 50, [30]),
        ([0, 40], 50, [30, 90]),
    ],
)
def test_refreshes_are_debounced_and_throttled(
    namespace, save, monkeypatch, saved_at, restarted_at, refreshed_at
):
    monkeypatch.setattr(pacing, "refresh_live_metrics", lambda _: None)
    watcher = pacing.RefreshOnChange(namespace)
    refresh_times = []
    for second in range(0, 200, 10):
        if second in saved_at:
            save(answer(str(second)))
        if second == restarted_at:
            watcher = pacing.RefreshOnChange(namespace)
        if watcher.poll(second):
            refresh_times.append(second)
    assert refresh_times == refreshed_at


@pytest.mark.parametrize(
    ("max_wait", "refreshed_at"), [(math.inf, []), (100, [100, 220])]
)
def test_continuous_writes_trigger_refresh_only_with_max_wait(
    namespace, save, monkeypatch, max_wait, refreshed_at
):
    monkeypatch.setattr(pacing, "refresh_live_metrics", lambda _: None)
    watcher = pacing.RefreshOnChange(namespace, max_wait_seconds=max_wait)
    for second in range(0, 240, 20):
        save(answer(str(second)))
        assert watcher.poll(second) == (second in refreshed_at)


def test_watch_polls_until_stopped(namespace, monkeypatch):
    stop_event = Event()
    monkeypatch.setattr(pacing, "refresh_live_metrics", lambda _: stop_event.set())
    pacing.RefreshOnChange(namespace, quiet_seconds=0.05).watch(
        stop_event, poll_seconds=0.01
    )
    assert stop_event.is_set()
