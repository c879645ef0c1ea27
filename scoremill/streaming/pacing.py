"""Debounced, rate-limited refreshes of the live metrics when the answer table changes."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator
from threading import Event

from scoremill.jobs.app import get_or_create_answer_table
from scoremill.sources.namespace import Namespace
from scoremill.streaming.metrics import refresh_live_metrics

log = logging.getLogger(__name__)

MIN_SECONDS_BETWEEN_REFRESHES = 60
QUIET_SECONDS = 30
POLL_SECONDS = 5


class RefreshOnChange:
    """Triggers refreshes by polling the answer table's version, which does not require a Spark job.

    Continuous writes keep resetting the debounce timer, so ``max_wait_seconds`` can cap the debounce delay. The last
    refresh is persisted in the namespace, so the rate limit survives a restart; only the debounce timer of a pending
    change is reset.
    """

    def __init__(
        self,
        namespace: Namespace,
        min_seconds_between: float = MIN_SECONDS_BETWEEN_REFRESHES,
        quiet_seconds: float = QUIET_SECONDS,
        max_wait_seconds: float = math.inf,
    ):
        self.namespace = namespace
        self.min_seconds_between = min_seconds_between
        self.quiet_seconds = quiet_seconds
        self.max_wait_seconds = max_wait_seconds
        self._seen_version: int | None = None
        self._changed_at = -math.inf
        self._pending_since = math.inf

    def poll(self, now: float) -> bool:
        """Run a refresh if one is due at ``now`` (epoch seconds), and return whether it ran."""
        version = get_or_create_answer_table(self.namespace).snapshot().version
        if version != self._seen_version:
            self._seen_version, self._changed_at = version, now
        journal = self.namespace.journal("metric_refreshes")
        _, last_refresh = journal.latest()
        if version == last_refresh.get("answer_version"):
            return False
        self._pending_since = min(self._pending_since, now)
        debounced = (
            now - self._changed_at >= self.quiet_seconds
            or now - self._pending_since >= self.max_wait_seconds
        )
        is_due = (
            debounced
            and now - last_refresh.get("refreshed_at", -math.inf)
            >= self.min_seconds_between
        )
        if is_due:
            refresh_live_metrics(self.namespace)
            journal.update(answer_version=version, refreshed_at=now)
            self._pending_since = math.inf
        return is_due

    def refreshes(
        self, stop: Event, poll_seconds: float = POLL_SECONDS
    ) -> Iterator[float]:
        """Poll using wall-clock time until ``stop`` is set, yielding the start time of each refresh."""
        while not stop.is_set():
            if self.poll(now := time.time()):
                yield now
            stop.wait(poll_seconds)

    def watch(self, stop: Event, poll_seconds: float = POLL_SECONDS) -> None:
        """Run the polling loop until ``stop`` is set, logging the duration of each refresh."""
        for started_at in self.refreshes(stop, poll_seconds):
            log.info(
                "refreshed the live metric in %.1f seconds", time.time() - started_at
            )
