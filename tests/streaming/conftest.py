from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from scoremill.sources.tables import Commit


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a helper that injects commit failures into a job and restarts it until it completes.

    For each table, the first commit with metadata (``notes``) fails before publishing and the second fails after.
    """
    original_publish = Commit.publish

    def run(job):
        attempts_by_table = {}

        def flaky_publish(commit):
            attempt = (
                next(attempts_by_table.setdefault(commit.base.table.path, count()))
                if commit.notes
                else 2
            )
            if attempt > 0:
                original_publish(commit)
            if attempt < 2:
                raise InterruptedError("staged crash")

        with monkeypatch.context() as patch:
            patch.setattr(Commit, "publish", flaky_publish)
            while True:
                try:
                    job()
                    break
                except (InterruptedError, StreamingQueryException) as error:
                    assert "staged crash" in str(error)
        assert attempts_by_table

    return run
