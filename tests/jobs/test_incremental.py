import pytest

from scoremill import schemas
from scoremill.jobs import incremental
from scoremill.jobs.gold import build_fact_and_aggregate
from scoremill.jobs.incremental import merge_attempts, update_aggregate
from scoremill.jobs.silver import build_silver
from scoremill.sources.tables import Snapshot
from tests.rows import to_multiset
from tests.school import attempt

QUESTIONS_SCHEMA = "question_id bigint, domain string"
INITIAL_ATTEMPTS = [
    attempt(1, user=1, question=10, result=1, at=5),
    attempt(2, user=2, question=10, result=0, at=5),
]


@pytest.fixture
def deliver(frame, namespace):
    """Return a function that merges a batch, updates the aggregate and returns the aggregate's rows."""
    namespace.table("silver_questions").replace(
        frame(QUESTIONS_SCHEMA, (10, "optics"), (20, None))
    )

    def process_batch(batch_no, *rows):
        merge_attempts(namespace, frame(schemas.RAW_ATTEMPTS, *rows), batch_no)
        update_aggregate(namespace)
        return to_multiset(namespace.read("agg_domain_accuracy").drop("graded"))

    return process_batch


@pytest.mark.parametrize("range_bits", [0, 20], ids=["long history", "short history"])
def test_upsert_retracts_replaced_attempt_and_deletes_empty_group(
    deliver, namespace, monkeypatch, range_bits
):
    monkeypatch.setattr(incremental, "ATTEMPT_RANGE_BITS", range_bits)
    monkeypatch.setattr(incremental, "USER_RANGE_BITS", range_bits)
    assert deliver(1, *INITIAL_ATTEMPTS) == to_multiset(
        [(1, "optics", 1, 1, 100.0), (2, "optics", 1, 0, 0.0)]
    )
    second_batch = [
        attempt(1, user=3, question=20, result=None, at=4),
        attempt(2, user=2, question=10, result=1, at=6),
    ]
    expected = to_multiset([(3, None, 1, None, None), (2, "optics", 1, 0, 0.0)])
    assert deliver(2, *second_batch) == expected
    assert deliver(3, *INITIAL_ATTEMPTS, *second_batch) == expected
    assert to_multiset(
        namespace.read("silver_attempts").select("attempt_id", "batch_no")
    ) == to_multiset([(1, 2), (2, 1)])


def test_only_changed_groups_are_written(deliver, namespace):
    deliver(1, *INITIAL_ATTEMPTS, attempt(3, user=1, question=10, result=None))
    assert (1, "optics", 2, None, None) in deliver(
        2, attempt(1, user=1, question=10, result=None, at=None)
    )
    snapshot = namespace.table("agg_domain_accuracy").snapshot()
    assert to_multiset(
        snapshot.appended_since(snapshot.version - 1).select("user_id")
    ) == to_multiset([(1,)])
    update_aggregate(namespace)
    assert snapshot.table.snapshot().version == snapshot.version


def test_aggregate_reflects_rebuilds_between_batches(deliver, frame, namespace):
    deliver(1, *INITIAL_ATTEMPTS)
    namespace.table("silver_questions").replace(frame(QUESTIONS_SCHEMA, (10, "law")))
    assert deliver(2) == to_multiset([(1, "law", 1, 1, 100.0), (2, "law", 1, 0, 0.0)])
    build_silver(
        namespace, {"attempts": frame(schemas.RAW_ATTEMPTS, INITIAL_ATTEMPTS[0])}
    )
    assert deliver(3) == to_multiset([(1, "law", 1, 1, 100.0)])
    build_fact_and_aggregate(namespace)
    assert deliver(4, attempt(9, user=1, question=10, result=0)) == to_multiset(
        [(1, "law", 2, 1, 50.0)]
    )


def test_small_batch_with_late_row_prunes_history_partitions(
    deliver, frame, namespace, monkeypatch
):
    monkeypatch.setattr(incremental, "ATTEMPT_RANGE_BITS", 6)
    monkeypatch.setattr(incremental, "USER_RANGE_BITS", 6)
    deliver(1, *[attempt(i, user=i, question=10, result=1, at=5) for i in range(2000)])
    scanned_partitions = set()
    original_scan = Snapshot.scan

    def scan_spy(snapshot, folders, *args):
        scanned_partitions.update(
            (snapshot.table.path, folder) for folder in folders if "=" in folder
        )
        return original_scan(snapshot, folders, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "scan", scan_spy)
        late_and_new_rows = [
            attempt(i, user=i, question=10, result=0, at=4) for i in (3, 2000)
        ]
        merge_attempts(namespace, frame(schemas.RAW_ATTEMPTS, *late_and_new_rows), 2)
        update_aggregate(namespace)
    assert (
        len(scanned_partitions) == 4
        and len(namespace.table("silver_attempts").snapshot().folders()) == 32
    )
    assert namespace.read("agg_domain_accuracy").groupBy().sum(
        "attempts", "correct"
    ).first() == (2001, 1999)
