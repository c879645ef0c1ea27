from collections import Counter, defaultdict
from itertools import permutations
from math import sqrt

import pytest
from pyspark.sql.functions import col, desc

from scoremill.plans.grading import sample_questions
from scoremill.queries.quiz import session_question_draw
from tests.definitions import run_reference_sql
from tests.rows import to_multiset


def _group_by_session(sample):
    sessions = defaultdict(list)
    for session, slot, question in sorted(to_multiset(sample).elements()):
        assert slot == len(sessions[session])
        sessions[session].append(question)
    return sessions


def _assert_uniform(counts, outcomes):
    expected = sum(counts.values()) / len(outcomes)
    assert counts.keys() <= set(outcomes)
    chi_squared = sum(
        (counts[outcome] - expected) ** 2 / expected for outcome in outcomes
    )
    assert chi_squared <= len(outcomes) + 5 * sqrt(2 * len(outcomes))


@pytest.fixture
def sessions(spark):
    return spark.range(6000).select(col("id").cast("string").alias("session_id"))


def test_samples_ten_distinct_questions_per_session_uniformly(spark, sample_dir):
    def get_distinct_values(column, table):
        return run_reference_sql(
            f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOTNULL", sample_dir
        )[0].to_pylist()

    samples = _group_by_session(session_question_draw(spark, sample_dir))
    assert samples.keys() == set(get_distinct_values("session_id", "app_submissions"))
    assert {
        (len(questions), len(set(questions))) for questions in samples.values()
    } == {(10, 10)}
    _assert_uniform(
        sum(map(Counter, samples.values()), Counter()),
        get_distinct_values("question_id", "raw_questions"),
    )


def test_permutations_are_uniform_despite_duplicate_questions(frame, sessions):
    bank = frame("question_id bigint", (None,), *zip([*[1] * 50, 2, 3, 4, 5]))
    samples = _group_by_session(sample_questions(sessions, bank, size=3))
    _assert_uniform(
        Counter(map(tuple, samples.values())), list(permutations(range(1, 6), 3))
    )


def test_sample_depends_on_seed_not_partitioning_or_row_order(frame, sessions):
    bank = frame("question_id bigint", *zip(range(30)))
    sample = to_multiset(sample_questions(sessions, bank, seed=1))
    assert sample == to_multiset(
        sample_questions(
            sessions.repartition(3), bank.orderBy(desc("question_id")), seed=1
        )
    )
    assert sample != to_multiset(sample_questions(sessions, bank, seed=2))


@pytest.mark.parametrize("questions", [[], [7], [7, 8, 9]])
def test_returns_all_questions_when_bank_is_smaller_than_sample_size(frame, questions):
    sample = sample_questions(
        frame("session_id string", ("s",), ("s",)),
        frame("question_id bigint", *zip(questions)),
    )
    assert sorted(_group_by_session(sample)["s"]) == questions
