import random

import numpy as np
import pytest

from scoremill.models import ability
from scoremill.models.ability import TOLERANCE, fit_ability_and_difficulty
from scoremill.queries.layers_sql import SILVER_ATTEMPTS_SQL
from scoremill.queries.models import ability_difficulty_fit
from tests.definitions import run_reference_sql
from tests.effort import effort
from tests.rows import to_multiset

_RNG = random.Random(0)
ATTEMPT_CASES = {
    "one answer": [(1, 1, True)],
    "always right": [
        (user, question, True)
        for user in range(3)
        for question in range(3)
        for _ in range(300)
    ],
    "one hot pair": [(0, 0, index < 4000) for index in range(5000)]
    + [(0, 1, False), (1, 0, False), (2, 2, None)],
    "a chain": [
        (user, user + offset, bool(offset))
        for user in range(10)
        for offset in (0, 1)
        for _ in range(40)
    ],
    "a kiosk": [
        (
            _RNG.choice([0, _RNG.randrange(300)]),
            _RNG.randrange(300),
            _RNG.random() < 0.7,
        )
        for _ in range(6000)
    ],
}


def _solve_with_full_hessian(attempts):
    """Return each entity's attempt count and its estimate from Newton's method."""
    pairs = [
        (("user", user), ("question", question))
        for user, question, is_correct in attempts
        if is_correct is not None
    ]
    outcomes = np.array(
        [is_correct for *_, is_correct in attempts if is_correct is not None], float
    )
    attempt_counts = to_multiset(entity for pair in pairs for entity in pair)
    entity_index = {entity: i for i, entity in enumerate(attempt_counts)}
    users, questions = (
        np.array([entity_index[pair[side]] for pair in pairs], int) for side in (0, 1)
    )
    estimates = np.zeros(len(entity_index))
    for _ in range(30):
        p_correct = 1 / (1 + np.exp(estimates[questions] - estimates[users]))
        gradient = estimates.copy()
        hessian = np.eye(len(entity_index))
        for row_idx, col_idx, sign in ((users, questions, 1), (questions, users, -1)):
            np.add.at(gradient, row_idx, sign * (p_correct - outcomes))
            np.add.at(hessian, (row_idx, row_idx), p_correct * (1 - p_correct))
            np.add.at(hessian, (row_idx, col_idx), -p_correct * (1 - p_correct))
        estimates -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max(initial=0) < 1e-6
    return {
        entity: (attempt_counts[entity], estimates[i])
        for entity, i in entity_index.items()
    }


def _assert_close_to_reference(fit_df, attempts):
    expected = _solve_with_full_hessian(attempts)
    for entity, entity_id, count, estimate in to_multiset(fit_df).elements():
        expected_count, expected_estimate = expected.pop((entity, entity_id))
        assert count == expected_count
        assert abs(estimate - expected_estimate) <= TOLERANCE
    assert not expected


@pytest.mark.parametrize("shape", ATTEMPT_CASES)
def test_fit_matches_reference_on_edge_cases(frame, shape):
    attempts = frame(
        "user_id bigint, question_id bigint, is_correct boolean", *ATTEMPT_CASES[shape]
    )
    _assert_close_to_reference(
        fit_ability_and_difficulty(attempts), ATTEMPT_CASES[shape]
    )


def test_fit_matches_reference_on_extracts(spark, data_dir):
    attempts = run_reference_sql(
        f"SELECT user_id, question_id, is_correct FROM ({SILVER_ATTEMPTS_SQL})",
        data_dir,
    ).to_pylist()
    _assert_close_to_reference(
        ability_difficulty_fit(spark, data_dir),
        [tuple(row.values()) for row in attempts],
    )


def test_fit_matches_reference_with_many_tiles(frame, monkeypatch):
    monkeypatch.setattr(ability, "CELLS_PER_TILE", 1000)
    monkeypatch.setattr(ability, "PASSES_PER_STORE", 3)
    attempts = frame(
        "user_id bigint, question_id bigint, is_correct boolean",
        *ATTEMPT_CASES["a kiosk"],
    )
    _assert_close_to_reference(
        fit_ability_and_difficulty(attempts), ATTEMPT_CASES["a kiosk"]
    )


def test_iterations_do_not_reshuffle_attempts(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    n_attempts = 40_000
    attempts = spark.range(n_attempts).selectExpr(
        "id % 200 AS user_id",
        "id DIV 200 AS question_id",
        "pmod(hash(id), 300) < id % 200 + 50 AS is_correct",
    )
    with effort(spark) as metrics:
        fit_df = fit_ability_and_difficulty(attempts)
    assert fit_df.count() == 400
    assert n_attempts <= metrics.shuffled_rows < 3 * n_attempts
