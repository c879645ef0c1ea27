from math import log
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from scoremill.models.prediction import predict_later_attempts
from scoremill.queries.inputs import Inputs
from scoremill.queries.models import TRAINING_CUT_OFF, predict_answer_correct
from tests.rows import to_multiset, records


def _is_after_training_cutoff():
    return col("answered_at") >= lit(TRAINING_CUT_OFF)


def _predict_probabilities(attempts, questions):
    scored = records(predict_later_attempts(attempts, questions, TRAINING_CUT_OFF))
    return {row["attempt_id"]: row["p_correct"] for row in scored}


def test_every_holdout_attempt_gets_valid_probability(spark, data_dir):
    scored = predict_answer_correct(spark, data_dir)
    assert to_multiset(scored.drop("p_correct")) == to_multiset(
        Inputs(spark, data_dir)
        .attempts()
        .filter(_is_after_training_cutoff())
        .drop("answered_at")
    )
    assert all(0 < row["p_correct"] < 1 for row in records(scored))


def test_model_beats_base_rate_on_holdout(spark, sample_dir):
    base_rate = (
        Inputs(spark, sample_dir)
        .attempts()
        .filter(~_is_after_training_cutoff())
        .selectExpr("avg(int(is_correct))")
        .first()[0]
    )
    scored = records(predict_answer_correct(spark, sample_dir).dropna())

    def log_loss(predict):
        return mean(
            -log(predict(row) if row["is_correct"] else 1 - predict(row))
            for row in scored
        )

    assert log_loss(lambda row: row["p_correct"]) < 0.9 * log_loss(lambda _: base_rate)


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    flipped = inputs.attempts().withColumn(
        "is_correct", col("is_correct") != _is_after_training_cutoff()
    )
    assert _predict_probabilities(flipped, inputs.questions()) == pytest.approx(
        _predict_probabilities(inputs.attempts(), inputs.questions())
    )


def test_probability_defaults_to_half_without_training_data(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    assert set(
        _predict_probabilities(
            inputs.attempts().filter(_is_after_training_cutoff()), inputs.questions()
        ).values()
    ) == {0.5}
