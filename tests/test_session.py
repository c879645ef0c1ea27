from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scoremill.scratch import (
    SHARED_FOLDER_SETTING,
    materialize_with_metrics,
    get_shared_folder,
)
from scoremill.session import TUNING_DEFAULTS, run_concurrently


def test_user_config_overrides_tuning_defaults(spark):
    overridden = [
        key for key, value in TUNING_DEFAULTS.items() if spark.conf.get(key) != value
    ]
    assert overridden == ["spark.sql.session.timeZone"]


def test_intermediate_results_are_written_to_configured_shared_folder(spark):
    df, metrics = materialize_with_metrics(spark.range(4), total=F.sum("id"))
    assert metrics == {"total": 6}
    assert df.inputFiles()
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in df.inputFiles()
    )


def test_shared_folder_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_finishes_all_tasks_before_raising(spark):
    processed = []

    def divide_twelve_by(divisor):
        processed.append(divisor)
        return 12 // divisor

    assert run_concurrently(spark, divide_twelve_by, [1, 2, 3]) == [12, 6, 4]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, divide_twelve_by, [0, 4])
    assert 4 in processed
