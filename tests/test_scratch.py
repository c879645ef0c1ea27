from pathlib import Path
from urllib.parse import urlparse

import pytest

from scoremill.scratch import SHUFFLE_CLEANUP_SETTING, materialize, temporary_steps
from scoremill.session import temporary_setting
from tests.rows import values


def test_temporary_steps_deletes_only_its_own_files_on_failure(spark):
    with pytest.raises(InterruptedError), temporary_steps(spark) as steps:
        intermediate_df = steps.store(spark.range(1))
        paths = intermediate_df.inputFiles()
        result_df = materialize(intermediate_df)
        raise InterruptedError
    assert paths and not any(Path(urlparse(path).path).exists() for path in paths)
    assert values(result_df) == [0]


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    first, second = (
        temporary_setting(spark, SHUFFLE_CLEANUP_SETTING, "true") for _ in range(2)
    )
    for context in (first, second):
        context.__enter__()
    for context, expected in ((first, "true"), (second, "false")):
        context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == expected
