"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from scoremill.frames import create_small_df
from scoremill.session import build_session, temporary_setting
from scoremill.sources.namespace import Namespace
from tests.awkward import generate_edge_case_tables, write_extracts, write_files
from tests.school import FEEDS

pytest.register_assert_rewrite("tests.definitions")

# A fractional-hour UTC offset exposes any dependence on the session time zone.
SESSION_ZONE = "Asia/Kathmandu"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.session.timeZone": SESSION_ZONE,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the test ends."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_setting(spark, key, value)
        )


@pytest.fixture
def namespace(spark: SparkSession, tmp_path: Path) -> Namespace:
    return Namespace(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def csv_folder(tmp_path: Path) -> str:
    return write_files(tmp_path / "feeds", FEEDS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample extracts")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic sample, edge-case and empty extracts."""
    return request.getfixturevalue(f"{request.param}_dir")
