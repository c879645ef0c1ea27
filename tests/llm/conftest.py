"""Input DataFrame fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def table(frame) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition DataFrames with extra columns that clash with operator column names."""

    def make_df(rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
        return (
            frame(schema, *rows)
            .repartition(3)
            .withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
        )

    return make_df
