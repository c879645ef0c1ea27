"""Holding a result to its definition in SQL, which DuckDB evaluates over the same extracts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scoremill import schemas

# Two engines add floating-point numbers in different orders, which shows far below this many decimals.
COMPARED_DECIMALS = 9


def get_queries_with_reference_sql(
    queries: ModuleType, definitions: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """The functions of a module that have a ``NAME_SQL`` definition, each with that SQL."""
    return {
        name: (function, getattr(definitions, f"{name.upper()}_SQL"))
        for name, function in vars(queries).items()
        if getattr(function, "__module__", None) == queries.__name__
        and hasattr(definitions, f"{name.upper()}_SQL")
    }


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of DuckDB SQL in which every extract of a folder is a view."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in schemas.BY_TABLE:
            extract = Path(data_dir, f"{name}.parquet")
            database.read_parquet(
                str(extract / "*.parquet" if extract.is_dir() else extract)
            ).create_view(name)
        return database.sql(sql).to_arrow_table()


def _to_multiset(table: pa.Table) -> Counter:
    def comparable(value: object) -> object:
        return round(value, COMPARED_DECIMALS) if isinstance(value, float) else value

    return Counter(
        zip(
            *[map(comparable, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def assert_matches_reference_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The same columns with the same types, and every row equally often."""
    actual = result.toArrow()
    expected = run_reference_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    surplus = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not surplus and not missing
    ), f"surplus: {surplus.most_common(3)}, missing: {missing.most_common(3)}"
