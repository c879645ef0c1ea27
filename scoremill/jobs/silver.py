"""Rebuild the four silver tables from bronze."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, count_if, isnull, lit

from scoremill.functions.casts import conform_to_schema
from scoremill.plans import silver
from scoremill.session import run_concurrently
from scoremill.sources.namespace import Namespace

TYPED_EXPORTS = "typed_exports"


class CleaningSpec(NamedTuple):
    """A feed's cleaning function, silver column types and required keys. Rows with a null key are dropped."""

    clean: Callable[[DataFrame], DataFrame]
    types: Mapping[str, str]
    keys: Sequence[str]


CLEANING_SPECS = {
    "users": CleaningSpec(silver.clean_users, silver.USER_TYPES, ["user_id"]),
    "questions": CleaningSpec(
        silver.clean_questions, silver.QUESTION_TYPES, ["question_id"]
    ),
    "attempts": CleaningSpec(
        partial(silver.clean_attempts, rare_repeats=True),
        silver.ATTEMPT_TYPES,
        silver.ATTEMPT_KEYS,
    ),
    "access_control": CleaningSpec(
        silver.clean_access_control, silver.ACCESS_CONTROL_TYPES, ["principal_email"]
    ),
}
SILVER_SOURCES = {
    "silver_users": ["bronze_users"],
    "silver_questions": ["bronze_questions"],
    "silver_attempts": ["bronze_attempts", TYPED_EXPORTS],
    "silver_access_control": ["bronze_access_control"],
}


def read_bronze(
    namespace: Namespace, feeds: Iterable[str] = CLEANING_SPECS
) -> dict[str, DataFrame]:
    """Read each feed's bronze rows as raw strings, so that silver types do not depend on schema inference.

    Once the typed exports table exists, its rows are unioned with the attempts in every subsequent rebuild.
    """
    bronze = {
        feed: namespace.table(f"bronze_{feed}").snapshot().stored() for feed in feeds
    }
    if "attempts" in bronze and namespace.table(TYPED_EXPORTS).exists():
        sources = [bronze["attempts"], namespace.read(TYPED_EXPORTS)]
        bronze["attempts"] = reduce(
            DataFrame.union,
            (conform_to_schema(df, silver.ATTEMPT_TYPES) for df in sources),
        )
    return bronze


def build_silver(namespace: Namespace, bronze: Mapping[str, DataFrame]) -> None:
    """Clean each given feed and overwrite its silver table."""

    def rebuild(feed: str) -> None:
        namespace.table(f"silver_{feed}").replace(
            CLEANING_SPECS[feed].clean(bronze[feed])
        )

    run_concurrently(namespace.spark, rebuild, bronze)


def build_cleaning_report(
    namespace: Namespace, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Report row counts per silver table: bronze input, dropped for a null key, dropped as duplicates, and output."""

    def count_rows(feed: str) -> DataFrame:
        _, types, keys = CLEANING_SPECS[feed]
        null_key = array_contains(array(*map(isnull, keys)), True)
        before = conform_to_schema(bronze[feed], types).select(
            lit(False).alias("stored"), null_key.alias("null_key")
        )
        after = namespace.read(f"silver_{feed}").select(
            lit(True).alias("stored"), lit(False).alias("null_key")
        )
        return before.union(after).select(
            lit(f"silver_{feed}").alias("table_name"),
            count_if(~col("stored")).alias("rows_in"),
            count_if("null_key").alias("rows_null_key"),
            count_if("stored").alias("rows_out"),
        )

    duplicate_count = (col("rows_in") - col("rows_null_key") - col("rows_out")).alias(
        "rows_repeated"
    )
    counts_df = reduce(DataFrame.union, map(count_rows, bronze))
    return counts_df.select(
        "table_name", "rows_in", "rows_null_key", duplicate_count, "rows_out"
    )
