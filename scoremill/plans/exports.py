"""Type validation and schema inference for learner-uploaded attempt exports, whose values arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trim,
)

from scoremill.functions.casts import (
    conform_to_schema,
    strict_flag,
    strict_id,
    strict_instant,
)
from scoremill.functions.inference import fitting_types, narrowest_type
from scoremill.functions.text import column_named, concat_matching_names
from scoremill.operators.joins import join_lookup
from scoremill.plans.silver import ATTEMPT_TYPES
from scoremill.sources.csv_inspection import SOURCE_FILE

CELL_PARSERS = {
    "attempt_id": strict_id,
    "user_id": strict_id,
    "question_id": strict_id,
    "is_correct": strict_flag,
    "answered_at": strict_instant,
}
EXPORT_TYPES = ("int", "bigint", "double", "timestamp", "boolean")


def typed_attempts(records: DataFrame) -> DataFrame:
    """Parse records into the attempt schema, keeping the raw strings in the ``original`` struct.

    Blank and malformed values both become null, but only columns with malformed values are listed in ``bad_columns``.
    """
    raw = conform_to_schema(
        records, dict.fromkeys([SOURCE_FILE, *ATTEMPT_TYPES], "string")
    )
    parsed_columns = {name: parse(trim(name)) for name, parse in CELL_PARSERS.items()}
    typed = raw.withColumns(parsed_columns | {"original": struct(*ATTEMPT_TYPES)})

    def is_malformed(name: str) -> Column:
        return isnull(name) & (trim(col("original")[name]) != "")

    return typed.withColumn(
        "bad_columns",
        concat_matching_names({name: is_malformed(name) for name in CELL_PARSERS}),
    )


def infer_candidate_types_per_file(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the non-null count (``filled``) and candidate types (``fitting``) per loaded file and header column."""
    join_keys = [SOURCE_FILE, "column_name"]
    headers = ledger.select(
        col("path").alias(SOURCE_FILE), explode("columns").alias("column_name")
    ).distinct()

    def profile_column(name: str) -> Column:
        non_null_count = count(column_named(name))
        type_mask = bit_and(fitting_types(column_named(name)))
        return struct(
            lit(name).alias("column_name"),
            non_null_count.alias("filled"),
            type_mask.alias("fitting"),
        )

    file_profiles = records.groupBy(SOURCE_FILE).agg(
        array(*map(profile_column, records.columns)).alias("profiles")
    )
    return headers.join(
        file_profiles.select(SOURCE_FILE, inline("profiles")), join_keys, "left"
    ).fillna({"filled": 0})


def table_types(file_profiles: DataFrame) -> DataFrame:
    """Infer each column's narrowest ``table_type`` that is compatible with its values across all files."""
    return file_profiles.groupBy("column_name").agg(
        narrowest_type(bit_and("fitting"), EXPORT_TYPES).alias("table_type")
    )


def column_types(file_profiles: DataFrame) -> DataFrame:
    """Compare each file's narrowest column types with the table's to show which files cause type widening."""
    file_type = narrowest_type(col("fitting"), EXPORT_TYPES).alias("file_type")
    joined = join_lookup(file_profiles, table_types(file_profiles), ["column_name"])
    return joined.select(SOURCE_FILE, "column_name", "filled", file_type, "table_type")
