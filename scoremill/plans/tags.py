"""Column and table tags. Functions take either the tag registry or the assignment log it is built from."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    flatten,
    isnull,
    lit,
    map_entries,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from scoremill.functions.masks import MASK_BY_TAG, detect_pii_tags
from scoremill.functions.text import column_named
from scoremill.operators.dedup import keep_first

TAG_KEY = ("catalog_name", "schema_name", "table_name", "column_name", "tag_name")


def current_tags(assignments: DataFrame) -> DataFrame:
    """Return the latest assignment per object and tag. A null ``column_name`` denotes a table-level tag."""
    level = when(isnull("column_name"), "table").otherwise("column")
    return keep_first(assignments, TAG_KEY, [desc("assignment_id")]).withColumn(
        "tag_level", level
    )


def filter_by_schema(tags: DataFrame, catalog: str, schema: str) -> DataFrame:
    """Filter tags to one schema, since table names are not unique across schemas."""
    return tags.filter(
        (col("catalog_name") == catalog) & (col("schema_name") == schema)
    )


def columns_tagged(tags: DataFrame, tag: str) -> DataFrame:
    """Return the columns that have ``tag``, with its current value, ordered by table and column."""
    column_tags = tags.filter((col("tag_name") == tag) & col("column_name").isNotNull())
    return (
        current_tags(column_tags)
        .select(*TAG_KEY, "tag_value")
        .orderBy("table_name", "column_name")
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which are the only ones that can be masked."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def masking_tags(
    tags: DataFrame, tables: Mapping[str, DataFrame], tag_names: list[str]
) -> dict[str, dict[str, set[str]]]:
    """Return ``{table: {column: tags}}`` for the string columns in ``tables`` tagged with any of ``tag_names``.

    The result is used to build a projection, so it must be collected to the driver. It has at most one row per string
    column and tag name.
    """
    is_string_column = lit(False)
    for table, df in tables.items():
        is_string_column |= (col("table_name") == table) & col("column_name").isin(
            text_columns(df)
        )
    matching_tags = tags.filter(is_string_column & col("tag_name").isin(tag_names))
    tags_by_table = {}
    for table, column, tag in (
        matching_tags.select("table_name", "column_name", "tag_name")
        .distinct()
        .collect()
    ):
        tags_by_table.setdefault(table, {}).setdefault(column, set()).add(tag)
    return tags_by_table


def sensitive_tables(tags: DataFrame) -> DataFrame:
    """Return the ``full_name`` of every table with a column tagged as PII."""
    pii_tags = tags.filter(
        col("tag_name").isin(*MASK_BY_TAG) & col("column_name").isNotNull()
    )
    return pii_tags.select(
        concat_ws(".", "catalog_name", "schema_name", "table_name").alias("full_name")
    ).distinct()


def _nested_text_fields(
    path: str, values: Column, dtype: DataType
) -> Iterator[tuple[str, Column]]:
    """Recursively yield the dotted path and value array of each string field in ``values``, an array of ``dtype``."""
    if isinstance(dtype, StringType):
        yield path, values
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from _nested_text_fields(
                f"{path}.{field.name}", values[field.name], field.dataType
            )
    elif isinstance(dtype, ArrayType):
        yield from _nested_text_fields(
            path, flatten(array_compact(values)), dtype.elementType
        )
    elif isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        yield from _nested_text_fields(
            path, transform(values, lambda x: map_entries(x)), ArrayType(entry_type)
        )


def _text_cells(table: str, df: DataFrame) -> DataFrame:
    fields = (
        _nested_text_fields(field.name, array(column_named(field.name)), field.dataType)
        for field in df.schema
    )
    values_by_path = create_map(
        *chain.from_iterable((lit(path), values) for path, values in chain(*fields))
    )
    unpivoted = df.select(
        explode(values_by_path.cast("map<string, array<string>>")).alias(
            "column_name", "cells"
        )
    )
    return unpivoted.select(
        lit(table).alias("table_name"), "column_name", explode("cells").alias("cell")
    )


def detect_pii_columns(tables: Mapping[str, DataFrame], tags: DataFrame) -> DataFrame:
    """Find string columns and nested fields that appear to contain PII, and flag whether they have the matching tag.

    A tag-based policy protects only tagged columns, so a row with ``is_tagged`` false is a possible leak.
    """
    column_keys = ["table_name", "column_name"]
    cells = reduce(
        DataFrame.union, (_text_cells(name, df) for name, df in tables.items())
    )
    tag_counts = [
        (lit(tag), count_if(array_contains("kinds", tag))) for tag in MASK_BY_TAG
    ]
    stats = (
        cells.dropna()
        .withColumn("kinds", detect_pii_tags(col("cell")))
        .groupBy(*column_keys)
        .agg(
            count("*").alias("filled"),
            create_map(*chain.from_iterable(tag_counts)).alias("by_tag"),
        )
    )
    detected = stats.select(
        *column_keys, explode("by_tag").alias("tag_name", "matching"), "filled"
    ).filter("matching > 0")
    tagged = tags.select(
        *column_keys, "tag_name", lit(True).alias("is_tagged")
    ).distinct()
    return detected.join(tagged, [*column_keys, "tag_name"], "left").fillna(
        {"is_tagged": False}
    )
