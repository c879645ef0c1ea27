"""Read Parquet extracts from a folder with one ``NAME.parquet`` per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoremill import schemas


def read_extract(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an extract with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(schemas.BY_TABLE[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
