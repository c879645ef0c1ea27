"""Predefined queries over a directory of Parquet extracts, each a function of ``(spark, data_dir)``.

Each query module has a companion ``..._sql`` module with reference SQL for every result expressible in SQL. It uses
the DuckDB dialect and is written for clarity, not speed. The tests compare each query against its reference SQL.
"""
