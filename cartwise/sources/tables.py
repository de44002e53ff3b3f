"""Typed Parquet readers.

Each table is read with its declared schema rather than an inferred one, so
that a file with a drifted column type fails at the scan instead of silently
changing the meaning of a query.  Scans are lazy: Catalyst prunes the
columns and pushes the filters of the query that consumes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwise import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the shop tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several shop tables at once, in the order named."""
    return tuple(read_table(spark, tables_dir, name) for name in names)


def read_input(spark: SparkSession, paths: str | list[str], name: str, file_format: str = "parquet") -> DataFrame:
    """Read table ``name`` from Parquet or from comma-separated text with a header.

    Both use the table's declared schema; text input drops header lines
    (also repeated ones) and turns malformed fields into NULL.  A log export
    without ``log_seq`` is numbered in the order of its rows.
    """
    schema = schemas.TABLES[name]
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(*([paths] if isinstance(paths, str) else paths))
    if file_format == "csv":
        from cartwise.sources.text import number_log_lines, read_csv_typed, read_packed_union
        if name == "packed_log":
            return read_packed_union(spark, *([paths] if isinstance(paths, str) else paths))
        if name == "user_log" and "log_seq" not in spark.read.csv(paths, header=True).columns:
            return number_log_lines(spark, paths)
        return read_csv_typed(spark, paths, schema)
    raise ValueError(f"unknown file format {file_format!r}")
