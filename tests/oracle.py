"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("user_log", "user_info", "train_pairs", "test_pairs", "packed_log")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object).where(pd.notna(df[columns]), None)
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.df(), cols)


def spark_rows(df, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    cols = columns or df.columns
    collected = df.select(*cols).collect()
    pdf = pd.DataFrame([tuple(r) for r in collected], columns=cols)
    return cols, rows_of(pdf, cols)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    _, got = spark_rows(spark_df, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
