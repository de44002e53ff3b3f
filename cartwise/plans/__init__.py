"""End-to-end jobs.  Each module holds the DataFrame functions of a report
and, for each, a ``*_job(spark, tables_dir)`` that reads the tables it needs
from a folder of ``<table>.parquet`` files and returns the result."""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """The standalone SQL (DuckDB dialect, tables as views) stating what job ``name`` returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    """Names of the jobs that have such SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
