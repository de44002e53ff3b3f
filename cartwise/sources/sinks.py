"""Writers for reports and exports.

Each writer is a single Spark job, so Spark's file commit protocol makes each
output folder appear complete or not at all.  Small reports (leaderboards,
histograms) are coalesced to one file in rank order; data exports stay
distributed unless a single file is requested.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.text import histogram_line, leaderboard_line


def write_lines(lines: DataFrame, path: str, order_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Write a ``line`` column as text, one file per output folder, in order."""
    df = lines.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    writer = df.select(*(partition_by or []), "line").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_leaderboard(board: DataFrame, path: str, key: str, style: str = "compact") -> None:
    """Write a ranked board as ``rank:id,<TAB>cnt`` (compact, ranks from 1)
    or ``r: id,<TAB>cnt`` (spaced, ranks from 0)."""
    lines = board.select("rank", leaderboard_line(F.col("rank"), F.col(key), F.col("cnt"), style).alias("line"))
    write_lines(lines, path, order_by=["rank"])


def write_histogram(hist: DataFrame, path: str, code: str, count: str = "cnt") -> None:
    """Write one ``('code', n)`` line per group; a NULL code prints as ''."""
    write_lines(hist.select(histogram_line(F.col(code), F.col(count)).alias("line")), path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, columns: list[str | Column] | None = None) -> None:
    """CSV export with a header line; one file only when asked for."""
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def publish_text_files(lines: DataFrame, out_dir: str, name: str, order_by: str) -> None:
    """Write the ``line`` column to one file ``<name>.txt`` for each value of ``name``, all together or not at all.

    Meant for reports of a few lines.  They are written beside ``out_dir``, which must not
    exist yet, and the finished folder is renamed to it in one step.  When
    the run fails, what it wrote so far is removed.
    """
    spark = lines.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    target, staging = path(out_dir), path(f"{out_dir.rstrip('/')}.partial-{uuid.uuid4().hex[:12]}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(f"{out_dir} already exists")
    try:
        parts, ready = path(staging, "parts"), path(staging, "ready")
        (lines.repartition(1).sortWithinPartitions(name, order_by).select(name, "line")
         .write.partitionBy(name).text(parts.toString()))
        files.mkdirs(ready)
        for found in files.globStatus(path(parts, f"{name}=*/part-*")):
            value = found.getPath().getParent().getName().split("=", 1)[1]
            if not files.rename(found.getPath(), path(ready, f"{value}.txt")):
                raise OSError(f"could not place {value}.txt")
        if not files.rename(ready, target):
            raise OSError(f"could not publish {out_dir}")
    finally:
        files.delete(staging, True)
