"""The published text reports, made from the raw text files in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.text import histogram_line, leaderboard_line
from cartwise.plans.demographics import age_distribution, gender_distribution
from cartwise.plans.leaderboards import report_boards
from cartwise.sources.sinks import publish_text_files
from cartwise.sources.tables import read_input

# Boards with discounted repeats are published with ranks from 0, the others from 1.
SPACED_BOARDS = ("top_items_dedup", "top_young_merchants")


def report_lines(log: DataFrame, info: DataFrame, packed: DataFrame, day: int = schemas.DOUBLE_ELEVEN,
                 k: int = 100) -> DataFrame:
    """The lines of the four boards and the two user histograms: ``report``, ``place``, ``line``."""
    boards = report_boards(log, info, packed, day, k)
    parts = [F.col("rank"), F.col("id"), F.col("cnt")]
    line = F.when(F.col("board").isin(*SPACED_BOARDS), leaderboard_line(*parts, "spaced")).otherwise(
        leaderboard_line(*parts, "compact"))
    lines = [boards.select(F.col("board").alias("report"), F.col("rank").alias("place"), line.alias("line"))]
    for name, counts, code in (("gender_distribution", gender_distribution(info), "gender"),
                               ("age_distribution", age_distribution(info), "age_range")):
        lines.append(counts.select(F.lit(name).alias("report"), F.coalesce(F.col(code), F.lit(-1)).cast("long").alias("place"),
                                   histogram_line(F.col(code), F.col("cnt")).alias("line")))
    return reduce(DataFrame.union, lines)


def reports_from_text(spark: SparkSession, log_paths: str | list[str], info_paths: str | list[str],
                      packed_paths: list[str], out_dir: str, day: int = schemas.DOUBLE_ELEVEN, k: int = 100) -> DataFrame:
    """Read the raw files (CSV with headers) and publish ``<report>.txt`` for each of the six reports.

    The log has no sequence number; its line order takes that place.  ``out_dir`` must
    not exist yet: it appears with all reports in it, or not at all.  Returns the
    published lines as (report, line).
    """
    log = read_input(spark, log_paths, "user_log", "csv")
    info = read_input(spark, info_paths, "user_info", "csv")
    packed = read_input(spark, packed_paths, "packed_log", "csv")
    publish_text_files(report_lines(log, info, packed, day, k), out_dir, "report", "place")
    published = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.txt$", 1)
    return spark.read.text(out_dir).select(published.alias("report"), F.col("value").alias("line"))
