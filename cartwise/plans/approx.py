"""Approximate reports: distinct users, heavy-hitter items, activity quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import is_engagement
from cartwise.operators.aggregates import pair_event_count
from cartwise.operators.sketches import approx_distinct_by, approx_quantiles_by
from cartwise.sources.tables import read_table

DAY = schemas.DOUBLE_ELEVEN


def approx_distinct_users_per_merchant(log: DataFrame) -> DataFrame:
    """Estimated distinct users per merchant over the season."""
    rows = log.where(F.col("seller_id").isNotNull())
    return approx_distinct_by(rows, F.col("seller_id").alias("merchant_id"), "user_id")


def approx_daily_active_users(log: DataFrame) -> DataFrame:
    """Estimated distinct active users per day code."""
    return approx_distinct_by(log.where(F.col("time_stamp").isNotNull()), "time_stamp", "user_id")


def approx_top_items(log: DataFrame, day: int = DAY, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of the day's engagement rows.

    The per-item counts come from a partial-then-final hash aggregate, so each
    task ships one partial count per item it saw; the day's total is a
    one-number scalar subquery over those counts.  The counts are exact, which is
    within any error bound; only items at or above the share threshold are
    reported, so no item below half the share can appear.
    """
    rows = log.where((F.col("time_stamp") == F.lit(day)) & is_engagement("action_type")
                     & F.col("item_id").isNotNull())
    counts = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt_est"))
    # The day's total as a scalar subquery: one number, planned lazily and
    # broadcast to the filter, with no join.
    total = counts.agg(F.coalesce(F.sum("cnt_est"), F.lit(0)).alias("total")).scalar()
    return counts.where(F.col("cnt_est") >= total * F.lit(share))


def approx_lognum_quantiles(log: DataFrame) -> DataFrame:
    """Per merchant, approximate median and 90th percentile of its pairs' log sizes.

    Only the pairs' row counts are needed, so they come from a single
    partial-then-final count per pair, not from the full pair features.
    """
    return approx_quantiles_by(pair_event_count(log), "merchant_id", "lognum", {"p50": 0.5, "p90": 0.9})


# Jobs over a folder of tables --------------------------------------------------------------

def approx_distinct_users_per_merchant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users_per_merchant(read_table(spark, tables_dir, "user_log"))


def approx_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(read_table(spark, tables_dir, "user_log"))


def approx_top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_items(read_table(spark, tables_dir, "user_log"))


def approx_lognum_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_lognum_quantiles(read_table(spark, tables_dir, "user_log"))
