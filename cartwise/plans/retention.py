"""How merchants keep their buyers over the season.

Every job first reduces the log to the days on which each (user, merchant) pair
bought.  A pair has at most as many of them as the season has days, so all that follows is
bounded for a pair, and a busy merchant's pairs are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import day_number, safe_ratio, valid_day_filter
from cartwise.sources.tables import read_table

WEEK_DAYS = 7


def season_day(code: Column | str = "time_stamp") -> Column:
    """Days since the season's first day."""
    return day_number(code) - day_number(F.lit(schemas.SEASON_START))


def purchase_times(log: DataFrame, time: Column) -> DataFrame:
    """Per (user_id, merchant_id) the distinct ``times`` of its purchases, in order."""
    bought = log.where((F.col("action_type") == schemas.PURCHASE) & valid_day_filter("time_stamp")
                       & F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
    return bought.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.sort_array(F.collect_set(time)).alias("times"))


def merchant_lifecycle(log: DataFrame) -> DataFrame:
    """Per merchant and week of the season its new, returning and lapsed buyers.

    Weeks are counted from the season's first day, and a merchant's rows run from its first
    week with a purchase to the season's last.  A buyer is new in the first week
    of buying from the merchant, returning in any later one, and lapsed in every week without a purchase after the first.
    """
    pairs = purchase_times(log, F.floor(season_day() / WEEK_DAYS).cast("int") + 1)
    weeks = pairs.select("merchant_id", F.explode("times").alias("week"), F.col("times")[0].alias("first")).groupBy(
        "merchant_id", "week").agg(F.count_if(F.col("week") == F.col("first")).alias("new_buyers"),
                                   F.count(F.lit(1)).alias("buyers"))
    last = F.floor(season_day(F.lit(schemas.SEASON_END)) / WEEK_DAYS).cast("int") + 1
    calendar = weeks.groupBy("merchant_id").agg(F.min("week").alias("week")).select(
        "merchant_id", F.explode(F.sequence("week", last)).alias("week"))
    counted = calendar.join(weeks, ["merchant_id", "week"], "left").na.fill(0, ["new_buyers", "buyers"])
    earlier = Window.partitionBy("merchant_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    returning = F.col("buyers") - F.col("new_buyers")
    known = F.coalesce(F.sum("new_buyers").over(earlier), F.lit(0))
    return counted.select("merchant_id", "week", "new_buyers", returning.alias("returning_buyers"),
                          (known - returning).alias("lapsed_buyers"))


def time_to_repeat_purchase(log: DataFrame) -> DataFrame:
    """Per merchant, the share of buyers who have bought again within so many days of their first purchase.

    A buyer's wait is the time from the first day of buying to the next one.  Those who
    never bought again count only for as long as the season let them be seen.  One row for each
    wait that occurs: the buyers with exactly this wait (``repeaters``), those still
    waiting or just done (``at_risk``), and the estimated share of repeat buyers by then.
    """
    pairs = purchase_times(log, season_day())
    first, second = F.col("times")[0], F.get("times", F.lit(1))
    waits = pairs.select("merchant_id", second.isNotNull().alias("repeated"),
                         (F.coalesce(second, season_day(F.lit(schemas.SEASON_END))) - first).cast("int").alias("days"))
    waits = waits.groupBy("merchant_id", "days").agg(F.count_if("repeated").alias("repeaters"), F.count(F.lit(1)).alias("n"))
    # At most one row for each day of the season and merchant is left here.
    by_days = Window.partitionBy("merchant_id").orderBy("days")
    later = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = waits.withColumn("at_risk", F.sum("n").over(later)).where("repeaters > 0")
    left = F.collect_list(1 - safe_ratio("repeaters", "at_risk")).over(
        by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    share = 1 - F.aggregate(left, F.lit(1.0), lambda product, x: product * x)
    return at_risk.select("merchant_id", "days", "repeaters", "at_risk", share.alias("repeat_share"))


# Jobs over a folder of tables --------------------------------------------------------------

def merchant_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_lifecycle(read_table(spark, tables_dir, "user_log"))


def time_to_repeat_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_repeat_purchase(read_table(spark, tables_dir, "user_log"))
