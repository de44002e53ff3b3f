"""Season activity: daily volumes, funnels, merchants' buyers and lift.

Every job aggregates the log in one pass with conditional counts, and where a
second level is needed (per merchant from per pair, per merchant from per
day) it aggregates the already-reduced rows, so the shuffle carries partial
counts rather than logged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import action_count, is_engagement, is_valid_day, safe_ratio, valid_day_filter
from cartwise.operators.joins import young_user_ids
from cartwise.operators.topk import top_k
from cartwise.sources.tables import read_table

DAY = schemas.DOUBLE_ELEVEN


def daily_action_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct users per (day code, action), NULLs and bad codes kept."""
    return log.groupBy("time_stamp", "action_type").agg(F.count(F.lit(1)).alias("cnt"),
                                                        F.count_distinct("user_id").alias("users"))


def item_conversion_funnel(log: DataFrame) -> DataFrame:
    """Per item, season rows per action, distinct buyers and purchases per click."""
    rows = log.where(F.col("item_id").isNotNull())
    out = rows.groupBy("item_id").agg(
        action_count(schemas.CLICK).alias("clicks"),
        action_count(schemas.CART).alias("carts"),
        action_count(schemas.PURCHASE).alias("purchases"),
        action_count(schemas.FAVOURITE).alias("favourites"),
        F.count_distinct(F.when(F.col("action_type") == schemas.PURCHASE, F.col("user_id"))).alias("buyers"),
    )
    return out.withColumn("purchase_rate", safe_ratio("purchases", "clicks"))


def merchant_young_share(log: DataFrame, info: DataFrame, ages: tuple[int, ...] = schemas.YOUNG_AGES) -> DataFrame:
    """Per merchant, the share of its season engagement rows from young users."""
    rows = log.where(is_engagement("action_type") & F.col("seller_id").isNotNull())
    per_user = rows.groupBy("seller_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    young = young_user_ids(info, ages).select(F.col("user_id").alias("y_user"), F.lit(True).alias("young"))
    flagged = per_user.join(young, per_user["user_id"] == young["y_user"], "left")
    out = flagged.groupBy(F.col("seller_id").alias("merchant_id")).agg(
        F.sum("n").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("young"), F.col("n"))), F.lit(0)).cast("bigint").alias("young"))
    return out.withColumn("young_share", safe_ratio("young", "total"))


def pair_purchases(log: DataFrame, day: int = DAY) -> DataFrame:
    """Per (user, merchant) with purchases: purchases on the day, the first
    log_seq among them, and purchases on earlier valid days."""
    rows = log.where((F.col("action_type") == schemas.PURCHASE) & F.col("user_id").isNotNull()
                     & F.col("seller_id").isNotNull())
    on_day = F.col("time_stamp") == F.lit(day)
    return rows.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.count_if(on_day).alias("purchases_on_day"),
        F.min(F.when(on_day, F.col("log_seq"))).alias("first_log_seq"),
        F.count_if(is_valid_day("time_stamp") & (F.col("time_stamp") < F.lit(day))).alias("earlier"),
    )


def first_time_buyers(log: DataFrame, day: int = DAY) -> DataFrame:
    """Pairs whose first purchase of the season falls on the day."""
    pairs = pair_purchases(log, day)
    return (pairs.where((F.col("purchases_on_day") > 0) & (F.col("earlier") == 0))
            .select("user_id", "merchant_id", "purchases_on_day", "first_log_seq"))


def merchant_buyers_on_day(log: DataFrame, day: int = DAY) -> DataFrame:
    """Per merchant, its buyers, purchase rows and new buyers on the day."""
    pairs = pair_purchases(log, day).where(F.col("purchases_on_day") > 0)
    return pairs.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("purchases_on_day").cast("bigint").alias("purchases"),
        F.count_if(F.col("earlier") == 0).alias("new_buyers"))


def double11_lift(log: DataFrame, day: int = DAY) -> DataFrame:
    """Per merchant, engagement on the day against its mean on its other active days."""
    rows = log.where(is_engagement("action_type") & F.col("seller_id").isNotNull() & valid_day_filter("time_stamp"))
    per_day = rows.groupBy("seller_id", "time_stamp").agg(F.count(F.lit(1)).alias("n"))
    is_day = F.col("time_stamp") == F.lit(day)
    out = per_day.groupBy(F.col("seller_id").alias("merchant_id")).agg(
        F.coalesce(F.sum(F.when(is_day, F.col("n"))), F.lit(0)).cast("bigint").alias("day_cnt"),
        F.count_if(~is_day).alias("other_days"),
        F.sum(F.when(~is_day, F.col("n"))).alias("other_rows"))
    out = out.where(F.col("day_cnt") > 0)
    out = out.withColumn("other_mean", safe_ratio("other_rows", "other_days"))
    return out.select("merchant_id", "day_cnt", "other_days", "other_mean",
                      F.try_divide(F.col("day_cnt").cast("double"), F.col("other_mean")).alias("lift"))


def merchant_daily_engagement(log: DataFrame) -> DataFrame:
    """Per merchant and day code, cart, purchase and favourite rows and engaged users."""
    rows = log.where(is_engagement("action_type") & F.col("seller_id").isNotNull() & F.col("time_stamp").isNotNull())
    return rows.groupBy(F.col("seller_id").alias("merchant_id"), "time_stamp").agg(
        action_count(schemas.CART).alias("carts"),
        action_count(schemas.PURCHASE).alias("purchases"),
        action_count(schemas.FAVOURITE).alias("favourites"),
        F.count_distinct("user_id").alias("users"))


def repeated_action_users(log: DataFrame, k: int = 100) -> DataFrame:
    """The k users who repeat the same action on the same item and day most often."""
    rows = log.where(F.col("user_id").isNotNull())
    per_action = rows.groupBy("user_id", "item_id", "action_type", "time_stamp").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_action.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                                 F.count(F.lit(1)).alias("n_distinct"))
    per_user = per_user.withColumn("repeats", F.col("n_rows") - F.col("n_distinct")).where(F.col("repeats") > 0)
    return top_k(per_user, "user_id", k, count="repeats")


# Jobs over a folder of tables --------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_log")


def daily_action_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_action_counts(_log(spark, tables_dir))


def item_conversion_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_conversion_funnel(_log(spark, tables_dir))


def merchant_young_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_young_share(_log(spark, tables_dir), read_table(spark, tables_dir, "user_info"))


def first_time_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_time_buyers(_log(spark, tables_dir))


def merchant_buyers_on_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_buyers_on_day(_log(spark, tables_dir))


def double11_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double11_lift(_log(spark, tables_dir))


def merchant_daily_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_daily_engagement(_log(spark, tables_dir))


def repeated_action_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_action_users(_log(spark, tables_dir))


def dedup_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cartwise.operators.aggregates import dedup_actions
    return dedup_actions(_log(spark, tables_dir))


def cart_abandonment_by_item(log: DataFrame, day: int = DAY) -> DataFrame:
    """Per item, users who added it to the cart on the day and how many of them did not buy it that day.

    The day's cart and purchase rows are first reduced to one row per
    (item, user), so the per-item step counts users, never logged rows.
    """
    rows = log.where((F.col("time_stamp") == F.lit(day)) & F.col("action_type").isin(schemas.CART, schemas.PURCHASE)
                     & F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    per_user = rows.groupBy("item_id", "user_id").agg(
        F.max((F.col("action_type") == schemas.CART).cast("int")).alias("carted"),
        F.max((F.col("action_type") == schemas.PURCHASE).cast("int")).alias("bought"))
    out = per_user.where(F.col("carted") == 1).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("carting_users"),
        F.count_if(F.col("bought") == 0).alias("abandoning_users"))
    return out.withColumn("abandonment_rate", safe_ratio("abandoning_users", "carting_users"))


def buyer_merchant_spread(log: DataFrame, day: int = DAY) -> DataFrame:
    """How many merchants each buyer of the day bought from, as a distribution: merchants, buyers."""
    rows = log.where((F.col("time_stamp") == F.lit(day)) & (F.col("action_type") == schemas.PURCHASE)
                     & F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
    per_buyer = rows.groupBy("user_id").agg(F.count_distinct("seller_id").alias("merchants"))
    return per_buyer.groupBy("merchants").agg(F.count(F.lit(1)).alias("buyers"))


def cart_abandonment_by_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_abandonment_by_item(_log(spark, tables_dir))


def buyer_merchant_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_merchant_spread(_log(spark, tables_dir))


def repeat_rate_by_buyer_spread(log: DataFrame, pairs: DataFrame, day: int = DAY) -> DataFrame:
    """Share of labelled pairs that became repeat buyers, by how many merchants the user bought from on the day.

    Users without a purchase on the day fall in ``merchants = 0``.  Pairs
    count once (exact repeats of a labelled row collapse).  The log is
    reduced to one row per buyer before it meets the pairs.
    """
    spread = (log.where((F.col("time_stamp") == F.lit(day)) & (F.col("action_type") == schemas.PURCHASE)
                        & F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
              .groupBy("user_id").agg(F.count_distinct("seller_id").alias("merchants")))
    distinct = pairs.select("user_id", "merchant_id", "label").distinct()
    joined = distinct.join(spread, "user_id", "left").withColumn(
        "merchants", F.coalesce(F.col("merchants"), F.lit(0)).cast("bigint"))
    out = joined.groupBy("merchants").agg(F.count(F.lit(1)).alias("pairs"),
                                          F.count_if(F.col("label") == 1).alias("repeaters"))
    return out.withColumn("repeat_rate", safe_ratio("repeaters", "pairs"))


def repeat_rate_by_buyer_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_rate_by_buyer_spread(_log(spark, tables_dir), read_table(spark, tables_dir, "train_pairs"))


def repeat_rate_by_prior_activity(log: DataFrame, pairs: DataFrame, day: int = DAY) -> DataFrame:
    """Share of labelled pairs that became repeat buyers, by how many valid days before the day the
    user was active with the merchant (any action; 0 when never).

    Pairs count once (exact repeats of a labelled row collapse).  The log is
    reduced to one row per (user, merchant) before it meets the pairs.
    """
    prior = (log.where(valid_day_filter("time_stamp") & (F.col("time_stamp") < F.lit(day))
                       & F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
             .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
             .agg(F.count_distinct("time_stamp").alias("prior_days")))
    distinct = pairs.select("user_id", "merchant_id", "label").distinct()
    joined = distinct.join(prior, ["user_id", "merchant_id"], "left").withColumn(
        "prior_days", F.coalesce(F.col("prior_days"), F.lit(0)).cast("bigint"))
    out = joined.groupBy("prior_days").agg(F.count(F.lit(1)).alias("pairs"),
                                           F.count_if(F.col("label") == 1).alias("repeaters"))
    return out.withColumn("repeat_rate", safe_ratio("repeaters", "pairs"))


def repeat_rate_by_prior_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_rate_by_prior_activity(_log(spark, tables_dir), read_table(spark, tables_dir, "train_pairs"))
