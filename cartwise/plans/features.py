"""User-merchant feature tables for the repeat-buyer model.

The ten activity counts of a pair come from one aggregation of the log.
For the labelled and unlabelled pair lists only the log rows of listed pairs are
aggregated; they are found by a join that spreads a busy pair over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import safe_ratio, valid_day_filter
from cartwise.operators.aggregates import fine_activity, pair_activity, summed_activity
from cartwise.operators.filters import drop_incomplete, unknown_to_null
from cartwise.operators.joins import attach_activity, attach_profile, log_of_pairs, salted_left_join
from cartwise.session import materialize
from cartwise.sources.tables import read_table

# The season's smaller promotions before the one whose buyers are modelled.
EARLIER_PROMOTIONS = (618, 909)
FEATURE_COLUMNS = ["age_range", "gender", *schemas.ACTIVITY_COLUMNS]


def activity_of_pairs(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """pair_activity restricted to the listed pairs' keys."""
    return pair_activity(log_of_pairs(log, pairs))


def training_features(pairs: DataFrame, info: DataFrame, log: DataFrame) -> DataFrame:
    """Labelled pairs with profile and activity features, unknown or missing values dropped.

    One row per (pair row, profile row) of the same user; gender 2 and age 0
    become NULL, and every row with a NULL anywhere is dropped, which also
    drops pairs without log rows and users without a profile.
    """
    base = attach_profile(pairs.select("user_id", "merchant_id", "label"), info, how="inner")
    joined = attach_activity(base, activity_of_pairs(log, pairs), how="inner")
    cleaned = drop_incomplete(unknown_to_null(joined))
    return cleaned.select("user_id", "merchant_id", "label", *FEATURE_COLUMNS)


def scoring_features(pairs: DataFrame, info: DataFrame, log: DataFrame) -> DataFrame:
    """Unlabelled pairs with the same features, uncleaned; ``prob`` passes through.

    A user without a profile keeps one row with NULL age and gender, and a
    pair without log rows gets NULL activity counts (not 0).
    """
    base = attach_profile(pairs.select("user_id", "merchant_id", "prob"), info, how="left")
    joined = attach_activity(base, activity_of_pairs(log, pairs), how="left")
    return joined.select("user_id", "merchant_id", "prob", *FEATURE_COLUMNS)


def earlier_promotion_features(log: DataFrame, info: DataFrame, days: tuple[int, ...] = EARLIER_PROMOTIONS) -> DataFrame:
    """More rows to train on: new buyers of earlier promotion days, as they looked on that day.

    A pair belongs to the day if its first purchase of the season falls on it, and its label is 1 if a
    later purchase follows.  The activity counts see its rows up to and including the day, so
    nothing that happens afterwards changes a feature.  One row for each pair and profile row of
    its user; rows with an unknown or missing age or gender are dropped, and so are log rows off the season's days.
    """
    fine = materialize(fine_activity(log.where(valid_day_filter("time_stamp"))))
    buyers = fine.where("purchase > 0").groupBy("user_id", "merchant_id").agg(
        F.min("time_stamp").alias("promotion_day"), F.max("time_stamp").alias("last_day"))
    new = materialize(buyers.where(F.col("promotion_day").isin(*days)).select(
        "user_id", "merchant_id", "promotion_day", (F.col("last_day") > F.col("promotion_day")).cast("int").alias("label")))
    keys = ["user_id", "merchant_id"]
    seen = salted_left_join(fine, new.select(*keys, "promotion_day"), keys, salt_from="item_id").where(
        F.col("time_stamp") <= F.col("promotion_day"))
    rows = attach_profile(attach_activity(new, summed_activity(seen), how="inner"), info, how="inner")
    cleaned = drop_incomplete(unknown_to_null(rows), ["age_range", "gender"])
    return cleaned.select("promotion_day", *keys, "label", *FEATURE_COLUMNS)


def pair_context_features(train: DataFrame, test: DataFrame, log: DataFrame) -> DataFrame:
    """What each listed pair's user does in the whole shop, and how loyal its merchant's buyers are.

    One row for each distinct pair of both lists.  Of the user: all rows, the purchases
    and the merchants.  Of the merchant: its users, its buyers, and those who bought on two days or
    more, also as a share of the buyers (NULL without buyers).  Every row of the log
    counts, repeats included; counts are 0 where there are none.

    The log is read once and reduced to one row for each of its pairs; each side is
    summed up from these before it meets the listed pairs.
    """
    purchase = F.col("action_type") == schemas.PURCHASE
    bought_on = F.when(purchase, F.col("time_stamp"))
    pairs = materialize(log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(purchase).alias("purchases"),
        F.coalesce(F.min(bought_on) < F.max(bought_on), F.lit(False)).alias("repeated")))
    users = pairs.where("user_id is not null").groupBy("user_id").agg(
        F.sum("rows").alias("user_rows"), F.sum("purchases").alias("user_purchases"),
        F.count("merchant_id").alias("user_merchants"))
    known = pairs.where("merchant_id is not null and user_id is not null")
    merchants = known.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("merchant_users"), F.count_if(F.col("purchases") > 0).alias("merchant_buyers"),
        F.count_if("repeated").alias("merchant_repeat_buyers"))
    keys = ["user_id", "merchant_id"]
    listed = train.select(*keys).union(test.select(*keys)).distinct()
    joined = listed.join(users, "user_id", "left").join(merchants, "merchant_id", "left")
    counts = [*users.columns[1:], *merchants.columns[1:]]
    return joined.select(*keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                         safe_ratio("merchant_repeat_buyers", "merchant_buyers").alias("merchant_repeat_share"))


# Jobs over a folder of tables --------------------------------------------------------------

def pair_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_activity(read_table(spark, tables_dir, "user_log"))


def training_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, info, log = (read_table(spark, tables_dir, n) for n in ("train_pairs", "user_info", "user_log"))
    return training_features(pairs, info, log)


def scoring_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, info, log = (read_table(spark, tables_dir, n) for n in ("test_pairs", "user_info", "user_log"))
    return scoring_features(pairs, info, log)


def pair_context_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_context_features(*(read_table(spark, tables_dir, n) for n in ("train_pairs", "test_pairs", "user_log")))


def earlier_promotion_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earlier_promotion_features(*(read_table(spark, tables_dir, n) for n in ("user_log", "user_info")))
