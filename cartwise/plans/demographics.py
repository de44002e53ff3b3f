"""Who the shoppers are: gender and age breakdowns of profiles and buyers.

Profile rows count as listed (a user listed twice counts twice), NULL codes
form groups of their own and stay apart from the "unknown" codes 0 and 2.
Buyer breakdowns first reduce the log to its distinct buyers, so the join
with the profiles carries one row per buyer, never per purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import is_engagement, safe_ratio
from cartwise.functions.text import histogram_line
from cartwise.operators import aggregates as A
from cartwise.operators.joins import events_of_users, profiles_of_buyers, young_user_ids
from cartwise.sources.tables import read_table

DAY = schemas.DOUBLE_ELEVEN


def gender_distribution(info: DataFrame) -> DataFrame:
    """Profile rows per gender code, NULL its own group."""
    return A.count_by(info, "gender")


def age_distribution(info: DataFrame) -> DataFrame:
    """Profile rows per age bucket, NULL its own group."""
    return A.count_by(info, "age_range")


def buyer_profiles(log: DataFrame, info: DataFrame, day: int = DAY) -> DataFrame:
    """Profile rows of the users who purchased on the day."""
    return profiles_of_buyers(info, A.distinct_buyers(log, day))


def buyer_distribution(log: DataFrame, info: DataFrame, by: str | list[str], day: int = DAY) -> DataFrame:
    """Breakdown of the day's buyers' profile rows by ``by``."""
    return A.count_by(buyer_profiles(log, info, day), by)


def buyer_gender_distribution(log: DataFrame, info: DataFrame, day: int = DAY) -> DataFrame:
    """Gender breakdown of the profile rows of the day's buyers."""
    return buyer_distribution(log, info, "gender", day)


def buyer_age_distribution(log: DataFrame, info: DataFrame, day: int = DAY) -> DataFrame:
    """Age breakdown of the profile rows of the day's buyers."""
    return buyer_distribution(log, info, "age_range", day)


def buyer_age_gender_crosstab(log: DataFrame, info: DataFrame, day: int = DAY) -> DataFrame:
    """Age bucket by gender for the profile rows of the day's buyers."""
    return buyer_distribution(log, info, ["age_range", "gender"], day)


def young_user_events(log: DataFrame, info: DataFrame, ages: tuple[int, ...] = schemas.YOUNG_AGES) -> DataFrame:
    """Every log row of a user with a young profile row, as often as logged."""
    return events_of_users(log, young_user_ids(info, ages)).select(*schemas.LOG_COLUMNS)


def histogram_lines(info: DataFrame) -> DataFrame:
    """Gender and age histograms rendered as ``('code', n)`` lines."""
    gender = gender_distribution(info).select(F.lit("gender").alias("histogram"),
                                              histogram_line(F.col("gender"), F.col("cnt")).alias("line"))
    age = age_distribution(info).select(F.lit("age_range").alias("histogram"),
                                        histogram_line(F.col("age_range"), F.col("cnt")).alias("line"))
    return gender.unionByName(age)


def write_histogram_lines(lines: DataFrame, out_dir: str) -> None:
    """Write each histogram of ``histogram_lines`` as one text file under ``out_dir/histogram=<name>/``."""
    lines.repartition(1).write.mode("overwrite").partitionBy("histogram").text(out_dir)


def merchant_audience_breakdown(log: DataFrame, info: DataFrame) -> DataFrame:
    """Per merchant, season engagement rows by the acting users' age and gender.

    The log is reduced to counts per (merchant, user) before meeting the
    profiles; unprofiled and NULL users go to a ``profiled = false`` group.
    """
    rows = log.where(is_engagement("action_type") & F.col("seller_id").isNotNull())
    per_user = rows.groupBy(F.col("seller_id").alias("merchant_id"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    profiles = info.select(F.col("user_id").alias("p_user"), "age_range", "gender", F.lit(True).alias("profiled"))
    matched = per_user.join(profiles, per_user["user_id"] == profiles["p_user"], "left")
    grouped = matched.groupBy("merchant_id", F.coalesce(F.col("profiled"), F.lit(False)).alias("profiled"),
                              "age_range", "gender")
    return grouped.agg(F.sum("n").cast("bigint").alias("cnt"), F.count_distinct("user_id").alias("users"))


def merchant_repeat_rate(pairs: DataFrame) -> DataFrame:
    """Per merchant, distinct labelled pairs and the share that became repeat buyers."""
    distinct = pairs.select("user_id", "merchant_id", "label").distinct()
    out = distinct.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("pairs"),
                                              F.count_if(F.col("label") == 1).alias("repeaters"))
    return out.withColumn("repeat_rate", safe_ratio("repeaters", "pairs"))


def repeat_rate_by_demographics(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Share of labelled pairs that became repeat buyers, by age bucket and gender."""
    distinct = pairs.select("user_id", "merchant_id", "label").distinct()
    matched = distinct.join(info.select("user_id", "age_range", "gender"), "user_id", "inner")
    out = matched.groupBy("age_range", "gender").agg(F.count(F.lit(1)).alias("pairs"),
                                                     F.count_if(F.col("label") == 1).alias("repeaters"))
    return out.withColumn("repeat_rate", safe_ratio("repeaters", "pairs"))


# Jobs over a folder of tables --------------------------------------------------------------

def _log_info(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "user_log"), read_table(spark, tables_dir, "user_info")


def gender_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_distribution(read_table(spark, tables_dir, "user_info"))


def age_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_distribution(read_table(spark, tables_dir, "user_info"))


def buyer_gender_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_gender_distribution(*_log_info(spark, tables_dir))


def buyer_age_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_age_distribution(*_log_info(spark, tables_dir))


def buyer_age_gender_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_age_gender_crosstab(*_log_info(spark, tables_dir))


def gender_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.gender_ratio(read_table(spark, tables_dir, "user_info"))


def distinct_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_buyers(read_table(spark, tables_dir, "user_log"))


def young_user_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return young_user_events(*_log_info(spark, tables_dir))


def histogram_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram_lines(read_table(spark, tables_dir, "user_info"))


def merchant_audience_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_audience_breakdown(*_log_info(spark, tables_dir))


def merchant_repeat_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_repeat_rate(read_table(spark, tables_dir, "train_pairs"))


def repeat_rate_by_demographics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_rate_by_demographics(read_table(spark, tables_dir, "train_pairs"),
                                       read_table(spark, tables_dir, "user_info"))
