"""The packed per-pair log: unpacking it, building it, reconciling it.

A packed row holds one (user, merchant) pair with its actions as a
``#``-separated list of ``item_id:cat_id:brand_id:MMDD:action_type`` entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import int_from_text, is_engagement
from cartwise.functions.packed import ENTRY_FIELDS, entries, entry_action_char, entry_fields
from cartwise.operators.joins import salted_semi_join, young_user_ids
from cartwise.plans.leaderboards import packed_young_counts
from cartwise.session import materialize
from cartwise.sources.tables import read_table

DAY = schemas.DOUBLE_ELEVEN
# Salt buckets for building one pair's list: a pair logged millions of times
# (a scripted account) is concatenated by many tasks before the final join.
PACK_SALT = 64


def unpack_packed_log(packed: DataFrame) -> DataFrame:
    """One typed row per non-empty entry of each packed row, with its position."""
    exploded = packed.select(
        "user_id", "merchant_id", "label",
        int_from_text(F.col("age_range")).alias("age_range"),
        int_from_text(F.col("gender")).alias("gender"),
        F.posexplode(entries("activity_log")).alias("pos", "entry"))
    # Split each entry once; every field below reads the same array.
    exploded = exploded.withColumn("fields", entry_fields(F.col("entry")))
    fields = F.col("fields")
    complete = F.size(fields) == F.lit(ENTRY_FIELDS)

    def field(i: int, type_name: str):
        return F.when(complete, F.try_element_at(fields, F.lit(i)).try_cast(type_name))

    return exploded.select(
        "user_id", "merchant_id", "label", "age_range", "gender",
        (F.col("pos") + 1).cast("int").alias("entry_pos"),
        F.try_element_at(fields, F.lit(1)).try_cast("bigint").alias("item_id"),
        field(2, "bigint").alias("cat_id"),
        field(3, "bigint").alias("brand_id"),
        field(4, "int").alias("time_stamp"),
        int_from_text(entry_action_char(F.col("entry"))).alias("action_type"))


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def log_entry(prefix: str = "") -> F.Column:
    """The packed entry text of a log row: NULL fields empty, day zero-padded to four digits."""
    def c(name: str) -> F.Column:
        return F.col(prefix + name)

    day = _text(c("time_stamp"))
    return F.concat_ws(":", _text(c("item_id")), _text(c("cat_id")), _text(c("brand_id")),
                       F.when(F.length(day).between(1, 3), F.lpad(day, 4, "0")).otherwise(day),
                       _text(c("action_type")))


def pack_user_log(log: DataFrame, info: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Build the packed log: one row per logged pair of a user with a listed pair.

    The list is concatenated in two steps: first per (pair, salt) on many
    tasks, then the partial strings per pair, so no single task concatenates
    a hot pair's full history from its individual rows.
    """
    listed_users = train.select("user_id").unionByName(test.select("user_id"))
    rows = salted_semi_join(log.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull()),
                            listed_users, ["user_id"], salts=16)
    # Kept, because the strings and the list of pairs both come from it: the log is read once.
    partial = materialize(rows.withColumn("salt", F.pmod(F.coalesce("log_seq", F.lit(0)), F.lit(PACK_SALT)))
                          .groupBy("user_id", "seller_id", "salt")
                          .agg(F.concat_ws("#", F.collect_list(log_entry())).alias("part")))
    packed = partial.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.concat_ws("#", F.collect_list("part")).alias("activity_log"))
    # Profiles and labels meet on the narrow list of pairs first, so the strings
    # are joined once, on the key that they are grouped by.
    profile = info.groupBy("user_id").agg(F.min(F.struct("age_range", "gender")).alias("p"))
    labels = train.groupBy("user_id", "merchant_id").agg(F.max("label").alias("train_label"))
    tests = test.select("user_id", "merchant_id", F.lit(True).alias("in_test")).distinct()
    pairs = partial.select("user_id", F.col("seller_id").alias("merchant_id")).distinct()
    known = (pairs.join(profile, "user_id", "left")
             .join(labels, ["user_id", "merchant_id"], "left")
             .join(tests, ["user_id", "merchant_id"], "left"))
    out = packed.join(known, ["user_id", "merchant_id"])
    label = (F.when(F.col("train_label").isNotNull(), F.col("train_label"))
             .when(F.col("in_test"), F.lit(None).cast("int")).otherwise(F.lit(-1)))
    return out.select("user_id", _text(F.col("p.age_range")).alias("age_range"),
                      _text(F.col("p.gender")).alias("gender"), "merchant_id",
                      label.cast("int").alias("label"), "activity_log")


def write_packed_parts(packed: DataFrame, train: DataFrame, out_dir: str) -> None:
    """Write the packed log as a train part and a test part, CSV with a header each.

    Rows of labelled pairs, and other pairs of users with labelled pairs, go
    to ``out_dir/train``; the rest (pairs to score and their users' other
    pairs) to ``out_dir/test``.  The packed rows are materialized once and
    both parts are written from them, so the packing runs once.
    """
    train_users = train.select("user_id", F.lit(True).alias("train_user")).distinct()
    parted = packed.join(train_users, "user_id", "left").withColumn(
        "part", F.when(F.col("label").isin(0, 1) | (F.col("label").eqNullSafe(-1) & F.col("train_user")),
                       F.lit("train")).otherwise(F.lit("test")))
    cols = ["user_id", "age_range", "gender", "merchant_id", "label", "activity_log"]
    parted = materialize(parted.select(*cols, "part"))
    for part in ("train", "test"):
        (parted.where(F.col("part") == part).select(*cols)
         .write.mode("overwrite").option("header", True).csv(f"{out_dir}/{part}"))


def packed_flat_reconciliation(packed: DataFrame, log: DataFrame, info: DataFrame, day: int = DAY) -> DataFrame:
    """Per merchant, young day engagement counted from the packed log against the flat log.

    The flat side is reduced to counts per (user, merchant) before it meets
    the young users and the packed pairs; both are inner joins with distinct
    keys, which keep the reduction below them.
    """
    packed_cnt = packed_young_counts(packed, day, "per_entry").withColumnRenamed("cnt", "packed_cnt")
    pairs = packed.select("user_id", F.col("merchant_id").alias("seller_id")).distinct()
    rows = log.where((F.col("time_stamp") == F.lit(day)) & is_engagement("action_type"))
    per_pair = rows.groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    matched = per_pair.join(young_user_ids(info), "user_id", "inner").join(pairs, ["user_id", "seller_id"], "inner")
    flat_cnt = matched.groupBy(F.col("seller_id").alias("merchant_id")).agg(F.sum("n").alias("flat_cnt"))
    joined = packed_cnt.join(flat_cnt, "merchant_id", "full_outer")
    out = joined.select("merchant_id",
                        F.coalesce(F.col("packed_cnt"), F.lit(0)).cast("bigint").alias("packed_cnt"),
                        F.coalesce(F.col("flat_cnt"), F.lit(0)).cast("bigint").alias("flat_cnt"))
    out = out.where((F.col("packed_cnt") > 0) | (F.col("flat_cnt") > 0))
    return out.withColumn("diff", F.col("packed_cnt") - F.col("flat_cnt"))


# Jobs over a folder of tables --------------------------------------------------------------

def unpack_packed_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpack_packed_log(read_table(spark, tables_dir, "packed_log"))


def pack_user_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, info, train, test = (read_table(spark, tables_dir, n)
                              for n in ("user_log", "user_info", "train_pairs", "test_pairs"))
    return pack_user_log(log, info, train, test)


def packed_flat_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    packed, log, info = (read_table(spark, tables_dir, n) for n in ("packed_log", "user_log", "user_info"))
    return packed_flat_reconciliation(packed, log, info)
