"""Item, merchant, brand and category leaderboards of the activity report.

Boards count engagement on one day (11 November by default).  Three ways of
treating repeated actions are offered, because logged activity is inflated
by repeats and re-deliveries:

- ``none``: every logged row counts;
- ``within_day``: each (user, action) counts once per item on the day;
- ``first_seen``: each (user, item, action) is collapsed over the whole log
  to its first-arrived row before the day filter, so an action on the day is
  dropped when the same user, item and action arrived earlier on another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import is_engagement, is_young_text
from cartwise.functions.packed import count_matching_entries, counts_as_coded, counts_per_entry
from cartwise.functions.text import leaderboard_line
from cartwise.operators.aggregates import count_by, first_seen
from cartwise.operators.joins import events_of_users, young_user_ids
from cartwise.operators.topk import top_k, top_k_per_group
from cartwise.session import materialize
from cartwise.sources.tables import read_input, read_table

DAY = schemas.DOUBLE_ELEVEN


def engaged_rows(log: DataFrame, day: int = DAY, rule: str = "known") -> DataFrame:
    return log.where((F.col("time_stamp") == F.lit(day)) & is_engagement("action_type", rule))


def top_items(log: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """Items with the most cart, purchase and favourite rows on the day; every row counts."""
    counts = count_by(engaged_rows(log, day, "known"), "item_id")
    return top_k(counts, "item_id", k)


def day_counts(log: DataFrame, key: str, day: int = DAY, dedup: str = "first_seen",
               rule: str = "non_click") -> DataFrame:
    """Per ``key``, engagement rows on the day under a repeat-handling mode."""
    if dedup == "none":
        return count_by(engaged_rows(log, day, rule), key)
    if dedup == "within_day":
        rows = engaged_rows(log, day, rule).select(key, "user_id", "action_type").distinct()
        return count_by(rows, key)
    if dedup == "first_seen":
        # The action filter may run before the collapse (the action is part of
        # the key); the day filter must run after it, on the first row's day.
        candidates = log.where(is_engagement("action_type", rule))
        cols = ["user_id", "item_id", "action_type", "time_stamp", "log_seq"]
        if key not in cols:
            cols.append(key)
        firsts = first_seen(candidates, cols)
        return count_by(firsts.where(F.col("time_stamp") == F.lit(day)), key)
    raise ValueError(f"unknown dedup mode {dedup!r}")


def top_items_dedup(log: DataFrame, day: int = DAY, k: int = 100, dedup: str = "first_seen") -> DataFrame:
    """Items with the most non-click actions on the day after discounting repeats."""
    return top_k(day_counts(log, "item_id", day, dedup), "item_id", k)


def top_items_within_day(log: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """Items by distinct (user, action) among their non-click rows of the day."""
    return top_items_dedup(log, day, k, dedup="within_day")


def top_young_merchants(log: DataFrame, info: DataFrame, day: int = DAY, k: int = 100,
                        dedup: str = "first_seen", ages: tuple[int, ...] = schemas.YOUNG_AGES) -> DataFrame:
    """Merchants with the most non-click actions on the day from young users.

    Youth is a property of the user, and the user is part of the dedup key,
    so the log is collapsed and cut to the day first and only then matched
    with the young users.  The match is an inner join with the distinct
    young ids (a semi join would be pushed back below the collapse): it sees
    a handful of first rows per user, so a young scripted account with
    millions of logged clicks never loads one join task.
    """
    counts_by = ["seller_id", "user_id"]
    if dedup == "first_seen":
        candidates = log.where(is_engagement("action_type", "non_click"))
        firsts = first_seen(candidates, ["user_id", "item_id", "action_type", "time_stamp", "seller_id", "log_seq"])
        day_rows = firsts.where(F.col("time_stamp") == F.lit(day))
        per_user = day_rows.groupBy(*counts_by).agg(F.count(F.lit(1)).alias("n"))
    elif dedup in ("none", "within_day"):
        rows = engaged_rows(log, day, "non_click")
        if dedup == "within_day":
            rows = rows.select("seller_id", "user_id", "item_id", "action_type").distinct()
        per_user = rows.groupBy(*counts_by).agg(F.count(F.lit(1)).alias("n"))
    else:
        raise ValueError(f"unknown dedup mode {dedup!r}")
    young = per_user.join(young_user_ids(info, ages), "user_id", "inner")
    counts = young.groupBy(F.col("seller_id").alias("merchant_id")).agg(F.sum("n").cast("bigint").alias("cnt"))
    return top_k(counts, "merchant_id", k)


def packed_young_counts(packed: DataFrame, day: int = DAY, day_rule: str = "per_entry",
                        ages: tuple[int, ...] = schemas.YOUNG_AGES) -> DataFrame:
    """Per merchant, qualifying entries of young users' packed rows (sum > 0 only).

    ``per_entry`` counts engagement entries whose own day is ``day``;
    ``as_coded`` is the as-coded rule of the packed report: purchases and favourites on any
    day, carts only when the row's label field equals ``day``.
    """
    if day_rule == "per_entry":
        predicate = counts_per_entry(day)
    elif day_rule == "as_coded":
        predicate = counts_as_coded(day, F.col("label"))
    else:
        raise ValueError(f"unknown day rule {day_rule!r}")
    rows = packed.where(is_young_text("age_range", ages)).select(
        "merchant_id", count_matching_entries(predicate).alias("n"))
    sums = rows.groupBy("merchant_id").agg(F.sum("n").cast("bigint").alias("cnt"))
    return sums.where(F.col("cnt") > 0)


def top_young_merchants_packed(packed: DataFrame, day: int = DAY, k: int = 100,
                               day_rule: str = "per_entry") -> DataFrame:
    """Merchants with the most young engagement entries on the day, from the packed log."""
    return top_k(packed_young_counts(packed, day, day_rule), "merchant_id", k)


def top_young_merchants_packed_as_coded(packed: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """The packed merchant board under the as-coded counting rule (purchases and favourites on any day)."""
    return top_young_merchants_packed(packed, day, k, day_rule="as_coded")


def top_on_day(log: DataFrame, key: str, day: int = DAY, k: int = 100) -> DataFrame:
    """Keys (brand, category ...) with the most engagement rows on the day; NULL keys skipped."""
    rows = engaged_rows(log, day, "known").where(F.col(key).isNotNull())
    return top_k(count_by(rows, key), key, k)


def top_brands_on_day(log: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """Brands with the most cart, purchase and favourite rows on the day."""
    return top_on_day(log, "brand_id", day, k)


def top_categories_on_day(log: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """Categories with the most cart, purchase and favourite rows on the day."""
    return top_on_day(log, "cat_id", day, k)


def top_items_per_merchant(log: DataFrame, day: int = DAY, k: int = 10) -> DataFrame:
    """Each merchant's k items with the most engagement rows on the day."""
    rows = engaged_rows(log, day, "known").where(F.col("seller_id").isNotNull() & F.col("item_id").isNotNull())
    counts = count_by(rows, ["seller_id", "item_id"]).withColumnRenamed("seller_id", "merchant_id")
    return top_k_per_group(counts, "merchant_id", "item_id", k).select("merchant_id", "rank", "item_id", "cnt")


def top_items_by_age_bucket(log: DataFrame, info: DataFrame, day: int = DAY, k: int = 10) -> DataFrame:
    """Each age bucket's k items with the most engagement rows on the day.

    The log is first reduced to counts per (user, item), so the join with the
    profiles carries one row per pair instead of every logged row.
    """
    rows = engaged_rows(log, day, "known").where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    per_user = count_by(rows, ["user_id", "item_id"], "n")
    matched = per_user.join(info.select("user_id", "age_range"), "user_id", "inner")
    counts = matched.groupBy("age_range", "item_id").agg(F.sum("n").cast("bigint").alias("cnt"))
    return top_k_per_group(counts, "age_range", "item_id", k).select("age_range", "rank", "item_id", "cnt")


def dedup_inflation_by_item(log: DataFrame, day: int = DAY) -> DataFrame:
    """Per item, day counts with every row, within-day dedup and first-seen dedup.

    One collapse of the non-click log to each (user, item, action) gives all three: its
    rows on the day, whether there are any, and whether its first row of all is among them.
    """
    actions = log.where(is_engagement("action_type", "non_click")).groupBy("item_id", "user_id", "action_type").agg(
        F.count_if(F.col("time_stamp") == day).alias("n"), F.min_by("time_stamp", "log_seq").alias("first_day"))
    return actions.where("n > 0").groupBy("item_id").agg(
        F.sum("n").alias("cnt_all"), F.count(F.lit(1)).alias("cnt_within_day"),
        F.count_if(F.col("first_day") == day).alias("cnt_first_seen"),
    ).withColumn("inflation", F.col("cnt_all") - F.col("cnt_first_seen"))


def leaderboard_rank_changes(log: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """The item board with every row beside the first-seen board, ranks and counts."""
    every = top_items(log, day, k).select(F.col("item_id").alias("a_item"), F.col("rank").alias("rank_all"),
                                          F.col("cnt").alias("cnt_all"))
    dedup = top_items_dedup(log, day, k).select(F.col("item_id").alias("d_item"),
                                                F.col("rank").alias("rank_dedup"), F.col("cnt").alias("cnt_dedup"))
    joined = every.join(dedup, every["a_item"].eqNullSafe(dedup["d_item"]), "full_outer")
    both = F.col("rank_all").isNotNull() & F.col("rank_dedup").isNotNull()
    return joined.select(
        F.when(F.col("rank_all").isNotNull(), F.col("a_item")).otherwise(F.col("d_item")).alias("item_id"),
        "rank_all", "cnt_all", "rank_dedup", "cnt_dedup",
        F.when(both, F.col("rank_all") - F.col("rank_dedup")).alias("rank_shift"))


def report_boards(log: DataFrame, info: DataFrame, packed: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """The four boards of the activity report as (board, rank, id, cnt).

    Both first-seen boards come from one collapse of the non-click log: the
    young-merchant board keeps the young users' rows among the same first
    rows (youth is a property of the user, which is part of the key).  The
    collapse is the expensive step, a shuffle of the whole non-click log, so
    its small result for the day is materialized once and both boards read it.
    """
    firsts = first_seen(log.where(is_engagement("action_type", "non_click")),
                        ["user_id", "item_id", "action_type", "time_stamp", "seller_id", "log_seq"])
    on_day = materialize(firsts.where(F.col("time_stamp") == F.lit(day)))
    items_dedup = top_k(count_by(on_day, "item_id"), "item_id", k)
    young = events_of_users(on_day, young_user_ids(info))
    merchants = top_k(count_by(young, "seller_id").withColumnRenamed("seller_id", "merchant_id"), "merchant_id", k)
    boards = [
        ("top_items", top_items(log, day, k), "item_id"),
        ("top_items_dedup", items_dedup, "item_id"),
        ("top_young_merchants_packed", top_young_merchants_packed(packed, day, k), "merchant_id"),
        ("top_young_merchants", merchants, "merchant_id"),
    ]
    parts = [b.select(F.lit(name).alias("board"), "rank", F.col(key).alias("id"), "cnt") for name, b, key in boards]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leaderboard_lines(log: DataFrame, info: DataFrame, day: int = DAY, k: int = 100) -> DataFrame:
    """The item and young-merchant boards rendered as text lines in both rank styles."""
    boards = [("top_items", top_items(log, day, k), "item_id"),
              ("top_young_merchants", top_young_merchants(log, info, day, k), "merchant_id")]
    out = None
    for name, board, key in boards:
        for style in ("compact", "spaced"):
            part = board.select(F.lit(name).alias("board"), F.lit(style).alias("style"), "rank",
                                leaderboard_line(F.col("rank"), F.col(key), F.col("cnt"), style).alias("line"))
            out = part if out is None else out.unionByName(part)
    return out


def write_leaderboard_lines(lines: DataFrame, out_dir: str) -> None:
    """Write every (board, style) of ``leaderboard_lines`` as one text file, lines in rank order,
    under ``out_dir/board=<name>/style=<style>/``, in one job."""
    (lines.repartition(1).sortWithinPartitions("board", "style", "rank").select("board", "style", "line")
     .write.mode("overwrite").partitionBy("board", "style").text(out_dir))


def write_report(report: DataFrame, out_dir: str) -> None:
    """Write every board of a report as text under ``out_dir/board=<name>/``.

    One job writes all boards, so Spark's commit protocol publishes the whole
    report at once: a failed run leaves no partial board behind.
    """
    lines = report.select("board", "rank",
                          leaderboard_line(F.col("rank"), F.col("id"), F.col("cnt"), "compact").alias("line"))
    (lines.repartition(1).sortWithinPartitions("board", "rank").select("board", "line")
     .write.mode("overwrite").partitionBy("board").text(out_dir))


def leaderboards_report(spark: SparkSession, log_path: str, info_path: str, packed_paths: list[str],
                        out_dir: str, day: int = DAY, k: int = 100, file_format: str = "parquet") -> DataFrame:
    """Run the four boards from raw inputs (Parquet or CSV) and write them to one output folder."""
    log = read_input(spark, log_path, "user_log", file_format)
    info = read_input(spark, info_path, "user_info", file_format)
    packed = read_input(spark, packed_paths, "packed_log", file_format)
    report = report_boards(log, info, packed, day, k)
    write_report(report, out_dir)
    return spark.read.text(out_dir)


# Jobs over a folder of tables --------------------------------------------------------------

def top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items(read_table(spark, tables_dir, "user_log"))


def top_items_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_dedup(read_table(spark, tables_dir, "user_log"))


def top_items_within_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_within_day(read_table(spark, tables_dir, "user_log"))


def top_young_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_young_merchants(read_table(spark, tables_dir, "user_log"), read_table(spark, tables_dir, "user_info"))


def top_young_merchants_packed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_young_merchants_packed(read_table(spark, tables_dir, "packed_log"))


def top_young_merchants_packed_as_coded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_young_merchants_packed_as_coded(read_table(spark, tables_dir, "packed_log"))


def top_brands_on_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_brands_on_day(read_table(spark, tables_dir, "user_log"))


def top_categories_on_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories_on_day(read_table(spark, tables_dir, "user_log"))


def top_items_per_merchant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_per_merchant(read_table(spark, tables_dir, "user_log"))


def top_items_by_age_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_items_by_age_bucket(read_table(spark, tables_dir, "user_log"), read_table(spark, tables_dir, "user_info"))


def dedup_inflation_by_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_inflation_by_item(read_table(spark, tables_dir, "user_log"))


def leaderboard_rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard_rank_changes(read_table(spark, tables_dir, "user_log"))


def leaderboard_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard_lines(read_table(spark, tables_dir, "user_log"), read_table(spark, tables_dir, "user_info"))


def leaderboards_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, info, packed = (read_table(spark, tables_dir, n) for n in ("user_log", "user_info", "packed_log"))
    return report_boards(log, info, packed)
