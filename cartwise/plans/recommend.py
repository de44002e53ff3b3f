"""What sells together, and what to show a user next.

Both jobs compare items only where a basket or a merchant connects them, so their
work follows the number of logged actions and never the number of all possible pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import valid_day_filter
from cartwise.operators.numbering import rank_in_groups
from cartwise.operators.topk import top_k_per_group
from cartwise.session import materialize
from cartwise.sources.tables import read_table

# Items of one basket that a task pairs with the whole basket at once.
BLOCK_ITEMS = 500
# Engaged users that a merchant seems to have besides its own, so that the only item of
# a merchant with a single user does not count as its sure hit.
PRIOR_USERS = 10


def items_bought_together(log: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For every item the k items most often bought by the same user on the same day.

    ``baskets`` counts the (user, day) combinations that hold both items; repeated
    purchases do not matter, and ties go to the smaller item.  Rows without user,
    item or day are left out.  A basket of more than ``block_items`` items is cut into blocks,
    each of which meets the whole basket in a task of its own.
    """
    basket = ["user_id", "time_stamp"]
    bought = log.where((F.col("action_type") == schemas.PURCHASE) & F.col("item_id").isNotNull()
                       & F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
    items = materialize(bought.select(*basket, "item_id").distinct())
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("n"))
    # A basket of one item has no pairs.  Few baskets take more than one block.
    large = sizes.where(F.col("n") > block_items).select(*basket, F.ceil(F.col("n") / block_items).alias("blocks"))
    items = items.join(sizes.where("n > 1").select(*basket), basket, "left_semi").join(large, basket, "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1)))
    left = items.select(*basket, F.pmod(F.xxhash64("item_id"), "blocks").alias("block"), "item_id")
    right = items.select(*basket, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                         F.col("item_id").alias("other_item_id"))
    pairs = left.join(right, [*basket, "block"]).where("item_id < other_item_id").groupBy(
        "item_id", "other_item_id").agg(F.count(F.lit(1)).alias("baskets"))
    both = F.array(F.struct("item_id", "other_item_id"),
                   F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    directed = pairs.select(F.explode(both).alias("pair"), "baskets").select("pair.*", "baskets")
    return top_k_per_group(directed, "item_id", "other_item_id", k, "baskets").select(
        "item_id", "rank", "other_item_id", "baskets")


def recommend_items(log: DataFrame, day: int = schemas.DOUBLE_ELEVEN, k: int = 10) -> DataFrame:
    """k items for every user that are new to them, learned from all activity before the day.

    What a merchant's visitors put in the cart, bought or marked is recommended to its
    other visitors: an item scores the share of the merchant's engaged users that it
    has, times how much the user visits the merchant (the logarithm of their rows).  The shop as a whole
    counts as one more merchant, which everybody visits.  An item's score is the best over its merchants.

    The best k new items of a merchant are among its first k + n if the user knows n of
    its items.  Only these are looked at, so the candidates grow with the log and not
    with users times items.  Rows without user or item and rows off the season's days are left out.
    """
    engaged = F.coalesce(F.col("action_type").isin(*schemas.ENGAGEMENT), F.lit(False))
    rows = log.where(valid_day_filter("time_stamp") & (F.col("time_stamp") < day)
                     & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    visits = rows.groupBy("user_id", "item_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(engaged.cast("int")).alias("engaged"))
    visits = materialize(visits)
    # Each visit counts for its merchant and for the shop.
    shelf = F.array(F.struct(F.lit(True).alias("whole_shop"), F.lit(0).cast("long").alias("merchant_id")),
                    F.struct(F.lit(False).alias("whole_shop"), F.col("seller_id").alias("merchant_id")))
    shelves = ["whole_shop", "merchant_id"]
    visits = visits.withColumn("shelf", F.explode(shelf)).select("user_id", "item_id", "n", "engaged", "shelf.*").where(
        F.col("merchant_id").isNotNull())

    offers = visits.groupBy(*shelves, "item_id").agg(F.sum("engaged").alias("users"))
    offers = materialize(rank_in_groups(offers, shelves, [F.col("users").desc(), F.col("item_id")], "place"))
    totals = offers.groupBy(*shelves).agg(F.sum("users").alias("all_users"), F.max("place").alias("last"))

    habits = visits.groupBy("user_id", *shelves).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("known"))
    habits = habits.join(totals, shelves).select(
        "user_id", *shelves, (F.log1p("n") / (F.col("all_users") + PRIOR_USERS)).alias("weight"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("known") + k, "last"))).alias("place"))
    candidates = habits.join(offers, [*shelves, "place"]).groupBy("user_id", "item_id").agg(
        F.max(F.col("weight") * F.col("users")).alias("score"))
    fresh = candidates.join(visits.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    return top_k_per_group(fresh, "user_id", "item_id", k, "score").select("user_id", "rank", "item_id", "score")


# Jobs over a folder of tables --------------------------------------------------------------

def items_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_bought_together(read_table(spark, tables_dir, "user_log"))


def recommend_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_items(read_table(spark, tables_dir, "user_log"))
