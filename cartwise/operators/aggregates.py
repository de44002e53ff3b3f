"""Aggregates over the log and the profiles.

Every aggregate here is decomposable (counts, sums, ``min_by``), so Spark
runs it as a partial aggregate before the shuffle and a final one after it:
a hot merchant or item costs one partial row per task, not its full volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import action_count, col_of
from cartwise.session import in_all_tasks

ACTION_KEY = ("user_id", "item_id", "action_type")


def count_by(df: DataFrame, key: str | list[str], name: str = "cnt") -> DataFrame:
    """Rows per key; a NULL key is a group of its own."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str | list[str], value: str, name: str = "cnt") -> DataFrame:
    """Sum of a per-row count per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name))


def first_seen(log: DataFrame, columns: list[str] | tuple[str, ...] = schemas.LOG_COLUMNS,
               keys: tuple[str, ...] = ACTION_KEY, order_by: str = "log_seq") -> DataFrame:
    """The first-arrived row of each key (NULL equal to NULL), by ``order_by``.

    Implemented as a grouped ``min_by`` per kept column rather than a
    row-number window: the aggregation buffers are fixed-width, so it runs as
    a hash aggregate with a map-side partial step, and a key repeated
    millions of times (a scripted account) never lands whole in one task.
    Copies that share the ordering value are identical rows, so the columns
    of the kept row always come from the same row.
    """
    rest = [c for c in columns if c not in keys]
    aggs = [F.min_by(F.col(c), F.col(order_by)).alias(c) for c in rest if c != order_by]
    aggs.append(F.min(order_by).alias(order_by))
    out = log.groupBy(*keys).agg(*aggs)
    return out.select(*[c for c in columns if c in out.columns])


def dedup_actions(log: DataFrame, order_by: str = "log_seq") -> DataFrame:
    """Keep the first-arrived row of each (user, item, action) over the whole log."""
    return first_seen(log, schemas.LOG_COLUMNS, ACTION_KEY, order_by)


def distinct_count_with_null(c: str | Column) -> Column:
    """Distinct values of a column, NULL counting as one value.

    Written as the distinct non-NULL count plus one when a NULL occurs, so
    the distinct step groups on the plain column (a primitive hash key)
    rather than on a struct wrapping it.
    """
    col = col_of(c)
    return F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))


def distinct_buyers(log: DataFrame, day: int = schemas.DOUBLE_ELEVEN) -> DataFrame:
    """Users with a purchase on the day, with their number of purchase rows."""
    rows = log.where((F.col("action_type") == F.lit(schemas.PURCHASE)) & (F.col("time_stamp") == F.lit(day))
                     & F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_purchases"))


PAIR_KEYS = ("user_id", "merchant_id")


def _pair_rows(log: DataFrame) -> DataFrame:
    return log.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull()).withColumnRenamed(
        "seller_id", "merchant_id")


def lognum() -> Column:
    """Rows of the pair."""
    return F.count(F.lit(1)).alias("lognum")


def action_counts() -> list[Column]:
    """Rows of the pair per action: click, shoppingcart, purchase, favorite (0 when none)."""
    return [action_count(code).alias(name) for code, name in schemas.ACTION_COLUMNS.items()]


def distinct_items() -> Column:
    return distinct_count_with_null("item_id").alias("itemNum")


def distinct_categories() -> Column:
    return distinct_count_with_null("cat_id").alias("catNum")


def active_days() -> Column:
    return distinct_count_with_null("time_stamp").alias("dayNum")


def pair_event_count(log: DataFrame) -> DataFrame:
    """Rows per (user, merchant) pair: lognum."""
    return _pair_rows(log).groupBy(*PAIR_KEYS).agg(lognum())


def pair_action_counts(log: DataFrame) -> DataFrame:
    """Rows per pair and action, pivoted to click, shoppingcart, purchase, favorite."""
    return _pair_rows(log).groupBy(*PAIR_KEYS).agg(*action_counts())


def pair_distinct_items(log: DataFrame) -> DataFrame:
    """Distinct items per pair (NULL one value): itemNum."""
    return _pair_rows(log).groupBy(*PAIR_KEYS).agg(distinct_items())


def pair_distinct_categories(log: DataFrame) -> DataFrame:
    """Distinct categories per pair (NULL one value): catNum."""
    return _pair_rows(log).groupBy(*PAIR_KEYS).agg(distinct_categories())


def pair_active_days(log: DataFrame) -> DataFrame:
    """Distinct day codes per pair (NULL one value): dayNum."""
    return _pair_rows(log).groupBy(*PAIR_KEYS).agg(active_days())


def pair_activity(log: DataFrame) -> DataFrame:
    """All ten activity counts of every (user, merchant) pair, in one scan of the log.

    lognum counts the pair's rows; click, shoppingcart, purchase and favorite
    the rows of each action (0 when none); itemNum, catNum and dayNum the
    distinct item, category and day values, NULL counting as one value.

    The log is first collapsed to one row per (pair, item, category, day)
    with its row and action counts: repeated actions, which are common,
    shrink before any expansion, and that shuffle's key spreads even a pair
    logged millions of times over many tasks.  The pair step then sums the
    counts and expands the collapsed rows once for the three distinct counts.
    """
    return summed_activity(fine_activity(log))


def fine_activity(log: DataFrame) -> DataFrame:
    """Row and action counts of every (pair, item, category, day): the log without its repeats.

    The rows are dealt out before they are counted: too few repeat for counting within each scan task to pay.
    """
    keys = [*PAIR_KEYS, "item_id", "cat_id", "time_stamp"]
    return in_all_tasks(_pair_rows(log).select(*keys, "action_type"), *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *action_counts())


def summed_activity(fine: DataFrame) -> DataFrame:
    """The ten activity counts of every pair from its :func:`fine_activity` rows."""
    return fine.groupBy(*PAIR_KEYS).agg(
        F.sum("n").alias("lognum"), *[F.sum(name).alias(name) for name in schemas.ACTION_COLUMNS.values()],
        distinct_items(), distinct_categories(), active_days())


def with_action_key(log: DataFrame, name: str = "action_key") -> DataFrame:
    """Add the ``user#item#action`` text key (NULL fields empty), as used by text exports."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ACTION_KEY]
    return log.withColumn(name, F.concat_ws("#", *parts))


def gender_ratio(info: DataFrame) -> DataFrame:
    """Female and male profile rows and their ratio (NULL without males)."""
    return info.agg(
        F.count_if(F.col("gender") == F.lit(schemas.FEMALE)).alias("female"),
        F.count_if(F.col("gender") == F.lit(schemas.MALE)).alias("male"),
    ).withColumn("ratio", F.try_divide(F.col("female").cast("double"), F.col("male").cast("double")))
