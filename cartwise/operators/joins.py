"""Equi-joins between the log, the profiles and the pair tables.

No join is forced to broadcast: profile and pair tables grow with the data,
so the strategy is left to adaptive execution, which broadcasts a side only
after measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and splits
skewed partitions of sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import is_young
from cartwise.session import in_all_tasks


def young_user_ids(info: DataFrame, ages: tuple[int, ...] = schemas.YOUNG_AGES) -> DataFrame:
    """Distinct users with at least one profile row in a young bucket."""
    return info.where(is_young("age_range", ages)).select("user_id").distinct()


def events_of_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """Log rows of the listed users.  A semi join: a user listed twice does
    not double a row, and rows of unlisted or NULL users drop out."""
    return log.join(users.select("user_id"), "user_id", "left_semi")


def profiles_of_buyers(info: DataFrame, buyers: DataFrame) -> DataFrame:
    """Profile rows of the listed users (every profile row kept)."""
    return info.join(buyers.select("user_id"), "user_id", "left_semi")


def attach_profile(pairs: DataFrame, info: DataFrame, how: str = "left") -> DataFrame:
    """Add age and gender from every profile row of the pair's user."""
    return pairs.join(info.select("user_id", "age_range", "gender"), "user_id", how)


def attach_activity(pairs: DataFrame, activity: DataFrame, how: str = "left") -> DataFrame:
    """Add the per-pair activity counts; an unmatched pair gets NULL, not 0."""
    return pairs.join(activity, ["user_id", "merchant_id"], how)


# Salt buckets of semi joins from the log to a key list: a key holding a large
# share of the log is matched by this many tasks instead of one.
LOG_SALTS = 32


def salted_semi_join(rows: DataFrame, keys: DataFrame, on: list[str], salts: int = LOG_SALTS,
                     salt_from: str = "log_seq") -> DataFrame:
    """Rows whose ``on`` columns match a key of ``keys``, spread by a salt.

    Each row carries ``salt_from mod salts`` (0 for NULL) and each distinct key is
    repeated once per salt value, so one hot key's rows go to ``salts`` join
    partitions; the result is not partitioned by the key, so a following
    aggregation shuffles on its own keys instead of inheriting one
    partition per key.  Meant for key lists far smaller than the rows.

    Both sides are always shuffled: Spark estimates the size of the keys without their
    repetitions, so it would broadcast lists that no driver can hold.
    """
    return _salted(rows, salts, salt_from).join(_salted_keys(keys, on, salts), [*on, "salt"], "left_semi").drop("salt")


def _salted(rows: DataFrame, salts: int, salt_from: str = "log_seq") -> DataFrame:
    return rows.withColumn("salt", F.pmod(F.coalesce(F.col(salt_from), F.lit(0)), F.lit(salts)).cast("int"))


def _salted_keys(keys: DataFrame, on: list[str], salts: int) -> DataFrame:
    return keys.select(*on).distinct().withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")


def log_of_pairs(log: DataFrame, pairs: DataFrame, salts: int = LOG_SALTS) -> DataFrame:
    """Log rows whose (user_id, seller_id) is one of the pairs' keys, found in all shuffle tasks.

    The keys are dealt to all of them, and the log has to follow; else few tasks would sort it whole.
    """
    on = ["user_id", "seller_id"]
    keys = pairs.select("user_id", F.col("merchant_id").alias("seller_id"))
    dealt = in_all_tasks(_salted_keys(keys, on, salts), *on, "salt").hint("merge")
    return _salted(log, salts).join(dealt, [*on, "salt"], "left_semi").drop("salt")


def salted_left_join(rows: DataFrame, values: DataFrame, on: list[str], salts: int = LOG_SALTS,
                     salt_from: str = "log_seq") -> DataFrame:
    """Every row with the values of its key, or NULLs, spread by a salt like :func:`salted_semi_join`.

    ``values`` holds each key once and is repeated once per salt value, so it should be far smaller than the rows.
    """
    salted_values = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return _salted(rows, salts, salt_from).join(salted_values.hint("merge"), [*on, "salt"], "left").drop("salt")
