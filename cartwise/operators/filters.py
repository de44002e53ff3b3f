"""Row filters and projections over the log and the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import is_engagement, is_young


def on_day(log: DataFrame, day: int = schemas.DOUBLE_ELEVEN) -> DataFrame:
    """Events of one day code."""
    return log.where(F.col("time_stamp") == F.lit(day))


def engagements(log: DataFrame, rule: str = "known") -> DataFrame:
    """Engagement events: codes 1-3 (``known``) or anything but a click (``non_click``)."""
    return log.where(is_engagement("action_type", rule))


def purchases(log: DataFrame) -> DataFrame:
    """Purchase events."""
    return log.where(F.col("action_type") == F.lit(schemas.PURCHASE))


def young_users(df: DataFrame, ages: tuple[int, ...] = schemas.YOUNG_AGES) -> DataFrame:
    """Rows whose ``age_range`` is one of the young buckets."""
    return df.where(is_young("age_range", ages))


def drop_zero_counts(df: DataFrame, column: str = "cnt") -> DataFrame:
    """Drop groups whose count is 0, so that nothing ranks with zero."""
    return df.where(F.col(column) > 0)


def select_renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project and rename in one step (``{"seller_id": "merchant_id"}``)."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def unknown_to_null(df: DataFrame) -> DataFrame:
    """Turn the unknown profile codes (gender 2, age 0) into NULL."""
    return df.withColumns({
        "gender": F.nullif(F.col("gender"), F.lit(schemas.UNKNOWN_GENDER)),
        "age_range": F.nullif(F.col("age_range"), F.lit(schemas.UNKNOWN_AGE)),
    })


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any (or any listed) column."""
    return df.dropna(how="any", subset=subset)
