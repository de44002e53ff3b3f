"""Top-k boards and per-group top-k.

A global board sorts by count descending and key ascending and cuts at k even
inside a tie; Spark plans this as ``TakeOrderedAndProject`` (a per-partition
top-k then a merge of k rows per partition), so no full sort of the groups is
ever made.  Ranks are numbered after the cut, over k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def board_order(count: str, keys: list[str]) -> list[Column]:
    return [F.col(count).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def with_rank(top: DataFrame, key: str | list[str], count: str = "cnt", base: int = 1,
              rank: str = "rank") -> DataFrame:
    """Number the rows of a cut board by count descending, key ascending (NULL last), from ``base``.

    Meant for a board already cut to k rows: the numbering window has no
    partition key, so it runs in one task over those k rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    number = F.row_number().over(Window.orderBy(*board_order(count, keys))) + F.lit(base - 1)
    return top.withColumn(rank, number.cast("bigint")).select(rank, *top.columns)


def top_k(counts: DataFrame, key: str | list[str], k: int = 100, count: str = "cnt",
          rank: str = "rank") -> DataFrame:
    """The k groups with the largest ``count``; ties by ascending key, NULL last.

    Returns ``rank`` (from 1) followed by the input columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    top = counts.orderBy(*board_order(count, keys)).limit(k)
    return with_rank(top, keys, count, 1, rank)


def top_k_per_group(counts: DataFrame, group: str | list[str], key: str | list[str], k: int = 10,
                    count: str = "cnt", rank: str = "rank") -> DataFrame:
    """The k largest groups within each ``group`` value, ranked from 1.

    ``row_number() <= k`` plans as a ``WindowGroupLimit`` on both sides of the
    shuffle, so each partition keeps at most k rows per group before the
    exchange: a group with millions of keys costs k rows of shuffle per task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*groups).orderBy(*board_order(count, keys))
    ranked = counts.withColumn(rank, F.row_number().over(window).cast("bigint"))
    return ranked.where(F.col(rank) <= k)
