"""Dense row numbers over a whole table, without sorting or counting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import materialize


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows from 1 in the given order, without gaps.

    The rows are range-partitioned and sorted once and kept; each partition counts
    its own rows, and a running sum over these counts (one row for each partition)
    tells where its numbers begin.
    """
    in_order = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = in_order.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = in_order.join(F.broadcast(offsets), part == F.col("_part"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.select(*df.columns, number.alias(name))


def rank_in_groups(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number each group's rows from 1 in the given order; a large group is spread over many tasks.

    All rows are numbered in one sequence, in which a group's rows follow each other,
    and the group's smallest number is taken off.
    """
    numbered = materialize(with_positions(df, [*map(F.col, groups), *order], "_position"))
    firsts = numbered.groupBy(*groups).agg(F.min("_position").alias("_first"))
    return numbered.join(firsts, groups).select(*df.columns, (F.col("_position") - F.col("_first") + 1).alias(name))
