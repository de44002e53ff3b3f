"""Groups of ids that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """For every id in the first two columns of ``links``: id, and group_id, the smallest id it is connected to.

    Each turn hangs an id's larger neighbours, then its smaller ones, on the
    smallest id among them, until every id hangs on the smallest of its group.  The number of turns
    grows with the logarithm of the group size.  Smallest neighbours are stored before the links
    are joined with them, so that the join can split the links of a busy id.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct())
    while True:
        both = edges.union(edges.select("to", "id"))
        lowest = materialize(both.groupBy("id").agg(F.least("id", F.min("to")).alias("root")))
        upward = materialize(both.where("to > id").join(lowest, "id").select(F.col("to").alias("id"), F.col("root").alias("to"))
                             .distinct())
        lowest = materialize(upward.groupBy("id").agg(F.min("to").alias("root")))
        downward = upward.join(lowest, "id").where("to > root").select(F.col("to").alias("id"), "root")
        hung = materialize(downward.union(lowest).toDF("id", "to").distinct())
        if hung.count() == edges.count() and hung.join(edges, ["id", "to"], "left_anti").isEmpty():
            break
        edges = hung
    return edges.union(edges.select("to", "to")).distinct().toDF("id", "group_id")
