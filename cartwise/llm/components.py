"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named by ``links`` (a, b): columns node, component.

    In each round every node moves to that neighbour, or itself, with the most
    links, and the links move along; hashes that change from round to round
    decide between equals.  A star is one node after a round, and chains shrink
    by a constant factor on average.  ``component`` is one of the component's
    nodes.  Links with a null end are ignored.
    """
    edges = written(links.where("a is not null and b is not null and a <> b").select("a", "b").distinct(), "graph")
    placed = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct() \
        .withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        # Stored, so that the join below can split the links of a busy node.
        degrees = written(both.groupBy("a").count().toDF("to", "links"), "graph-degrees")
        order = F.struct("links", F.xxhash64(F.lit(turn), "to"), "to")
        moves = both.toDF("node", "to").union(degrees.select("to", "to")).join(degrees, "to") \
            .groupBy("node").agg(F.max_by("to", order).alias("to"))
        moves = written(moves, "graph-moves")
        placed = written(placed.join(moves.toDF("component", "to"), "component", "left")
                         .select("node", F.coalesce("to", "component").alias("component")), "graph-nodes")
        edges = edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
        edges = written(edges.where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "graph")
        turn += 1
    return placed
