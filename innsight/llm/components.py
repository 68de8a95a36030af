"""Connected components of an edge table by repeated local contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import discard, saved


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its
    smallest node.

    Each pass gives the nodes a new random order, points every node at the first of its
    neighbourhood and contracts the edges accordingly, so a constant share of the nodes goes per
    pass whatever the shape of the graph.  Passes are saved in the shared folder.  Edges
    with a NULL end are ignored; a loop makes a component of one node.
    """
    edges = saved(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = saved(labels.withColumn("rep", F.col("node")))
    turn = 0
    while not edges.where("a <> b").isEmpty():
        edges_before, labels_before = edges, labels
        both = edges.union(edges.select("b", "a"))

        def rank(column: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), column).alias("h"), F.col(column).alias("v"))

        first = both.groupBy("a").agg(F.min(rank("b")).alias("m"))
        first = saved(first.select(F.col("a").alias("rep"), F.least(rank("a"), "m")["v"].alias("to")))
        labels = saved(labels.join(first, "rep", "left").select("node", F.coalesce("to", "rep").alias("rep")))
        edges = saved(
            edges.join(first.toDF("a", "a2"), "a").join(first.toDF("b", "b2"), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct()
        )
        discard(first, edges_before, labels_before)
        turn += 1
    names = labels.groupBy("rep").agg(F.min("node").alias("component"))
    return labels.join(names, "rep").select("node", "component")
