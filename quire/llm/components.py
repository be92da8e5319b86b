"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Edges that one task takes at least; a graph with fewer needs no shuffles.
TASK_EDGES = 20_000


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """``edges`` written out, dealt into no more tasks than they need, and their fingerprint."""
    edges = edges.checkpoint()
    mark = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
    return edges.coalesce(max(1, mark[0] // TASK_EDGES)), mark


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its least node.

    ``edges`` has two columns of one orderable type.  Null ends, loops and
    repeated edges are ignored; no edges give no rows.  Each round links the
    larger neighbours of every node to its least neighbour, then does the same
    for the smaller ones, until only stars around the least nodes are left.
    The rounds grow with the logarithm of the longest chain, and every round
    is written to the session's checkpoint folder.
    """
    a, b = edges.columns
    edges, before = _written(edges.where(F.col(a) != F.col(b))
                             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while before[0]:
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("e")).select("e.*")
        large = (ends.withColumn("least", F.min("other").over(Window.partitionBy("node"))).where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
                 .withColumn("least", F.min("low").over(Window.partitionBy("high"))))
        edges, after = _written(large.select(F.when(F.col("low") == F.col("least"), F.col("high"))
                                             .otherwise(F.col("low")).alias("high"), F.col("least").alias("low")).distinct())
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
