"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.sources.workspace import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node next to it.

    With larger, only the neighbours above the node move; else the node itself
    and the neighbours below it. Every node's smallest neighbour is aggregated
    before the join, so a node with very many neighbours needs no single task.
    """
    if larger:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        both = both.toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        joined = both.join(least, "node")
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionAll(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, component being its smallest reachable node.

    edges has two columns of one orderable type. Rows with a null end, loops
    and repeated edges add nothing; without edges the result is empty. The
    graph shrinks to stars in a number of rounds that grows with the logarithm
    of its size; each round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    while True:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        ends = edges.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("low").alias("node"), F.lit(0).alias("hangs")))).alias("end"))
        if ends.groupBy("end.node").agg(F.sum("end.hangs").alias("hangs"), F.count("*").alias("n")).where("hangs > 0 and n > 1").isEmpty():
            break  # every node hangs on one other, which hangs on none
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(edges.select("low", "low").distinct().toDF("node", "component"))
