"""Connected components of a graph whose edges are a DataFrame.

Alternating stars: each round ties the neighbours of a node to the smallest of
them, first the larger neighbours, then the smaller ones, until every
component is one star around its smallest node. Minima are aggregated before
each shuffle. Joined back, the edges of a node with very many neighbours meet in
one partition, which adaptive execution splits; a task holds none of them at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, from
    which lost executors' parts are read again. Spark removes the files with
    the DataFrame if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set."""
    root = checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """edges: a > b. Neighbours of each node tied to the smallest node around it."""
    out = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        out = out.union(edges.select("b", "a"))
    least = out.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    tied = out.join(least, "u")
    if large:
        tied = tied.where("v > u").select("v", "m")
    else:
        tied = tied.select("v", "m").union(least.select("u", "m"))
    return tied.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node ``label`` of every node ``id`` of a graph
    with the numeric edge columns ``a`` and ``b``.

    Each component's smallest node is not listed, nor are nodes whose edges
    all lead to themselves; edges with a null end are ignored.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    while True:
        # In a forest of stars every node has one edge, to a node without one.
        roots = edges.select(F.col("b").alias("a")).distinct()
        if edges.count() == edges.select("a").distinct().count() and \
                edges.join(roots, "a", "left_semi").isEmpty():
            return edges.toDF("id", "label")
        edges = cut_lineage(_star(_star(edges, True), False))
