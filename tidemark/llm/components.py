"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node of ``edges(a, b)``; a component is its least node.

    Alternates the two star steps of Kiveris et al., "Connected components in MapReduce and
    beyond" (2014): neighbours above a node, then those below it, are re-attached to the
    least node seen. Each step is a minimum per node and a join, so a node with very many
    neighbours never gathers in one task. It ends when every node hangs on its component's least.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = written(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "edges")
        # Done once no node has two parents and no parent has one.
        parents = edges.select(F.col("b").alias("a")).distinct()
        if (edges.join(parents, "a", "left_semi").isEmpty()
                and edges.groupBy("a").count().where("count > 1").isEmpty()):
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
