"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`): the smallest node reachable, for every node that has an edge to another.

    `edges` has the columns `a` and `b`. Each round hangs every node's larger
    neighbours, then the smaller ones, on the smallest neighbour, until all
    nodes hang on their component's smallest. A node with many edges is reduced
    to its minimum before the shuffle; neighbours are never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        down = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = stored(down.union(least.select("a", F.col("least").alias("b"))).distinct(), "component-edges")
        new_state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new_state == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = new_state
