"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
a path of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from matchform.llm.corpus import stage
from matchform.operators.keyed import lookup_join


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("other").alias("node"), col("node").alias("other"))


def _with_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    return lookup_join(edges, min_neighbours, ["node"], ["other"], "degree")


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = _with_min_neighbour(_reverse_edges(edges), min_neighbours)
    return reversed_edges.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    new_edges = _with_min_neighbour(edges, _find_min_neighbours(edges)).select(
        new_src.alias("node"), col("least").alias("other")
    )
    return new_edges.distinct()


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Self-loops and edges with a null endpoint are ignored. High-degree nodes are salted in every join to avoid skew.
    """
    src, dst = (pairs[name] for name in pairs.columns)
    # Orient every edge from the larger node to the smaller one.
    oriented_edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    edges = stage(oriented_edges.distinct())
    while True:
        min_neighbours = stage(_find_min_neighbours(edges.union(_reverse_edges(edges))))
        if min_neighbours.filter(
            (col("least") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "root")
        edges = stage(_small_star(stage(_large_star(edges, min_neighbours))))
