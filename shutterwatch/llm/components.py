"""Distributed connected components over an edge list, without collecting any component on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterwatch.llm.frames import stored
from shutterwatch.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, return each node with the smallest node in its component as ``root``.

    The smallest node itself has no output row. Each iteration redirects a node's edge to its minimum
    neighbour to that neighbour's own minimum (pointer jumping) and moves its other edges to the minimum
    neighbour. Path lengths halve, the edge count never grows, and the loop stops at a star forest.
    """
    edges = stored(_orient_edges(edges, F.col("node"), F.col("root")).distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        joined_df = join_lookup(
            join_lookup(edges, min_roots, ["node"], "inner"),
            min_roots.toDF("root", "beyond"),
            ["root"],
        )
        new_src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        edges = stored(
            _orient_edges(joined_df, new_src, F.coalesce("beyond", "root")).distinct()
        )
    return edges


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("links_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("links_down").alias("links_down"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("links_down") == 1) & (F.col("degree") > 1)).isEmpty()
