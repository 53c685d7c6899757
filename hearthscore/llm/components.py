"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscore.llm.frames import salted_lookup_join
from hearthscore.runtime import stage


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component_id``, the smallest ID reachable from it.

    ``df`` is an edge list with two ID columns. The smallest node of each component is omitted from
    the output. Self-loops and edges with a null endpoint are ignored. Each iteration hooks every
    node to its smallest neighbour, rewires its other edges to the endpoints' parents and applies
    path halving (Liu and Tarjan, 2019). The edge count never grows, and each iteration is
    materialized in the shared staging directory.
    """
    edges_df = _canonicalize_edges(df, *map(F.col, df.columns))
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        grandparents_df = parents_df.toDF("low", "low_parent")
        joined_df = salted_lookup_join(edges_df, parents_df, "high", spread="low")
        joined_df = salted_lookup_join(
            joined_df, grandparents_df, "low", spread="high", how="left"
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        edges_df = _canonicalize_edges(
            joined_df, new_src, F.coalesce("low_parent", "low")
        )
    return edges_df.toDF("node", "component_id")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find; ``roots[i]`` is the smallest node connected to i."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return stage(edges_df.filter("high > low").distinct(), "links")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS unsettled")
    )
    return not node_status_df.agg(F.count_if("unsettled")).first()[0]
