"""Connected components over an edge list of integer node ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.llm.joins import salted_join
from jobforecast.llm.workspace import Workspace


def connected_components(ws: Workspace, raw_edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``raw_edges_df`` has two id columns. In each iteration, every node takes its smallest neighbour
    as its parent. The edge to that parent is redirected to the grandparent, and every other edge
    to the parents of its endpoints. This path halving repeats until every component is a star.
    Each iteration is materialized, and no task holds a node's full adjacency list in memory.
    """
    edges_df = ws.store(_canonicalize_edges(raw_edges_df, *raw_edges_df.columns))
    while True:
        nodes_df = ws.store(_aggregate_neighbours(edges_df))
        children_df = nodes_df.filter(F.col("below") > 0)
        if not children_df.filter(F.col("below") + F.col("above") > 1).count():
            ws.release(nodes_df)
            return edges_df.toDF("node", "root")
        relinked_df = ws.store(_relink_to_parents(edges_df, nodes_df))
        ws.release(edges_df, nodes_df)
        edges_df = relinked_df


def with_component(
    df: DataFrame, key: str, roots_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of ``key`` as ``output_col``. A key with no edges is its own root."""
    joined_df = salted_join(df, roots_df.toDF(key, output_col), key, "left")
    return joined_df.withColumn(output_col, F.coalesce(output_col, key))


def _canonicalize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return edges_df.filter(F.col("high") != F.col("low")).distinct()


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's parent and its counts of neighbours with smaller and larger ids."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "high", "low", "low", F.lit(None)).alias("node", "down")
    )
    return endpoints_df.groupBy("node").agg(
        F.min("down").alias("parent"),
        F.count("down").alias("below"),
        F.count_if(F.col("down").isNull()).alias("above"),
    )


def _relink_to_parents(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    for endpoint, degree in (("high", "below"), ("low", "above")):
        parents_df = nodes_df.select("node", F.coalesce("parent", "node")).toDF(
            endpoint, f"{endpoint}_parent"
        )
        edges_df = salted_join(
            edges_df,
            parents_df,
            endpoint,
            sizes=nodes_df.select("node", degree).toDF(endpoint, "size"),
        )
    is_parent_edge = F.col("low") == F.col("high_parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    return _canonicalize_edges(edges_df, src, "low_parent")


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges within a task to at most one per node, preserving connectivity."""
    node_ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = node_ids[roots] != node_ids
    return node_ids[is_non_root], node_ids[roots[is_non_root]]
