"""Cluster duplicates into connected components from verified edges, without enumerating all pairs in a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.graphs import connected_components
from cardwatch.session import pickle_module_by_value
from cardwatch.storage.scratch import materialize


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the index pairs (`a`, `b`) in place into `roots`, a union-find forest with fully compressed paths.

    This lets a task emit one edge per node, to its root, regardless of how many pairs it verified.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Set `component_id` for each `node` with an edge (`a`, `b`) to the minimum `first_id` in its connected component.

    Both sides of the final join are materialized so that Spark can split the skewed partition of a giant component.
    """
    members_df = materialize(
        connected_components(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    component_ids_df = materialize(
        members_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return members_df.join(component_ids_df, "component").select("node", "component_id")


pickle_module_by_value(__name__)
