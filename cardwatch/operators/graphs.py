"""Algorithms on undirected graphs, represented as an edge DataFrame with columns `a` and `b`."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.schemas import make_schema
from cardwatch.session import pickle_module_by_value
from cardwatch.storage.scratch import materialize, materialize_and_count

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_BLOCK = 1_000_000
STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by an arbitrary member node.

    Each iteration partitions the edges by node, splits them into blocks and contracts each block's local components to
    their roots. Nodes that span several blocks link their roots, forming the next, smaller graph. Root priorities are
    rehashed on every iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    node_type = edges.schema["a"].dataType
    batch_rows = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    batches_per_block = max(1, edges_per_block // batch_rows) if batch_rows > 0 else 1

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_block_roots(pa.Table.from_batches(block))
            for block in batched(batches, batches_per_block)
        )

    parents_by_iteration = []
    for iteration in count():
        # Sort by both endpoints so that a retried task produces identical blocks.
        roots = (
            symmetrize_edges(edges)
            .hint("rebalance", "a")
            .sortWithinPartitions("a", "b")
            .selectExpr(
                "a",
                "b",
                f"xxhash64({iteration}, a) AS a_priority",
                f"xxhash64({iteration}, b) AS b_priority",
            )
            .mapInArrow(contract_blocks, make_schema(node=node_type, root=node_type))
        )
        assignments = roots.selectExpr(
            "*", "min(root) OVER (PARTITION BY node) AS parent"
        ).distinct()
        assignments, unmerged_count = materialize_and_count(
            assignments, "root != parent"
        )
        parents_by_iteration.append(
            assignments.filter("root = parent").selectExpr("node", "parent")
        )
        if not unmerged_count:
            break
        edges = (
            assignments.filter("root != parent")
            .selectExpr("root AS a", "parent AS b")
            .distinct()
        )

    labels = parents_by_iteration.pop().toDF("node", "component")
    for parents in reversed(parents_by_iteration):
        labelled = parents.join(labels.toDF("parent", "component"), "parent", "left")
        labels = labelled.selectExpr("node", "coalesce(component, parent) AS component")
    return labels


def _find_block_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the smallest priority value in its connected component within the block."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    a, b = np.argsort(priority_order)[codes].reshape(2, -1)

    root = np.arange(len(priority))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.RecordBatch.from_arrays([nodes, nodes.take(root)], ["node", "root"])


def bipartite_pagerank(
    edges: DataFrame, sources: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Return the `degree` and personalized PageRank `score` of each `node` on each `side` after `steps` iterations.

    Edges must be distinct and connect side `a` to side `b`. The `sources` must also be distinct. Those on side `a`
    split a total base score of 1, which initializes the scores. In each step, a node's score becomes `1 - damping`
    times its base score plus `damping` times its neighbours' contributions.

    Each side's scores depend only on the other's, so a pass over the edges runs in one direction and propagates the
    scores of two consecutive steps.
    """
    if steps < 1:
        raise ValueError("at least one step is needed")
    # Otherwise Spark infers a different part of this filter for each step and cannot reuse the edge shuffle.
    edges = edges.filter("a IS NOT NULL AND b IS NOT NULL")
    hot_keys = dict(zip("ab", find_hot_keys(edges, "a", "b")))
    degrees = aggregate_by(edges, ["a AS node"], "count(*) AS degree")
    nodes, source_count = materialize_and_count(
        degrees.join(sources.selectExpr("node", "true AS is_source"), "node", "left"),
        "is_source",
    )
    base_score = 1 / source_count if source_count else 0.0
    reset_expr = f"IF(is_source, {base_score * (1 - damping)!r}D, 0)"
    reset_scores = nodes.filter("is_source").selectExpr(
        "node", "0 AS edges", f"{reset_expr} AS score", f"{reset_expr} AS next_score"
    )

    def propagate_scores(side: str, scores: DataFrame) -> DataFrame:
        other_side = "b" if side == "a" else "a"
        contributions = salted_join(
            edges,
            scores.withColumnRenamed("node", side),
            side,
            hot_keys[side],
            spread_by=other_side,
        ).selectExpr(
            f"{other_side} AS node",
            "1 AS edges",
            *(
                f"{damping!r}D * {name} / degree AS {name}"
                for name in ("score", "next_score")
            ),
        )
        all_contributions = (
            contributions.unionByName(reset_scores)
            if other_side == "a"
            else contributions
        )
        return aggregate_by(
            all_contributions,
            ["node"],
            "sum(edges) AS degree",
            "sum(score) AS score",
            "sum(next_score) AS next_score",
        )

    scores = nodes.selectExpr(
        "node",
        "degree",
        f"IF(is_source, {base_score!r}D, 0) AS score",
        f"{reset_expr} AS next_score",
    )
    side, other_side = "ab"
    for steps_left in range(steps - 1, 0, -1):
        scores = propagate_scores(side, scores)
        side, other_side = other_side, side
        # This also checkpoints the final loop iteration, whose scores are read twice.
        if steps_left % STEPS_PER_CHECKPOINT == 1:
            scores = materialize(scores)
    return union_all(
        [
            scores.selectExpr(
                f"'{side}' AS side", "node", "degree", "next_score AS score"
            ),
            propagate_scores(side, scores).selectExpr(
                f"'{other_side}' AS side", "node", "degree", "score"
            ),
        ]
    )


pickle_module_by_value(__name__)
