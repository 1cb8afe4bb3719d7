"""Exact multi-source shortest paths for undirected graphs of any size and topology.

The search operates on path rows. Each row records that `node` can be reached in `length` edges, either from its
neighbour `via` or, if that is null, from `source`. Each iteration removes two kinds of nodes from the graph and
propagates their paths to their neighbours:

- Frontier nodes, whose distances are final. This alone is enough for a dense graph, where paths are short.
- A subset of the low-degree nodes. Contracting them shortens a chain by a third, so long chains need few iterations.

Only the remaining graph is rewritten. Distances for the contracted low-degree nodes are computed at the end, in
reverse order of removal.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame

from cardwatch.functions.expressions import struct_of
from cardwatch.operators.graphs import symmetrize_edges
from cardwatch.operators.grouping import (
    aggregate_for_skew_join,
    aggregate_by,
    union_all,
)
from cardwatch.storage.scratch import (
    materialize,
    materialize_measuring,
    temporary_scratch_folder,
)

# Contracting a node links all its neighbours, so its degree is capped. Below six, a ladder graph does not shrink.
_MAX_CONTRACTION_DEGREE = 6
_MIN_SOURCE_DISTANCE = "min(IF(via IS NULL, length, NULL))"


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and the `distance` to it in edges.

    Ties resolve to the smallest source. `sources` must not contain duplicates.
    """
    source_paths = sources.selectExpr("node", "0 AS length", "node AS source")
    edge_paths = symmetrize_edges(edges.filter("a != b")).selectExpr(
        "a AS node", "b AS via", "1 AS length"
    )
    removed_batches = _contract_graph(union_all([edge_paths, source_paths]))

    distance_dfs = [_select_distances(union_all(removed_batches).filter("settled"))]
    for removed_paths in reversed(removed_batches):
        paths = removed_paths.filter("NOT settled")
        via_distances = union_all(distance_dfs).toDF("via", "so_far", "via_source")
        candidate_paths = paths.join(via_distances, "via").selectExpr(
            "node", "length + so_far AS length", "via_source AS source"
        )
        distance_dfs.append(
            materialize(
                _select_distances(
                    _keep_shortest_paths(
                        union_all([candidate_paths, paths.filter("via IS NULL")]),
                        ["node"],
                    )
                )
            )
        )
    return union_all(distance_dfs)


def _contract_graph(paths: DataFrame) -> list[DataFrame]:
    """Contract the graph until no path from a source remains, returning the removed nodes' paths per iteration."""
    removed_batches = []
    with ExitStack() as scratch_stack:
        for iteration in count():
            with scratch_stack.pop_all():
                folder = scratch_stack.enter_context(
                    temporary_scratch_folder(paths.sparkSession)
                )
                paths, nearest = materialize_measuring(
                    paths, _MIN_SOURCE_DISTANCE, folder
                )
            if nearest is None and removed_batches:
                return removed_batches
            removed_batches.append(
                materialize(_select_contractible_nodes(paths, nearest or 0, iteration))
            )
            paths = _contract_nodes(paths, removed_batches[-1])


def _select_contractible_nodes(
    paths: DataFrame, nearest: int, iteration: int
) -> DataFrame:
    """Return the source path of each `settled` node, and all paths of an independent set of low-degree nodes.

    A node is settled if its path from a source is shorter than any possible path through a neighbour. A low-degree
    node is skipped if a neighbour is settled or has a lower degree. Ties are broken by a hash that varies by iteration.
    """
    node_stats = aggregate_for_skew_join(
        paths,
        "node",
        "count(via) AS degree",
        f"({_MIN_SOURCE_DISTANCE} < {nearest} + coalesce(min(IF(via IS NULL, NULL, length)), 1)) IS TRUE AS settled",
    )
    ranks = node_stats.filter(
        f"settled OR degree <= {_MAX_CONTRACTION_DEGREE}"
    ).selectExpr(
        "node",
        "settled",
        f"struct(NOT settled, degree, xxhash64({iteration}, node)) AS rank",
    )
    candidates = paths.join(ranks, "node").filter("via IS NULL OR NOT settled")
    paths_by_node = aggregate_by(
        candidates.join(
            ranks.selectExpr("node AS via", "rank AS via_rank"), "via", "left"
        ),
        ["node", "settled"],
        "collect_list(struct(via, length, source)) AS ways",
        "bool_and(via_rank IS NULL OR rank < via_rank) AS picked",
    )
    return paths_by_node.filter("picked").selectExpr("node", "settled", "inline(ways)")


def _contract_nodes(paths: DataFrame, removed_paths: DataFrame) -> DataFrame:
    """Drop the removed nodes and replace the paths through them with shortcuts that preserve distances."""
    next_hops = removed_paths.selectExpr(
        "node AS via", "via AS next_via", "length AS extra", "source AS next_source"
    )
    rerouted = paths.join(removed_paths, "node", "left_anti").join(
        next_hops, "via", "left"
    )
    rerouted = rerouted.selectExpr(
        "node",
        "IF(extra IS NULL, via, next_via) AS via",
        "length + coalesce(extra, 0) AS length",
        "coalesce(source, next_source) AS source",
    )
    return _keep_shortest_paths(rerouted.filter("NOT node <=> via"), ["node", "via"])


def _keep_shortest_paths(paths: DataFrame, keys: list[str]) -> DataFrame:
    return aggregate_by(
        paths, keys, f"min({struct_of(['length', 'source'])}) AS least"
    ).selectExpr(*keys, "least.*")


def _select_distances(paths: DataFrame) -> DataFrame:
    return paths.selectExpr("node", "length AS distance", "source")
