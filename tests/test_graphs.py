"""Compare connected components and shortest distances with a reference breadth-first search."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cardwatch.operators import paths
from cardwatch.operators.graphs import connected_components
from cardwatch.operators.paths import find_nearest_source
from cardwatch.schemas import LONG, create_small_df, make_schema
from tests.support.frames import to_multiset, settings, to_tuples

EDGE_SCHEMA = make_schema(a=LONG, b=LONG)


def distances_from(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            endpoint
            for edge in edges
            if frontier.intersection(edge)
            for endpoint in edge
        } - distances.keys()
    return distances


def generate_random_edges(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(11)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


@pytest.mark.parametrize("edges_per_block", [16, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_block):
    edges = (
        [(n, n + 1) for n in range(1000, 1300)]
        + [(2000, n) for n in range(2001, 2200)]
        + generate_random_edges(300, 180)
        + [(5000, 5000)]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels = to_tuples(
            connected_components(
                create_small_df(spark, EDGE_SCHEMA, edges), edges_per_block
            )
        )
    assert sorted(node for node, _ in labels) == sorted(
        {endpoint for edge in edges for endpoint in edge}
    )
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert all(
        nodes == distances_from(component, edges).keys()
        for component, nodes in members.items()
    )


def assert_finds_nearest(
    spark, edges: list[tuple[int, int]], sources: list[int]
) -> None:
    source_distances = [
        (distance, source, node)
        for source in sources
        for node, distance in distances_from(source, edges).items()
    ]
    expected = {
        node: (node, distance, source)
        for distance, source, node in sorted(source_distances, reverse=True)
    }
    actual = find_nearest_source(
        create_small_df(spark, EDGE_SCHEMA, edges),
        create_small_df(spark, make_schema(node=LONG), zip(sources)),
    )
    assert to_multiset(actual) == to_multiset(expected.values())


def test_nearest_source(spark):
    edges = generate_random_edges(60, 75) + [(100, 101), (101, 102), (200, 201)]
    assert_finds_nearest(spark, edges, [9, 3, 40, 102, 100, 999])


def test_long_chain_and_ladder_converge_in_few_iterations_and_clean_up_temp_dirs(
    spark, monkeypatch
):
    temp_dirs = []
    original_materialize = paths.materialize_measuring

    def materialize_spy(df, aggregate, folder):
        assert not any(stale_dir.exists() for stale_dir in temp_dirs[:-1])
        temp_dirs.append(Path(urlparse(folder).path))
        return original_materialize(df, aggregate, folder)

    monkeypatch.setattr(paths, "materialize_measuring", materialize_spy)
    chain = [(n, n + 1) for n in range(600)]
    ladder = [(n, n + 2) for n in range(1000, 1300)] + [
        (n, n + 1) for n in range(1000, 1300, 2)
    ]
    assert_finds_nearest(spark, chain + ladder + chain[:5], [0, 200, 1001, 1100])
    assert len(temp_dirs) < 25 and not any(folder.exists() for folder in temp_dirs)


def test_nearest_source_on_graph_too_dense_to_contract(spark):
    ring = [(n, (n + offset) % 24) for n in range(24) for offset in (1, 2, 3)]
    detours = [
        edge
        for n in range(0, 24, 2)
        for edge in ((n, 100 + n), (100 + n, 200 + n), (200 + n, (n + 11) % 24))
    ]
    assert_finds_nearest(spark, ring + detours, [0, 7, 216])
