import numpy as np
import pytest

from cardwatch.llm import queries, vector_codes
from cardwatch.llm.embeddings import (
    PivotIndexConfig,
    choose_pivots,
    assign_nearest_pivots,
    find_near_duplicate_vectors,
    build_tiled_inverted_lists,
)
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    label_connected_components,
    with_clashing_columns,
)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_similarity_search(
    spark, matrix: np.ndarray, config: PivotIndexConfig = PivotIndexConfig()
) -> tuple[list, np.ndarray]:
    """Return the operator's sorted rows and the adjacency matrix from a brute-force all-pairs comparison."""
    float32_matrix = matrix.astype(np.float32)
    vectors_df = make_df(
        spark, "vec_id long, embedding array<float>", enumerate(float32_matrix.tolist())
    )
    normalized = l2_normalize(float32_matrix.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    return (
        sorted(find_near_duplicate_vectors(vectors_df, 0.9, config).collect()),
        adjacency,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1500, 64)))
    neighbors = [
        make_vectors_at_cosine(rng, originals, cosine) for cosine in (0.9001, 0.8999)
    ]
    rows, adjacency = run_similarity_search(
        spark, np.concatenate([originals, *neighbors])
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() / adjacency.sum() >= 0.98


@pytest.mark.parametrize(
    "tile_rows, tightness", [(150, 0.995), (150, 0.975), (8192, 0.975)]
)
def test_large_cluster_of_near_and_exact_duplicates_matches_brute_force(
    spark, tile_rows, tightness
):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(1400, 32)))
    near_duplicates = make_vectors_at_cosine(
        rng, np.repeat(background[:1], 600, axis=0), tightness
    )
    chain = [background[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    matrix = rng.permutation(
        np.concatenate(
            [
                background,
                near_duplicates,
                np.repeat(near_duplicates[:2], 50, axis=0),
                *chain,
            ]
        )
    )
    rows, adjacency = run_similarity_search(
        spark, matrix, PivotIndexConfig(tile_rows=tile_rows)
    )
    components = label_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, degree, components[n], n == components[n])
        for n, degree in enumerate(adjacency.sum(axis=1).tolist())
    ]
    assert list(map(tuple, rows)) == expected


def test_tiling_scales_linearly_for_dense_cluster(spark):
    rng = np.random.default_rng(3)
    config = PivotIndexConfig(tile_rows=100)
    background = l2_normalize(rng.normal(size=(1000, 32)))
    matrix = np.concatenate(
        [
            background,
            make_vectors_at_cosine(rng, np.repeat(background[:1], 2000, axis=0), 0.995),
        ]
    )
    nodes_df = make_df(
        spark, "node long, embedding array<float>", enumerate(matrix.tolist())
    )
    tiles_df = build_tiled_inverted_lists(
        assign_nearest_pivots(
            nodes_df, choose_pivots(nodes_df, 0.9, config), 0.9, config
        ),
        config,
    )
    sizes = [
        tile["count"]
        for tile in tiles_df.groupBy("pivot", "low", "high").count().collect()
    ]
    assert (
        sum(sizes) < 2 * config.listed_under * len(matrix)
        and max(sizes) < 2.5 * config.tile_rows
    )


@pytest.mark.parametrize("length", [1, 2, 7, 64])
def test_quantized_codes_give_lower_bound_on_angular_distance(length):
    rng = np.random.default_rng(length)
    gaussian = rng.normal(size=(200, length))
    heavy_tailed = rng.standard_cauchy((200, length))
    matrix = l2_normalize(
        np.concatenate(
            [
                gaussian,
                gaussian + 1e-9,
                heavy_tailed,
                -np.ones((1, length)),
                np.eye(length),
            ]
        )
    )
    codes, error_bounds = vector_codes.encode(matrix)
    decoded = l2_normalize(vector_codes.decode(codes, length))
    lower_bounds = (
        vector_codes.cosines_to_angles(decoded @ decoded.T)
        - error_bounds
        - error_bounds[:, None]
    )
    assert (lower_bounds <= vector_codes.cosines_to_angles(matrix @ matrix.T)).all()
    assert {len(code) for code in codes} == {(length + 1) // 2} and np.median(
        error_bounds[:200]
    ) < 0.12


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4.1e-200],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
        [3.0, 4.0, -0.0],
    ]
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<double>",
        enumerate([*valid, *invalid, *invalid]),
    )
    actual = collect_by_id(
        find_near_duplicate_vectors(
            with_clashing_columns(vectors_df),
            index=PivotIndexConfig(max_pivot_values=3),
        )
    )
    assert [actual[n][1:3] for n in range(6)] == [
        (2, 0),
        (2, 0),
        (2, 0),
        (0, 3),
        (1, 4),
        (1, 4),
    ]
    assert [tuple(actual[n]) for n in range(6, 18)] == [
        (n, 0, n, True) for n in range(6, 18)
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    vectors_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [(1, [1.0]), (1, [1.0]), (None, [2.0])],
    )
    rows = find_near_duplicate_vectors(vectors_df).orderBy("vec_id").collect()
    assert list(map(tuple, rows)) == [
        (None, 2, 1, False),
        (1, 2, 1, True),
        (1, 2, 1, True),
    ]
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    vectors = sorted(queries.read_table(spark, sample_dir, "embeddings").collect())
    normalized = l2_normalize(np.array([vector.embedding for vector in vectors]))
    actual = sorted(queries.embedding_duplicates(spark, sample_dir).collect())
    assert [row.n_links for row in actual] == (
        (normalized @ normalized.T >= 0.9).sum(axis=1) - 1
    ).tolist()
