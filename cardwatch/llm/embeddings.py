"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors have the same nearest reference points (pivots). A vector's signature is its nearest pivots in order,
and it is added to the inverted lists of the first few. Two vectors in the same list that share enough pivots form a
candidate pair, whose cosine similarity is then computed in double precision. See Amato and Savino, "Approximate
Similarity Search in Metric Spaces using Inverted Files" (2008), and Tellez et al., "Succinct Nearest Neighbor Search"
(2011).

A large cluster of near-duplicates would produce a quadratic number of pairs. However, it also gets a pivot, and all
vectors within half the threshold angle of a pivot (its core) match each other by the triangle inequality. Those edges
are counted without pairwise comparison.

The inverted lists store compact quantized codes. Full vectors are joined in only where a code cannot rule out a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from math import acos, cos, isqrt, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cardwatch.llm import vector_codes
from cardwatch.llm.components import union_roots, assign_component_ids
from cardwatch.schemas import BYTES, DOUBLE, INT, LONG, make_schema
from cardwatch.session import pickle_module_by_value
from cardwatch.storage.scratch import materialize

CHUNK_ROWS = 512
NO_CORE = -1
ROUNDING_MARGIN = 1e-9
TILE_KEYS = ("length", "pivot", "low", "high")
IS_VALID_EMBEDDING = "exists(embedding, x -> x != 0) AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"


@dataclass(frozen=True)
class PivotIndexConfig:
    """Tuning parameters for the pivot index.

    The pivot sample size is `pivots_per_root` times the square root of the number of distinct vectors, capped at
    `max_pivot_values` total elements. Only this sample is collected or broadcast. A vector's signature is its
    `described_by` nearest pivots, and it is indexed under the first `listed_under`. Candidate pairs share at least
    `min_shared` pivots. An inverted list longer than `tile_rows` is split into tiles and compared by multiple tasks.
    """

    pivots_per_root: int = 8
    max_pivot_values: int = 1 << 23
    described_by: int = 16
    listed_under: int = 8
    min_shared: int = 3
    tile_rows: int = 8192


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return each row's `vec_id`, `n_links` (matches at cosine similarity >= `threshold`), `component_id` and `kept`.

    An `embedding` that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of
    different dimensions never match. Identical vectors, including duplicate rows, are indexed once and match each
    other. A null id is never `kept` over a non-null one. Other columns are ignored.
    """
    cleaned_df = vectors_df.selectExpr(
        "vec_id", f"IF({IS_VALID_EMBEDDING}, embedding, NULL) AS embedding"
    )
    by_embedding = cleaned_df.filter("embedding IS NOT NULL").groupBy("embedding")
    nodes_df = materialize(
        by_embedding.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        ).withColumn("node", monotonically_increasing_id())
    )
    signatures_df = materialize(
        assign_nearest_pivots(
            nodes_df.drop("first_id"),
            choose_pivots(nodes_df, threshold, index),
            threshold,
            index,
        )
    )
    edges_df = materialize(
        find_verified_edges(signatures_df, threshold, index).union(
            find_core_edges(signatures_df)
        )
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = assign_component_ids(
        nodes_df, edges_df.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    results_df = nodes_df.join(degrees_df, "node", "left").join(
        components_df, "node", "left"
    )
    results_df = results_df.selectExpr(
        "embedding",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, first_id) AS first_id",
    )
    # With both sides read from storage, Spark can split the skewed partition of a heavily duplicated vector.
    labelled_df = cleaned_df.join(
        materialize(results_df.filter("n_links > 0")), "embedding", "left"
    )
    return labelled_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first_id, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def choose_pivots(
    nodes_df: DataFrame, threshold: float, index: PivotIndexConfig
) -> dict[int, np.ndarray]:
    """Sample unit-norm pivots for each embedding dimension, dropping any that are too similar to an earlier one.

    If one near-duplicate cluster had many pivots, noise would determine each member's nearest pivots, and the
    members would share none.
    """
    n_nodes, max_dim = nodes_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    sample_size = min(
        index.pivots_per_root * isqrt(n_nodes), index.max_pivot_values // max_dim
    )
    sample = (
        nodes_df.orderBy(xxhash64("embedding"))
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    max_cosine = cos(min(1.5 * acos(threshold), pi))
    pivots = {}
    for dim, _, matrix in _group_by_dimension(sample["embedding"].combine_chunks()):
        normalized = _l2_normalize(matrix).astype(np.float32)
        is_redundant = [
            np.tril(normalized[rows] @ normalized.T > max_cosine, rows[0] - 1).any(
                axis=1
            )
            for rows in _chunk_indices(len(normalized))
        ]
        pivots[dim] = normalized[~np.concatenate(is_redundant)]
    return pivots


def assign_nearest_pivots(
    nodes_df: DataFrame,
    pivots: dict[int, np.ndarray],
    threshold: float,
    index: PivotIndexConfig,
) -> DataFrame:
    """Add each vector's `nearest` pivot ids in order, and the id of the pivot whose `core` contains it, if any.

    If there are too few pivots, `nearest` is padded with negative ids shared by all vectors. Also adds the quantized
    `code` and its angular error bound, `slack`.
    """
    pivots_bc = nodes_df.sparkSession.sparkContext.broadcast(pivots)
    core_cosine = cos(acos(threshold) / 2) + ROUNDING_MARGIN

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        nearest = np.tile(
            ~np.arange(index.described_by, dtype=np.int32), (batch.num_rows, 1)
        )
        core_ids = np.full(batch.num_rows, NO_CORE, np.int32)
        codes = np.empty(batch.num_rows, object)
        error_bounds = np.empty(batch.num_rows)
        for dim, rows, matrix in _group_by_dimension(batch["embedding"]):
            codes[rows], error_bounds[rows] = vector_codes.encode(matrix)
            for chunk in _chunk_indices(len(rows) if dim in pivots_bc.value else 0):
                pivot_ids = _find_nearest_pivots(
                    matrix[chunk], pivots_bc.value[dim], index.described_by
                )
                cosines = np.einsum(
                    "ij,ij->i",
                    _l2_normalize(matrix[chunk]),
                    _l2_normalize(pivots_bc.value[dim][pivot_ids[:, 0]]),
                )
                nearest[rows[chunk], : pivot_ids.shape[1]] = pivot_ids
                core_ids[rows[chunk]] = np.where(
                    cosines >= core_cosine, pivot_ids[:, 0], NO_CORE
                )
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * index.described_by
        batch = batch.append_column(
            "nearest", pa.ListArray.from_arrays(offsets, nearest.ravel())
        )
        batch = batch.append_column("core", pa.array(core_ids)).append_column(
            "code", pa.array(codes, pa.binary())
        )
        return batch.append_column("slack", pa.array(error_bounds))

    schema = make_schema(
        nodes_df.schema, nearest=ArrayType(INT), core=INT, code=BYTES, slack=DOUBLE
    )
    return nodes_df.mapInArrow(partial(map, assign_batch), schema)


def find_core_edges(signatures_df: DataFrame) -> DataFrame:
    """Return each `node` of a multi-node core, with its weighted degree in that core (`links`) and the core's `root`."""
    members_df = signatures_df.filter(f"core != {NO_CORE}").selectExpr(
        "node", "copies", "size(embedding) AS length", "core"
    )
    cores_df = members_df.groupBy("length", "core").agg(
        F.sum("copies").alias("weight"), F.min("node").alias("root")
    )
    # Safe to broadcast: there is at most one core per pivot.
    connected_df = members_df.join(broadcast(cores_df), ["length", "core"]).filter(
        "weight > copies"
    )
    return connected_df.selectExpr("node", "weight - copies AS links", "root")


def find_verified_edges(
    signatures_df: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return the weighted degree (`links`) and union-find `root` of each matched `node`, per tile.

    To avoid double-counting edges, a pair is compared only in the lowest-numbered inverted list containing both, and
    pairs within a core are skipped. Each tile is prefiltered on quantized codes, then verified on the full vectors of
    the remaining nodes.
    """

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile.sort_by("core"), threshold, index).select(
            [*TILE_KEYS, "part", "node"]
        )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.sort_by("core"), threshold, index)

    postings_df = build_tiled_inverted_lists(signatures_df, index).drop(
        "embedding", "copies"
    )
    posting_schema = make_schema(**dict.fromkeys(TILE_KEYS, INT), part=INT, node=LONG)
    candidates_df = materialize(
        postings_df.groupBy(*TILE_KEYS).applyInArrow(prefilter, posting_schema)
    )
    tiles = candidates_df.join(signatures_df.drop("code", "slack"), "node").groupBy(
        *TILE_KEYS
    )
    return tiles.applyInArrow(verify, "node long, links long, root long")


def build_tiled_inverted_lists(
    signatures_df: DataFrame, index: PivotIndexConfig
) -> DataFrame:
    """Index each vector under its nearest pivots, in one `part` per list, replicated to that part's tiles.

    A long inverted list is hash-partitioned into parts, and each tile (`low`, `high`) pairs two of them. The list's
    largest core gets dedicated parts, which do not need to be compared with each other.
    """
    list_keys = ["length", "pivot"]
    postings_df = signatures_df.selectExpr(
        "*",
        "size(embedding) AS length",
        f"explode(slice(nearest, 1, {index.listed_under})) AS pivot",
    )
    largest_core_expr = (
        f"max(struct(IF(core = {NO_CORE}, 0, count) AS size, core)) AS largest"
    )
    sizes_df = (
        postings_df.groupBy(*list_keys, "core")
        .count()
        .groupBy(list_keys)
        .agg(F.sum("count").alias("size"), expr(largest_core_expr))
    )
    layouts_df = sizes_df.filter(col("size") > index.tile_rows).selectExpr(
        *list_keys,
        f"nullif(largest.core, {NO_CORE}) AS main_core",
        f"int(ceil(largest.size / {index.tile_rows})) AS core_parts",
        f"greatest(int(ceil((size - largest.size) / {index.tile_rows})), 1) AS parts",
    )
    part_expr = "IF(core = main_core, parts + pmod(hash(node), core_parts), pmod(hash(node), parts)) AS part"
    partner_expr = "explode(sequence(0, IF(core = main_core, parts, parts + core_parts) - 1)) AS partner"
    joined_df = postings_df.join(materialize(layouts_df), list_keys, "left").fillna(
        {"parts": 1, "core_parts": 0}
    )
    return joined_df.selectExpr(
        *postings_df.columns, part_expr, partner_expr
    ).selectExpr(
        "* EXCEPT (partner)",
        "least(part, partner) AS low",
        "greatest(part, partner) AS high",
    )


def _prefilter_tile(
    tile: pa.Table, threshold: float, index: PivotIndexConfig
) -> pa.Table:
    approx_vectors = vector_codes.decode(
        tile["code"].to_pylist(), tile["length"][0].as_py()
    )
    error_bounds = tile["slack"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    for a, b, cosines in _iter_candidate_pairs(tile, approx_vectors, index):
        may_match = vector_codes.cosines_to_angles(cosines) - error_bounds[
            a
        ] - error_bounds[b] <= acos(threshold)
        is_candidate[a[may_match]] = is_candidate[b[may_match]] = True
    return tile.filter(is_candidate)


def _verify_tile(tile: pa.Table, threshold: float, index: PivotIndexConfig) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    ((_, _, matrix),) = _group_by_dimension(tile["embedding"].combine_chunks())
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b, cosines in _iter_candidate_pairs(tile, matrix, index):
        a = a[cosines >= threshold]
        b = b[cosines >= threshold]
        np.add.at(degrees, a, copies[b])
        np.add.at(degrees, b, copies[a])
        union_roots(roots, a, b)
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _iter_candidate_pairs(
    tile: pa.Table, matrix: np.ndarray, index: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, in chunks, the row indices of a tile's candidate pairs and their cosine similarities in `matrix`."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    core_ids = tile["core"].to_numpy()
    part_ids = tile["part"].to_numpy()
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    indexed_pivots = nearest[:, : index.listed_under]
    norms = np.linalg.norm(matrix, axis=1)
    left = np.flatnonzero(part_ids == low)
    right = np.flatnonzero(part_ids == high)
    for left_chunk, right_chunk in product(
        _chunk_indices(len(left)), _chunk_indices(len(right))
    ):
        rows = left[left_chunk]
        columns = right[right_chunk]
        is_candidate = (core_ids[rows, None] != core_ids[columns]) | (
            core_ids[columns] == NO_CORE
        )
        if low == high:
            is_candidate &= rows[:, None] < columns
        if not is_candidate.any():
            continue
        is_candidate &= (
            _count_shared_pivots(
                indexed_pivots[rows], indexed_pivots[columns], below=pivot
            )
            == 0
        )
        is_candidate &= (
            _count_shared_pivots(nearest[rows], nearest[columns]) >= index.min_shared
        )
        row_idx, col_idx = np.nonzero(is_candidate)
        a, b = rows[row_idx], columns[col_idx]
        yield a, b, _compute_dot_products(
            matrix[rows], matrix[columns], row_idx, col_idx
        ) / (norms[a] * norms[b])


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = np.inf
) -> np.ndarray:
    """Count the pivot ids less than `below` that each left row shares with each right row, by summing inverted lists."""
    pivots, pivot_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_idx, right_idx = np.split(pivot_idx.reshape(-1, left.shape[1]), [len(left)])
    inverted_lists = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_lists[right_idx, np.arange(len(right))[:, None]] = right < below
    return sum(inverted_lists[column] for column in left_idx.T)


def _compute_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs. For many pairs, a full matrix multiplication is cheaper."""
    if len(left_idx) > len(left) * len(right) // 32:
        return (left @ right.T)[left_idx, right_idx]
    return np.einsum("ij,ij->i", left[left_idx], right[right_idx])


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    distances = matrix.astype(np.float32) @ -pivots.T
    top_k = np.argpartition(distances, min(k, len(pivots)) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_k, np.argsort(np.take_along_axis(distances, top_k, axis=1), axis=1), axis=1
    )


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each dimension with its row indices and matrix. Rows are scaled by a power of two so squares cannot overflow."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .reshape(-1, dim)
            .astype(np.float64)
        )
        yield dim, rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix.astype(np.float64), axis=1, keepdims=True)


def _chunk_indices(n_rows: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + CHUNK_ROWS, n_rows))
        for start in range(0, n_rows, CHUNK_ROWS)
    ]


pickle_module_by_value(__name__)
