"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (LSH).

For any set of at most `radius` differing bits, a covering family of bit masks (Pagh, "Locality-sensitive Hashing
without False Negatives", 2016) contains a mask that excludes them all. Two fingerprints within that Hamming distance
therefore always share a bucket.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from cardwatch.llm.columns import (
    deduplicate_by_doc_id,
    let,
    lower_ascii,
    null_to_empty,
    pack_other_columns,
    unpack_other_columns,
    split_words,
)
from cardwatch.llm.components import union_roots, assign_component_ids
from cardwatch.operators.grouping import union_all
from cardwatch.session import pickle_module_by_value
from cardwatch.storage.scratch import materialize, materialize_and_count

FINGERPRINT_BITS = 64
MAX_BUCKET_ROWS = 256


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a signed 64-bit SimHash `fingerprint` per `doc_id`: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle; null or blank text has fingerprint 0.
    Rows with the same id, including null, are aggregated as one document. Other columns are ignored.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return when(size(words) > 0, hashes)

    hashes = let(split_words(lower_ascii(null_to_empty("text"))), hash_shingles)
    # Each sum packs two bit counters into its low and high 32 bits. The sums are computed map-side, before the shuffle.
    bit_counts = [
        expr(f"sum(shiftrightunsigned(hash, {bit}) & {1 << 32 | 1}L) AS votes_{bit}")
        for bit in range(32)
    ]
    bit_exprs = [
        f"IF(2 * (shiftrightunsigned(votes_{bit}, {offset}) & {2**32 - 1}L) > shingles, shiftleft(1L, {offset + bit}), 0)"
        for offset in (0, 32)
        for bit in range(32)
    ]
    shingles = docs.select("doc_id", explode_outer(hashes).alias("hash"))
    counts = shingles.groupBy("doc_id").agg(
        count("hash").alias("shingles"), *bit_counts
    )
    return counts.selectExpr("doc_id", f"{' | '.join(bit_exprs)} AS fingerprint")


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return 2^(radius + 1) - 1 signed masks containing `fixed_mask`. For any `radius` other bits, one excludes them.

    Each free bit has a label in GF(2)^(radius + 1), and mask v includes the bits whose label is not orthogonal to v. No
    `radius` labels span that space, so some v is orthogonal to them all. Unit vectors are assigned first, so every mask
    gains at least one bit as long as more than `radius` bits are free.
    """
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    labeled_bits = list(
        zip(
            (bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1),
            cycle(labels),
        )
    )
    masks = (
        fixed_mask
        | sum(1 << bit for bit, label in labeled_bits if (label & v).bit_count() % 2)
        for v in labels
    )
    return [
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    ]


def find_spanning_edges(
    nodes: DataFrame, radius: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of distinct `node` fingerprints within `radius` bits.

    Buckets larger than `max_bucket_rows` are split rather than truncated. Their members agree on the masked bits, so a
    new covering family is applied to the remaining bits until every bucket fits. This takes only a few iterations,
    because each one fixes half of the remaining bits.
    """
    max_bucket_rows = max(max_bucket_rows, 2**radius)
    pending = nodes.selectExpr("0L AS mask", "node")
    pending_masks = [0]
    buckets = []
    while True:
        entries = pending.select(
            explode(_build_refinement_map(pending_masks, radius)[col("mask")]).alias(
                "mask"
            ),
            "node",
        )
        entries = entries.selectExpr("mask", "node & mask AS bucket", "node")
        sizes = (
            entries.groupBy("mask", "bucket")
            .agg(count_distinct("node").alias("size"))
            .filter("size > 1")
        )
        is_oversized = f"size > {max_bucket_rows}"
        sizes, num_oversized = materialize_and_count(sizes, is_oversized)
        entries_with_size = entries.join(sizes, ["mask", "bucket"])
        buckets.append(entries_with_size.filter(f"NOT {is_oversized}"))
        if not num_oversized:
            break
        pending = (
            entries_with_size.filter(is_oversized).select("mask", "node").distinct()
        )
        pending_masks = [
            mask
            for (mask,) in sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_edges_in_buckets(batch["members"], radius) for batch in batches)

    members = (
        union_all(buckets)
        .groupBy("mask", "bucket")
        .agg(collect_set("node").alias("members"))
    )
    return members.select("members").mapInArrow(find_edges, "a long, b long")


def _build_refinement_map(masks: list[int], radius: int) -> Column:
    map_entries = (
        f"{mask}L, array({', '.join(f'{refined_mask}L' for refined_mask in build_covering_masks(radius, mask))})"
        for mask in masks
    )
    return expr(f"map({', '.join(map_entries)})")


def _find_edges_in_buckets(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return each bucket's spanning edges, comparing members `offset` positions apart, vectorized across buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(members))
    active = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < bucket_end[active]]
        matches = active[
            np.bitwise_count(
                (members[active] ^ members[active + offset]).view(np.uint64)
            )
            <= radius
        ]
        union_roots(roots, matches, matches + offset)
    is_non_root = members[roots] != members
    return pa.record_batch(
        [members[is_non_root], members[roots[is_non_root]]], ["a", "b"]
    )


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return the output of `compute_fingerprints` with `component_id`, the minimum `doc_id` in the connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. Identical fingerprints are searched only
    once, so a large group of duplicates costs no more than a single document.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    # Materialize both join sides so Spark can split partitions skewed by heavily duplicated fingerprints.
    groups = materialize(
        _group_fingerprints(fingerprints, radius, max_bucket_rows).drop("first_id")
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the minimum `doc_id` in each `find_near_duplicate_texts` group, with all its columns.

    Rows with the same id are deduplicated by keeping the minimum text. The document with a null id is always kept.
    """
    groups = _group_fingerprints(
        compute_fingerprints(docs, shingle_words), radius, MAX_BUCKET_ROWS
    )
    canonical_ids = groups.filter("first_id = component_id").selectExpr(
        "first_id AS doc_id", "true AS is_first"
    )
    rows = deduplicate_by_doc_id(
        docs.select("doc_id", "text", pack_other_columns(docs)), "text"
    ).join(canonical_ids, "doc_id", "left")
    return rows.filter("is_first OR doc_id IS NULL").select(
        unpack_other_columns(docs.columns)
    )


def _group_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `doc_id` as `first_id`, and its `component_id`."""
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components = assign_component_ids(
        nodes, find_spanning_edges(nodes, radius, max_bucket_rows)
    )
    return nodes.join(components, "node", "left").selectExpr(
        "node AS fingerprint",
        "first_id",
        "coalesce(component_id, first_id) AS component_id",
    )


pickle_module_by_value(__name__)
