from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardwatch.llm import queries
from cardwatch.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_texts,
    find_spanning_edges,
)
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    label_connected_components,
    generate_text,
)


def slow_fingerprint(text: str | None) -> int:
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(fingerprints: dict, radius: int = 2) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    )
    return label_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_bits in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        for flipped_bits in combinations(
            [bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )


@pytest.mark.parametrize("bucket_rows", [4, 10_000])
def test_skewed_buckets_preserve_connected_components(spark, bucket_rows):
    rng = Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum({1 << rng.choice(range(0, 64, 3)) for _ in range(rng.randint(1, 6))})
        for _ in range(700)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges = find_spanning_edges(
        make_df(spark, "node long", zip(fingerprints)), 2, bucket_rows
    ).collect()
    expected = brute_force_clusters(
        {fingerprint: fingerprint for fingerprint in fingerprints}
    )
    assert 3 < len(set(expected.values())) < len(fingerprints) / 2
    assert label_connected_components(fingerprints, edges) == expected


def test_edge_case_texts_match_reference(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  WORDS",
        long_text,
        long_text.upper() + " and more",
        "a b c " * 50,
    ]
    actual = collect_by_id(
        find_near_duplicate_texts(corpus.with_clashing_columns(documents(spark, texts)))
    )
    fingerprints = dict(enumerate(map(slow_fingerprint, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == brute_force_clusters(fingerprints)
    assert actual[texts.index(long_text) + 1].component_id == texts.index(long_text)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (5, text_a, "x"),
        (3, text_a, None),
        (3, text_a, None),
        (4, text_b, "y"),
        (None, text_b, "y"),
        (8, None, "z"),
        (9, "", "z"),
    ]
    docs_df = corpus.with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:3] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        rows[4],
        rows[1],
        rows[3],
        rows[5],
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_data_matches_reference(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: slow_fingerprint(doc.text) for doc in docs}
    clusters = brute_force_clusters(fingerprints)
    expected = {
        (doc_id, f"{fingerprint:016x}", clusters[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    }
    assert (
        set(map(tuple, queries.simhash_duplicates(spark, sample_dir).collect()))
        == expected
    )
