from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit
from xxhash import xxh64

from cardwatch.llm import queries
from cardwatch.llm.mixing import MixConfig, assign_blocks_to_shards, permute, plan_mix
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    split_words,
    with_clashing_columns,
)


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: rank % 3 + 1 for rank, name in enumerate(names)}, {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            name: 3 * sizes[name]
            for name, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[name]
        }
        if not capped:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def sample_sort_key(doc_id: int) -> int:
    hashed = xxh64(
        doc_id.to_bytes(8, "little", signed=True),
        seed=xxh64(bytes(4), seed=42).intdigest(),
    )
    return int.from_bytes(hashed.digest(), signed=True)


def reference_sample_counts(docs: list[tuple]) -> Counter:
    """Count samples per document, taking the whole-document prefix (up to three epochs) closest to each source's target."""
    sizes = {doc[0]: len(split_words(doc[1])) for doc in docs}
    ids_by_source = defaultdict(list)
    sample_counts = Counter()
    for doc_id, _, source in sorted(docs, key=lambda doc: sample_sort_key(doc[0])):
        ids_by_source[source].append(doc_id)
    targets = reference_targets(
        {
            source: sum(map(sizes.get, doc_ids))
            for source, doc_ids in ids_by_source.items()
        }
    )
    for source, doc_ids in ids_by_source.items():
        candidates = [doc_id for doc_id in doc_ids if sizes[doc_id]] * 3
        prefix_sums = list(accumulate(map(sizes.get, candidates), initial=0))
        sample_counts.update(
            candidates[
                : min(
                    reversed(range(len(prefix_sums))),
                    key=lambda n: abs(prefix_sums[n] - targets[source]),
                )
            ]
        )
    return sample_counts


def assert_on_target(docs: list[tuple], actual: dict) -> None:
    sizes = Counter()
    sample_counts = reference_sample_counts(docs)
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    for doc_id, text, source in docs:
        row = actual[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and row.taken == sample_counts[doc_id] * row.size
        )
        epochs = targets[source] // max(sizes[source], 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_each_value_exactly_once(size):
    values = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(values, sizes, np.full(size, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(values)
    assert size < 16 or list(first) != list(second)


def test_sharding_assigns_each_block_once_and_approximates_random_shuffle(spark):
    quotas = {1: 6000, 2: 2999, 3: 1000, 4: 1}
    quotas_df = make_df(spark, "source_no int, quota long", quotas.items())
    assignments = assign_blocks_to_shards(
        quotas_df, blocks_per_shard=16, seed=5
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, n) for source, quota in quotas.items() for n in range(quota)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(625), 16)
    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_no == 1]
    )
    assert first_source_counts.var() == pytest.approx(16 * 0.6 * 0.4, rel=0.2)


def test_excess_of_capped_sources_is_redistributed_and_output_matches_plan(spark):
    counts = {"a": 200, "B": 3, "c": 25, "é": 40, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "  " + generate_text(n, 10 + n % 30), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "a"),
        (1001, " ", "blank"),
        (1002, generate_text(0, 5000), "a"),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, *rows[:5], (None, "no id", "a")])
    )
    config = MixConfig(
        queries.default_mix_config().weight, block_words=50, blocks_per_shard=8
    )
    mix = plan_mix(docs, config)
    actual = collect_by_id(mix.taken())
    assert len(actual) == len(rows)
    assert_on_target(rows, actual)

    mixed_df = mix.apply(docs)
    texts = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    assert mixed_df.columns == docs.columns
    for row in mixed_df.collect():
        assert texts[row.doc_id] == row.text
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter({doc_id: row.taken for doc_id, row in actual.items()})

    samples = sorted(mix.draws.collect())
    positions = defaultdict(list)
    assert Counter(sample.doc_id for sample in samples) == reference_sample_counts(rows)
    for sample in samples:
        positions[sample.shard].append(sample.position)
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert sorted(plan_mix(docs.repartition(7), config).draws.collect()) == samples


def test_skips_zero_or_null_weight_sources_and_caps_at_max_epochs(spark):
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")]
    )
    config = MixConfig(
        expr("CASE source WHEN 'x' THEN 1 WHEN 'y' THEN 0 END"),
        share=10,
        max_epochs=2.5,
    )
    assert {
        row.doc_id: row.taken for row in plan_mix(docs, config).taken().collect()
    } == {1: 6, 2: 0, 3: 0}


@pytest.mark.parametrize(("share", "drawn"), [(0.6, 2), (0.65, 3)])
def test_last_document_is_never_truncated(spark, share, drawn):
    texts = [generate_text(seed, 10) for seed in range(4)]
    docs = documents(spark, texts)
    mixed_rows = plan_mix(docs, MixConfig(lit(1), share=share)).apply(docs).collect()
    assert len(mixed_rows) == drawn and all(
        row.text == texts[row.doc_id] for row in mixed_rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = plan_mix(docs, queries.default_mix_config())
    assert [row.taken for row in mix.taken().collect()] == [0] * len(texts)
    assert mix.apply(docs).collect() == []


def test_sample_data_matches_reference(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_on_target(docs, collect_by_id(queries.mixed_words(spark, sample_dir)))
