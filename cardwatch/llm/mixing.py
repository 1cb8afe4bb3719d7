"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are randomly ordered and split into blocks of equal word count. The source's target determines
its exact block quota. A binary tree distributes these quotas across the output shards: each node splits its quotas
between its children with one multivariate hypergeometric draw, which is equivalent to globally shuffling the blocks.
Shards then take disjoint ranges of each source's permuted blocks and shuffle their documents locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    regexp_count,
    row_number,
    xxhash64,
)

from cardwatch.llm.columns import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    null_to_empty,
    pack_other_columns,
    unpack_other_columns,
)
from cardwatch.llm.workers import arrow_type, to_batches
from cardwatch.operators.ranking import with_global_rank
from cardwatch.session import pickle_module_by_value, get_parallelism
from cardwatch.storage.scratch import materialize

NODE_SCHEMA = "low long, high long, sources array<int>, quotas array<long>, firsts array<long>, counts array<long>"
LEVELS_PER_STAGE = 8
# NumPy's hypergeometric sampler requires a population under one billion, so larger mixes use larger blocks.
MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weight` is evaluated on one row per source, with the columns `source` and `source_size`. The target mix size is
    `share` times the total word count, and each source is capped at `max_epochs` epochs.
    """

    weight: Column
    share: float = 1.0
    max_epochs: float = 3
    block_words: int = 8192
    blocks_per_shard: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `sizes` has one row per `doc_id` with its `size`, `source_size` and `target`. `draws` has one row each time a
    document is sampled: `doc_id`, `size`, `epoch`, `shard` and `position` within the shard. Documents are never split.
    A document that crosses its source's target is included unless omitting it gets closer to the target or including it
    would exceed the source's epoch cap.
    """

    sizes: DataFrame
    draws: DataFrame

    def taken(self) -> DataFrame:
        """Return `sizes` with a `taken` column: the number of words sampled from each document, including repeats."""
        totals = self.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        return self.sizes.join(totals, "doc_id", "left").fillna({"taken": 0})

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row of `docs` per draw, partitioned by shard and sorted by position within each shard."""
        unique_docs = deduplicate_by_doc_id(
            docs.select("doc_id", "text", pack_other_columns(docs)),
            xxhash64("others.source", "text"),
        )
        sampled_docs = unique_docs.join(self.draws, "doc_id").repartition("shard")
        return sampled_docs.sortWithinPartitions("shard", "position").select(
            unpack_other_columns(docs.columns)
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of `docs` by `source` in one pass over the text. The plan is deterministic regardless of partitioning.

    A null `source` is treated as its own source. Null or blank texts have size 0 and are never sampled, nor are sources
    with a null or non-positive weight. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped.
    Other columns are ignored.
    """
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    doc_stats = docs.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        xxhash64("source", "text").alias("digest"),
    )
    sizes = materialize(
        deduplicate_by_doc_id(doc_stats.filter("doc_id IS NOT NULL"), "digest").drop(
            "digest"
        )
    )
    targets = materialize(
        compute_source_targets(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
        )
    )
    block_words = max(
        config.block_words,
        ceil((targets.agg(F.sum("goal")).first()[0] or 0) / MAX_BLOCKS),
    )
    docs_with_targets = sizes.join(
        targets.withColumnRenamed("source", "name"), expr("source <=> name")
    )

    sort_keys = [col("source_no"), xxhash64(lit(config.seed), "doc_id"), col("doc_id")]
    eligible_docs = docs_with_targets.filter("size > 0 AND goal > 0").drop(
        "source", "name"
    )
    docs_with_offsets = with_global_rank(
        eligible_docs, sort_keys, "position", weight="size"
    ).withColumn("offset", expr("position - 1 - words_before"))
    samples = docs_with_offsets.filter("offset < goal").selectExpr(
        "*", "explode(sequence(0L, (goal - offset - 1) DIV source_size)) AS epoch"
    )
    blocks_per_epoch = f"((source_size + {block_words - 1}) DIV {block_words})"
    start_expr = "(epoch * source_size + offset)"
    samples = samples.filter(
        f"{start_expr} + size / 2 <= target AND {start_expr} + size <= cap"
    ).selectExpr(
        "doc_id",
        "size",
        "epoch",
        "source_no",
        f"epoch * {blocks_per_epoch} + offset DIV {block_words} AS block",
    )
    quotas = targets.filter("goal > 0").selectExpr(
        "source_no",
        f"(goal DIV source_size) * {blocks_per_epoch} + (goal % source_size + {block_words - 1}) DIV {block_words} AS quota",
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    draws = samples.join(
        assign_blocks_to_shards(quotas, config.blocks_per_shard, config.seed),
        ["source_no", "block"],
    )
    return MixPlan(
        docs_with_targets.select("doc_id", "size", "source_size", "target"),
        draws.select(
            "doc_id",
            "size",
            "epoch",
            "shard",
            (row_number().over(shard_window) - 1).alias("position"),
        ),
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Number the sources and compute each one's `cap`, `target`, integer `goal` and cumulative offset `words_before`.

    Uses water-filling: each target is proportional to its source's weight, up to its cap. With sources ordered by
    cap-to-weight ratio, the fill level is the maximum obtained by capping a prefix of them and distributing the
    remaining word budget among the rest.
    """
    ratio_asc = "ORDER BY try_divide(cap, weight) NULLS LAST, source_no"
    ratio_desc = "ORDER BY try_divide(cap, weight) DESC NULLS FIRST, source_no DESC"
    weighted_sources = sources.withColumn(
        "weight", greatest(config.weight.cast("double"), lit(0.0))
    ).selectExpr(
        "*",
        "row_number() OVER (ORDER BY source NULLS LAST) AS source_no",
        "sum(source_size) OVER (ORDER BY source NULLS LAST) - source_size AS words_before",
        f"{config.max_epochs}D * source_size AS cap",
        f"{config.share}D * sum(source_size) OVER () AS total",
    )
    levels = weighted_sources.selectExpr(
        "*",
        f"try_divide(total - (sum(cap) OVER ({ratio_asc}) - cap), sum(weight) OVER ({ratio_desc})) AS level",
    )
    targets = levels.selectExpr(
        "*", "least(cap, weight * coalesce(max(level) OVER (), 0)) AS target"
    )
    goal_expr = "least(bigint(round(target)), floor(cap)) AS goal"
    return targets.selectExpr(
        "source", "source_no", "source_size", "words_before", "cap", "target", goal_expr
    )


def assign_blocks_to_shards(
    quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each `block` in `range(quota)` per `source_no`. Shard sizes differ by at most one block.

    Each tree node covers the shards in [`low`, `high`) and stores a range of draw indices for each source present in
    it. Nodes are repartitioned across the cluster every few levels. Each node's draw is seeded independently.
    """
    num_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(1, ceil(num_blocks / blocks_per_shard))
    node_type = arrow_type(NODE_SCHEMA)

    def split_node(node: tuple, levels: int) -> Iterator[tuple]:
        low, high, sources, totals, starts, counts = node
        if not levels or high - low == 1:
            yield node
            return
        middle = (low + high) // 2
        left_capacity = (
            num_blocks * middle // num_shards - num_blocks * low // num_shards
        )
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, left_capacity
        )
        for span, start, count in (
            ((low, middle), starts, left),
            ((middle, high), starts + left, counts - left),
        ):
            yield from split_node(
                (
                    *span,
                    *(values[count > 0] for values in (sources, totals, start, count)),
                ),
                levels - 1,
            )

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for low, high, *array_fields in zip(*batch.columns):
                node = (
                    low.as_py(),
                    high.as_py(),
                    *(field.values.to_numpy() for field in array_fields),
                )
                yield from split_node(node, LEVELS_PER_STAGE)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, _, sources, totals, starts, counts in expand_nodes(batches):
            draw_indices = np.arange(counts.sum()) + np.repeat(
                starts - (np.cumsum(counts) - counts), counts
            )
            sources = np.repeat(sources, counts)
            totals = np.repeat(totals, counts)
            block_ids = permute(
                draw_indices,
                totals,
                sources.astype(np.uint64) + np.uint64(seed << 32 & 2**64 - 1),
            )
            yield pa.record_batch(
                [sources, block_ids, np.full(len(draw_indices), shard)],
                ["source_no", "block", "shard"],
            )

    nodes = quotas.selectExpr(
        "array_sort(collect_list(struct(source_no, quota))) AS owed"
    ).selectExpr(
        "0L",
        f"{num_shards}L",
        "owed.source_no",
        "owed.quota",
        "array_repeat(0L, size(owed))",
        "owed.quota AS counts",
    )
    for depth in range(
        LEVELS_PER_STAGE, (num_shards - 1).bit_length(), LEVELS_PER_STAGE
    ):
        nodes = nodes.mapInArrow(
            lambda batches: to_batches(expand_nodes(batches), node_type, batch_rows=1),
            NODE_SCHEMA,
        )
        nodes = nodes.repartition(
            min(2**depth, get_parallelism(quotas.sparkSession)), "low"
        )
    return nodes.mapInArrow(assign_blocks, "source_no int, block long, shard long")


def permute(values: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through a keyed pseudo-random permutation of `range(size)` without materializing the permutation.

    Uses a Feistel network over the next even power of two, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    low_mask = (1 << half_bits) - 1
    result = values.astype(np.uint64)
    pending = np.ones(len(values), bool)
    while pending.any():
        left = result >> half_bits
        right = result & low_mask
        for round_index in range(4):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(keys * 4 + round_index) ^ right) & low_mask
            )
        result = np.where(pending, left << half_bits | right, result)
        pending = result >= sizes
    return result.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


pickle_module_by_value(__name__)
