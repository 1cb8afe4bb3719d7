"""Hot key detection and salted joins for skewed data.

Hot keys are estimated from a sample. The estimate only affects partitioning: every operator returns the same rows
regardless of which keys are classified as hot.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cardwatch.operators.grouping import aggregate_by
from cardwatch.session import get_parallelism

SAMPLE_FRACTION_SETTING = "spark.cardwatch.skew.sampleFraction"
MIN_ROWS_SETTING = "spark.cardwatch.skew.minRows"
DEFAULT_SAMPLE_FRACTION = 0.002
DEFAULT_MIN_ROWS = 20_000

# A key is hot once it reaches half the average row count per task, assuming at least this many tasks.
MIN_TASKS = 5_000
# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts for each hot key, indexed by key hash, and for the whole table."""

    rows: Mapping[int, float] = field(default_factory=dict)
    total_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.rows)

    @property
    def most_rows(self) -> float:
        return max(self.rows.values(), default=0)

    def include(self, key: str) -> str:
        """Build a SQL predicate that checks whether a key is hot. A null key can also be hot."""
        return _hash_in(key, self.rows) if self else "false"

    def shard_count(self, key: str, tasks: int) -> str:
        """Build SQL for a key's shard count: scaled to its share of the rows if it is hot, otherwise one."""
        return self.shards_of_size(key, self.total_rows / (tasks * SHARDS_PER_TASK))

    def shards_of_size(self, key: str, rows_per_shard: float) -> str:
        """Build SQL for the shard count that limits a hot key's shards to about `rows_per_shard`. Other keys get one.

        Counts are powers of two, so each row needs only a few hash set lookups regardless of the number of hot keys.
        """
        hashes_by_count = defaultdict(list)
        for key_hash, row_count in self.rows.items():
            hashes_by_count[
                2 ** math.ceil(math.log2(row_count / rows_per_shard))
            ].append(key_hash)
        cases = [
            f"WHEN {_hash_in(key, hashes)} THEN {count}"
            for count, hashes in hashes_by_count.items()
            if count > 1
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"


def _hash_in(key: str, hashes: Iterable[int]) -> str:
    return f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def find_hot_keys(df: DataFrame, *keys: str) -> list[HotKeys]:
    """Profile skew for several keys in one job. Each key is one or more comma-separated SQL expressions."""
    conf = df.sparkSession.conf
    fraction = float(conf.get(SAMPLE_FRACTION_SETTING, str(DEFAULT_SAMPLE_FRACTION)))
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))

    # Append a constant key to estimate the total row count.
    hashes = ", ".join(f"xxhash64({key})" for key in (*keys, "0"))
    sampled_df = df.sample(fraction=fraction, seed=0).selectExpr(
        f"posexplode(array({hashes})) AS (key_no, key_hash)"
    )
    counts_df = aggregate_by(
        sampled_df, ["key_no", "key_hash"], f"count(*) / {fraction}D AS rows"
    ).filter(f"rows >= {min_rows}")
    max_hot_keys = 2 * max(MIN_TASKS, get_parallelism(df.sparkSession))
    top_counts = counts_df.orderBy(desc("rows")).take(len(keys) * max_hot_keys + 1)

    total_rows = top_counts[0].rows if top_counts else 0
    hot_counts = [row for row in top_counts if row.rows * max_hot_keys >= total_rows]
    return [
        HotKeys(
            {row.key_hash: row.rows for row in hot_counts if row.key_no == key_index},
            total_rows,
        )
        for key_index in range(len(keys))
    ]


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    *,
    spread_by: str,
    condition: str = "true",
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension on the shared column `key` and an additional `condition`, salting hot keys.

    Fact rows with a hot key are sharded by a hash of `spread_by` and their partition ID, which spreads even exact
    duplicates. That key's dimension rows are replicated to every shard. Spark's own size check decides whether to
    broadcast the dimension.
    `how` may be any join type that does not keep unmatched dimension rows.
    """
    dimension_df = dimension_df.withColumnRenamed(key, "_lookup_key")
    join_condition = f"{key} = _lookup_key AND ({condition})"
    if hot_keys:
        tasks = get_parallelism(fact_df.sparkSession)
        dimension_salts = (
            f"explode(sequence(0L, {hot_keys.shard_count('_lookup_key', tasks)} - 1))"
        )
        dimension_df = dimension_df.selectExpr(
            "*", f"{dimension_salts} AS _lookup_shard"
        )
        fact_salt = f"pmod(xxhash64({spread_by}, spark_partition_id()), {hot_keys.shard_count(key, tasks)})"
        fact_df = fact_df.selectExpr("*", f"{fact_salt} AS _fact_shard")
        join_condition += " AND _fact_shard = _lookup_shard"
    return fact_df.join(dimension_df, expr(join_condition), how).drop(
        "_lookup_key", "_lookup_shard", "_fact_shard"
    )
