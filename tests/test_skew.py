"""Test hot key detection and the distribution of skewed rows across tasks."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from cardwatch.operators.ranking import with_global_rank
from cardwatch.operators.skew import HotKeys, find_hot_keys, salted_join
from cardwatch.operators.timelines import with_next_match
from cardwatch.plans.activity.cards import with_velocity
from cardwatch.plans.casework.investigation import find_surrounding_transactions
from cardwatch.plans.fraud.rules import AMOUNT_PROBING
from cardwatch.plans.fraud.scoring import compute_sequence_features
from cardwatch.plans.transactions import SkewProfile
from tests.support.frames import to_multiset, settings, to_tuples

ROWS = 150_000
parametrize_skew_patterns = pytest.mark.parametrize(
    "pooled_row", ["id", "id / 1000", "0"], ids=["hot card", "burst", "copies"]
)


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf):
        yield


def transactions(spark, hot_row_expr: str = "id") -> DataFrame:
    """Generate transactions with a third on one hot card, whose values derive from the SQL expression `hot_row_expr`."""
    return (
        spark.range(ROWS, numPartitions=8)
        .selectExpr("id % 3 = 0 AS pooled", f"IF(id % 3 = 0, {hot_row_expr}, id) AS n")
        .selectExpr(
            "string(n) AS transaction_id",
            "TIMESTAMP_NTZ '2021-03-01 00:00:00' + n * INTERVAL '0.5' SECOND AS transaction_date",
            "CAST(n % 97 AS DECIMAL(18, 2)) AS amount",
            "IF(pooled, 'pooled', string(n % 5000)) AS card_num",
            "'PAYMENT' AS oper_type",
            "'SUCCESS' AS oper_result",
            "string(n % 700) AS terminal",
            "DATE '2021-03-01' AS file_date",
        )
    )


def largest_task_share(df: DataFrame, metric_col: str) -> float:
    task_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max(metric_col))
        .collect()
    )
    return max(task.rows for task in task_stats) / ROWS


def test_skew_profile_detects_only_hot_card(spark):
    skew_profile = SkewProfile.of(transactions(spark))
    assert list(skew_profile.cards.rows.values()) == [pytest.approx(ROWS / 3, rel=0.3)]
    hot_df = transactions(spark).filter(skew_profile.cards.include("card_num"))
    assert to_tuples(hot_df.select("card_num").distinct()) == [("pooled",)]
    assert not skew_profile.terminals and not skew_profile.timeline().slicing.bursty


@parametrize_skew_patterns
def test_sequence_features_avoid_partition_skew(spark, pooled_row):
    df = transactions(spark, pooled_row)
    unsliced_df, sliced_df = (
        compute_sequence_features(df, skew_profile.timeline(), AMOUNT_PROBING)
        for skew_profile in (SkewProfile(), SkewProfile.of(df))
    )
    assert largest_task_share(unsliced_df, "first_dt") > 1 / 3
    assert largest_task_share(sliced_df, "first_dt") < 1 / 6


@parametrize_skew_patterns
def test_next_match_avoids_partition_skew(spark, pooled_row):
    df = transactions(spark, pooled_row)
    matched_df = with_next_match(
        df, SkewProfile.of(df).timeline(), "amount > 90", [], "next"
    )
    assert largest_task_share(matched_df, "next") < 1 / 6


@parametrize_skew_patterns
def test_velocity_avoids_partition_skew(spark, pooled_row):
    df = transactions(spark, pooled_row)
    assert largest_task_share(with_velocity(df, SkewProfile.of(df)), "count_1h") < 1 / 6


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_hot_keys, how):
    fact_df = spark.range(600).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN 1000 ELSE id END AS key",
    )
    dimension_df = spark.range(80).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS version"
    )
    [hot_keys] = find_hot_keys(fact_df, "key")
    assert len(hot_keys.rows) == 3
    salted_df, unsalted_df = (
        salted_join(
            fact_df,
            dimension_df,
            "key",
            keys,
            spread_by="id",
            condition="(id + version) % 3 > 0",
            how=how,
        )
        for keys in (hot_keys, HotKeys())
    )
    assert to_multiset(salted_df) == to_multiset(unsalted_df)


def test_card_join_avoids_partition_skew(spark):
    df = transactions(spark)
    card_counts_df = df.groupBy("card_num").agg(count("*").alias("uses"))
    assert (
        largest_task_share(SkewProfile.of(df).join_by_card(df, card_counts_df), "uses")
        < 1 / 6
    )


def test_thousands_of_hot_keys_require_few_set_lookups(spark):
    fact_df = spark.range(20_000).selectExpr("id", "id % 6000 AS key")
    hashes = to_tuples(spark.range(5000).selectExpr("xxhash64(id)"))
    hot_keys = HotKeys(
        {key_hash: 10 + n / 10 for n, (key_hash,) in enumerate(hashes)},
        total_rows=20_000,
    )
    assert hot_keys.shard_count("key", tasks=16).count("WHEN") == 3
    dimension_df = spark.range(5500).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(fact_df, dimension_df, "key", hot_keys, spread_by="id")
    assert to_multiset(joined_df) == to_multiset(
        (n, n % 6000, -(n % 6000) if n % 6000 < 5500 else None) for n in range(20_000)
    )


def test_evidence_for_hot_card_with_many_alerts_avoids_partition_skew(spark):
    df = transactions(spark, "id / 1000")
    hits_df = df.filter("card_num = 'pooled' AND double(transaction_id) < 0.09")
    evidence_df = find_surrounding_transactions(
        hits_df, df, SkewProfile.of_cards(df), timedelta(minutes=30)
    )
    assert evidence_df.count() == 30 * ROWS / 3
    assert largest_task_share(evidence_df, "event_dt") < 10 / 6


def test_global_rank_accumulates_across_partitions(spark):
    ranked_df = with_global_rank(
        spark.range(1000), [desc("id")], "place", weight="id % 3"
    )
    assert to_multiset(ranked_df) == to_multiset(
        (n, 1 + sum(higher_id % 3 for higher_id in range(n + 1, 1000)))
        for n in range(1000)
    )
