"""Tests for the physical plans of critical queries, with auto-broadcast disabled to mimic cluster-scale inputs."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cardwatch.functions.clock import OPEN_END_TIMESTAMP
from cardwatch.operators.history import find_rejected_snapshot_rows
from cardwatch.plans.casework.queries import alert_restatement
from cardwatch.plans.fraud import queries, staged
from cardwatch.plans.fraud.holders import join_masters
from cardwatch.plans.fraud.scoring import build_fraud_report, with_blacklist_periods
from cardwatch.plans.history import facts
from cardwatch.plans.history.dimensions import BLACKLIST
from cardwatch.plans.models.classifier import build_transaction_features
from cardwatch.plans.transactions import (
    get_current_rows,
    get_delivered_and_current_rows,
    get_fraud_labels,
)
from cardwatch.schemas import STAGED_TRANSACTION, create_small_df
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs
from cardwatch.storage.files import CODEC_SETTING
from cardwatch.storage.scratch import materialize
from cardwatch.streaming.activity import TerminalDeclines
from cardwatch.streaming.landing import replay
from tests.support.frames import at, to_multiset, settings, make_transaction

# Lower the AQE thresholds so a few thousand rows count as skew. A join is split only if that adds no extra shuffle.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield explain


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_expired_passport_rule_prunes_scan_to_three_columns(spark, messy_dir, plan_of):
    [scan] = find_table_scans(
        "card_transactions", plan_of(queries.fraud_expired_passport(spark, messy_dir))
    )
    assert scan.endswith(
        "ReadSchema: struct<transaction_date:timestamp_ntz,card_num:string,file_date:date>"
    )
    assert "IsNotNull(card_num)" in scan


def test_fraud_report_uses_two_scans_and_no_python_udf_or_forced_broadcast(
    spark, messy_dir, many_hot_keys, plan_of
):
    plan = plan_of(
        build_fraud_report(*staged.build_report_inputs(Inputs(spark, messy_dir)))
    )
    assert len(find_table_scans("card_transactions", plan)) == 2
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


def test_history_uses_two_shuffles_regardless_of_length(spark, messy_dir, plan_of):
    assert (
        plan_of(staged.terminals_history(Inputs(spark, messy_dir))).count("Exchange")
        == 2
    )


def test_read_versions_is_lazy_and_prunes_backfilled_partitions(
    spark, warehouse, messy_dir, plan_of
):
    feed = Feed.of(Inputs(spark, messy_dir).transactions())
    facts.append_versions(warehouse, feed)
    spark.sparkContext.setJobGroup("reading versions", "")
    try:
        plan = plan_of(facts.read_versions(warehouse, since=feed.dates[-1]))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("reading versions")
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)
    assert re.search(
        rf"PartitionFilters: \[[^]]*file_date#\d+ = {feed.dates[-1]}", plan
    )


@pytest.mark.parametrize(
    "file_rows, one_file_a_date", [(facts.FILE_ROWS, True), (10, False)]
)
def test_files_per_date_depend_on_row_count_not_task_count(
    spark, warehouse, messy_dir, many_hot_keys, monkeypatch, file_rows, one_file_a_date
):
    monkeypatch.setattr(facts, "FILE_ROWS", file_rows)
    feed = Feed.of(Inputs(spark, messy_dir).transactions())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        facts.append_versions(warehouse, feed)
    stored_df = warehouse.read(facts.VERSIONS)
    assert (len(stored_df.inputFiles()) == len(feed.dates)) == one_file_a_date
    assert (
        stored_df.distinct().count()
        == feed.rows.filter("transaction_date IS NOT NULL").count()
    )


def test_card_holders_joins_cards_to_accounts_once(spark, messy_dir, plan_of):
    plan = plan_of(queries.card_holders(spark, messy_dir))
    assert sum("card_num" in scan for scan in find_table_scans("cards", plan)) == 1
    assert "Outer" not in plan


def test_aqe_splits_skewed_join_on_hot_passport(spark, messy_dir, plan_of):
    inputs = Inputs(spark, messy_dir)
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "string(id) AS card_num", "'chain0' AS passport_num"
    )
    holders_df = (
        join_masters(inputs.masters()).select(*skewed_df.columns).union(skewed_df)
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = with_blacklist_periods(holders_df, staged.blacklist_history(inputs))
        joined_df.toArrow()
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[passport_num", plan_of(joined_df)
        )


def test_aqe_splits_skewed_join_on_hot_account(spark, messy_dir, plan_of):
    masters = Inputs(spark, messy_dir).masters()
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "'same' AS account", "string(id) AS client"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = join_masters(
            masters._replace(
                accounts=masters.accounts.unionByName(
                    skewed_df, allowMissingColumns=True
                )
            )
        )
        joined_df.toArrow()
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[coalesce\(account", plan_of(joined_df)
        )


def test_aqe_splits_skewed_quarantine_join_on_hot_snapshot_key(spark, plan_of):
    snapshot_df = spark.range(50_000, numPartitions=8).selectExpr(
        "'same' AS passport",
        "date_from_unix_date(int(id)) AS entry_date",
        "DATE '2021-03-01' AS file_date",
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        rejected_df = find_rejected_snapshot_rows(materialize(snapshot_df), BLACKLIST)
        assert rejected_df.toArrow().num_rows == 49_999
        assert "SortMergeJoin(skew=true)" in plan_of(rejected_df)


def test_only_declines_are_grouped_by_terminal_period_and_card(
    spark, warehouse, messy_dir, plan_of
):
    periods_df = TerminalDeclines(warehouse).aggregate(
        Inputs(spark, messy_dir).transactions(), OPEN_END_TIMESTAMP
    )
    [scan] = [
        scan
        for scan in find_table_scans("card_transactions", plan_of(periods_df))
        if "card_num" in scan
    ]
    assert "EqualTo(oper_result,REJECT)" in scan


def test_replay_writes_each_batch_without_sorting(
    spark, warehouse, messy_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    partition_by_args = []

    def write_spy(writer, path, **options):
        partition_by_args.append(options.get("partitionBy"))
        original_write(writer, path, **options)

    job = TerminalDeclines(warehouse)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(job, "drain", lambda stream: None)
    replay(job, Inputs(spark, messy_dir).transactions(), steps=2)
    assert partition_by_args == [None, None]


def test_only_hot_cards_span_multiple_files_per_date(
    spark, warehouse, many_hot_keys, monkeypatch
):
    monkeypatch.setattr(facts, "FILE_ROWS", 10)
    rows = [
        make_transaction(str(n), at(1, n), card=str(n % 20) if n % 2 else "pooled")
        for n in range(200)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        facts.append_versions(
            warehouse, Feed.of(create_small_df(spark, STAGED_TRANSACTION, rows))
        )
    card_files_df = (
        warehouse.read(facts.VERSIONS)
        .selectExpr("card_num", "input_file_name()")
        .distinct()
    )
    assert to_multiset(
        card_files_df.groupBy("card_num").count().filter("count > 1").select("card_num")
    ) == to_multiset([("pooled",)])


def test_features_are_labelled_without_joining_on_transaction_id(
    spark, messy_dir, plan_of
):
    inputs = Inputs(spark, messy_dir)
    labelled_df = build_transaction_features(
        inputs.transactions(), inputs.terminals(), inputs.reviews()
    )
    assert "Join [transaction_id" not in plan_of(labelled_df)
    features_df = build_transaction_features(inputs.transactions(), inputs.terminals())
    assert to_multiset(labelled_df) == to_multiset(
        features_df.join(get_fraud_labels(inputs.reviews()), "transaction_id", "left")
    )


def test_restatement_passes_share_one_shuffle_without_hash_column(
    spark, messy_dir, plan_of
):
    plan = plan_of(alert_restatement(spark, messy_dir))
    [card_exchange] = [
        line for line in plan.splitlines() if "Exchange" in line and "card_num" in line
    ]
    assert "restated" not in card_exchange and "hashpartitioning(_group#" not in plan


def test_flagging_current_rows_preserves_all_deliveries_including_hot_ids(
    spark, messy_dir, many_hot_keys
):
    skewed_df = create_small_df(
        spark,
        STAGED_TRANSACTION,
        [make_transaction("same", at(1, n % 50)) for n in range(100)],
    )
    df = Inputs(spark, messy_dir).transactions().union(skewed_df)
    flagged_df = get_delivered_and_current_rows(df)
    assert to_multiset(
        flagged_df.filter("delivered").select(*df.columns)
    ) == to_multiset(df)
    assert to_multiset(
        flagged_df.filter("is_current").select(*df.columns)
    ) == to_multiset(get_current_rows(df).select(*df.columns))


@pytest.mark.parametrize(
    "chosen, codec", [({}, "zstd"), ({CODEC_SETTING: "snappy"}, "snappy")]
)
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, warehouse, messy_dir, chosen, codec
):
    with settings(spark, chosen):
        df = materialize(Inputs(spark, messy_dir).transactions())
        facts.append_versions(warehouse, Feed.of(df))
    for stored_df in (df, warehouse.read(facts.VERSIONS)):
        assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {codec}
