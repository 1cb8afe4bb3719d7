"""Test that streaming results are unaffected by daily micro-batching and by failures before or after a commit."""

import pytest
from pyspark.errors import StreamingQueryException

from cardwatch import cli
from cardwatch.schemas import STAGED_TERMINAL, STAGED_TRANSACTION, create_small_df
from cardwatch.sources.feed_names import BLACKLIST, TERMINALS, TRANSACTIONS
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Load, Warehouse
from cardwatch.streaming import queries
from cardwatch.streaming.activity import CardSessions
from cardwatch.streaming.alerts import AmountProbingAlerts
from cardwatch.streaming.landing import LandingZone
from cardwatch.streaming.loading import TransactionDedup
from tests.support.frames import (
    assert_matches_sql,
    at,
    to_multiset,
    day,
    make_transaction,
    to_tuples,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stream_transaction_dedup, "distinct_transactions"),
        (queries.stream_blacklist_changes, "blacklist_changes"),
        (queries.stream_blacklist_screening, "blacklist_matches"),
        (queries.stream_city_change, "city_change_alerts"),
        (queries.stream_amount_probing, "amount_probing_alerts"),
        (queries.stream_terminal_declines, "terminal_declines"),
        (queries.stream_card_sessions, "card_sessions"),
    ],
)
def test_daily_micro_batches_match_reference_sql(spark, messy_dir, query, statement):
    assert (
        assert_matches_sql(query(spark, messy_dir, steps=100), messy_dir, statement) > 0
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_micro_batch_is_applied_exactly_once(
    spark, warehouse, messy_dir, tmp_path, monkeypatch, committed
):
    transactions_df = Inputs(spark, messy_dir).transactions()
    landing = LandingZone(spark, str(tmp_path / "landing"), STAGED_TRANSACTION)
    original_commit = Load.commit

    def simulate_commit_failure(load: Load) -> None:
        if committed:
            original_commit(load)
        raise OSError("storage went away")

    landing.publish(transactions_df.filter("day(file_date) <= 13"))
    CardSessions(warehouse).drain(landing.stream())
    landing.publish(transactions_df.filter("day(file_date) > 13"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(Load, "commit", simulate_commit_failure)
        CardSessions(warehouse).drain(landing.stream())

    resumed_job = CardSessions(Warehouse(spark, warehouse.root))
    resumed_job.drain(landing.stream())
    assert_matches_sql(resumed_job.result(), messy_dir, "card_sessions")
    operation_count = resumed_job.result().selectExpr("sum(operation_count)").first()[0]
    assert (
        operation_count + warehouse.read(resumed_job.set_aside).count()
        == transactions_df.count()
    )


def test_running_stream_merges_sessions_on_late_row(spark, warehouse, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"), STAGED_TRANSACTION)
    job = CardSessions(warehouse)
    streaming_query = job.start(landing.stream())

    def publish_and_get_sessions(*rows: tuple) -> list[tuple]:
        landing.publish(create_small_df(spark, STAGED_TRANSACTION, rows))
        streaming_query.processAllAvailable()
        return sorted(
            to_tuples(job.result().select("started_at", "ended_at", "operation_count"))
        )

    try:
        separate_sessions = [(at(1), at(1), 1), (at(1, 2400), at(1, 2400), 1)]
        assert (
            publish_and_get_sessions(
                make_transaction("1", at(1)), make_transaction("2", at(1, 2400))
            )
            == separate_sessions
        )
        assert publish_and_get_sessions(
            make_transaction("3", at(1, 1200), filed=day(3))
        ) == [(at(1), at(1, 2400), 3)]
        assert publish_and_get_sessions(
            make_transaction("too late", at(1, 5), filed=day(4))
        ) == [(at(1), at(1, 2400), 3)]
    finally:
        streaming_query.stop()
    assert to_tuples(warehouse.read(job.set_aside).select("transaction_id")) == [
        ("too late",)
    ]


def test_amount_probing_state_spans_midnight_and_retains_old_amounts(spark, warehouse):
    job = AmountProbingAlerts(warehouse)
    batches = [
        [
            make_transaction("older", at(1), 99),
            make_transaction("old", at(1, 1), 10),
            make_transaction("cash", at(1, 2), 1, kind="WITHDRAW"),
        ],
        [make_transaction("other", at(5), card="other")],
        [
            make_transaction(str(n), at(10, -1200 + n), 20 + n, result="REJECT")
            for n in range(3)
        ],
        [make_transaction("hit", at(10), 2, kind="WITHDRAW")],
    ]
    for batch_id, rows in enumerate(batches):
        job.step(create_small_df(spark, STAGED_TRANSACTION, rows), str(batch_id))
    assert to_tuples(job.result().select("transaction_id", "first_dt")) == [
        ("hit", at(10, -1200))
    ]
    assert warehouse.read(job.context).count() == 3


def test_out_of_sequence_rows_are_quarantined_with_reason(spark, warehouse):
    timestamps = {
        "late": at(1, 86_399),
        "dated_ahead": at(3),
        "missing_time": None,
        "fine": at(2),
    }
    rows = [
        make_transaction(name, timestamp, filed=day(2))
        for name, timestamp in timestamps.items()
    ]
    job = AmountProbingAlerts(warehouse)
    job.step(
        create_small_df(
            spark,
            STAGED_TRANSACTION,
            [*rows, make_transaction("missing_card_num", at(2), card=None)],
        ),
        "only",
    )
    reasons = dict(
        to_tuples(warehouse.read(job.set_aside).select("transaction_id", "reason"))
    )
    assert reasons == {
        name: name
        for name in ("late", "dated_ahead", "missing_time", "missing_card_num")
    }


def test_rows_for_past_file_dates_are_quarantined_without_stopping_stream(
    spark, warehouse
):
    job = CardSessions(warehouse)
    batches = {
        "first": [make_transaction("1", at(2))],
        "second": [
            make_transaction("earlier", at(1)),
            make_transaction("further", at(2)),
            make_transaction("2", at(3)),
        ],
        "third": [(*make_transaction("undated", at(3))[:7], None)],
    }
    for batch_id in ("first", "first", "second", "second", "third"):
        job.step(
            create_small_df(spark, STAGED_TRANSACTION, batches[batch_id]), batch_id
        )
    assert sorted(to_tuples(job.result().select("started_at", "operation_count"))) == [
        (at(2), 1),
        (at(3), 1),
    ]
    assert sorted(
        to_tuples(warehouse.read(job.overdue).select("transaction_id", "reason"))
    ) == [
        ("earlier", "date_passed"),
        ("further", "date_passed"),
        ("undated", "missing_file_date"),
    ]


def test_dedup_handles_out_of_order_batches_and_duplicates_a_month_late(
    spark, warehouse
):
    job = TransactionDedup(warehouse)
    batches = [
        [
            make_transaction("1", at(2)),
            make_transaction("ahead", at(40), filed=day(2)),
            make_transaction(None, at(2)),
        ],
        [
            make_transaction("further", at(2)),
            make_transaction("earlier", at(1)),
            make_transaction("1", at(2)),
        ],
        [make_transaction("1", at(2), amount, filed=day(40)) for amount in (100, None)]
        + [make_transaction("ahead", at(40))],
    ]
    for batch_id in (0, 0, 1, 2):
        job.step(
            create_small_df(spark, STAGED_TRANSACTION, batches[batch_id]), str(batch_id)
        )
    assert to_multiset(job.result()) == to_multiset(
        [*batches[0][:2], *batches[1][:2], batches[2][1]]
    )
    assert warehouse.read(job.quarantine).count() == 1


def test_cli_resumes_stream_from_checkpoint(spark, messy_dir, tmp_path):
    transactions_df = Inputs(spark, messy_dir).transactions()
    landing = LandingZone(spark, str(tmp_path / "landing"), STAGED_TRANSACTION)
    path_args = [
        "--landing",
        landing.path,
        "--data",
        messy_dir,
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    for output, day_filter in (("half", "<= 13"), ("whole", "> 13")):
        landing.publish(transactions_df.filter(f"day(file_date) {day_filter}"))
        cli.main(
            ["stream", "city_change", *path_args, "--output", str(tmp_path / output)]
        )
    assert (
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "whole")), messy_dir, "city_change_alerts"
        )
        > 0
    )
