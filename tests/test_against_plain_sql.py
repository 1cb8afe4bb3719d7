"""Compare every query that can be expressed in SQL with its reference SQL statement."""

import pytest

from cardwatch.catalogue import all_queries
from cardwatch.plain_sql import find_sql_files
from tests.support.frames import assert_matches_sql, settings

QUERIES = all_queries()
STATEMENTS = {name: name for name in QUERIES if name in find_sql_files()} | {
    "composite_key_history": "fleet_history",
    "fraud_report_backfill": "ranked_report",
    "ingest_files_once": "inbox_ledger",
    "staging_write_modes": "staged_totals",
    "stream_amount_probing": "amount_probing_alerts",
    "stream_blacklist_changes": "blacklist_changes",
    "stream_blacklist_screening": "blacklist_matches",
    "stream_card_sessions": "card_sessions",
    "stream_city_change": "city_change_alerts",
    "stream_terminal_declines": "terminal_declines",
    "stream_transaction_dedup": "distinct_transactions",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_messy_tables_with_hot_keys_and_dst_transition(
    spark, messy_dir, many_hot_keys, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, messy_dir), messy_dir, STATEMENTS[name]
            )
            > 0
        )


@pytest.mark.parametrize(
    "name", ["terminals_history", "blacklist_history", "transaction_versions"]
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_dir), sample_dir, STATEMENTS[name]
        )
        > 0
    )
