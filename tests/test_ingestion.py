"""Tests for the data persisted by inbox ingestion and master data loads."""

from cardwatch.plans.ingestion import inbox
from cardwatch.sources.tables import Inputs
from tests.support.frames import assert_matches_sql, to_multiset, read_table, to_tuples


def test_bulk_ingestion_matches_daily_ingestion_and_is_idempotent(
    spark, warehouse, messy_dir
):
    for _ in range(2):
        inbox.ingest_inbox(warehouse, Inputs(spark, messy_dir).inbox())
    ledger = warehouse.read(inbox.LEDGER)
    assert_matches_sql(ledger.drop("arrived_at", "sha256"), messy_dir, "inbox_ledger")
    ingested_ids = {row[0] for row in to_tuples(ledger.filter("status = 'ingested'"))}
    expected = [
        (n, path, content)
        for n, path, _, content in read_table(messy_dir, "inbox_files")
        if n in ingested_ids
    ]
    assert to_multiset(warehouse.read(inbox.FILE_ARCHIVE)) == to_multiset(expected)
