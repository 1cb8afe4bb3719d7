"""Entry points for ingestion. Tables are written to a temporary warehouse and results are read back from it."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.clock import date_literal
from cardwatch.plans.ingestion import feed_files, inbox, staging
from cardwatch.schemas import BLACKLIST_ENTRY, TERMINAL, TRANSACTION
from cardwatch.sources.feeds import collect_distinct_dates
from cardwatch.sources.tables import Inputs
from cardwatch.storage.scratch import materialize
from cardwatch.storage.warehouse import Warehouse


def _ingest_feed(
    spark: SparkSession, data_dir: str, reader: feed_files.FeedReader
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    reader.ingest(warehouse, Inputs(spark, data_dir).inbox())
    return warehouse


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inbox's transaction files and return the valid lines as typed rows."""
    reader = feed_files.TRANSACTION_FILES
    lines = _ingest_feed(spark, data_dir, reader).read(reader.rows)
    return lines.selectExpr("delivery_id", "line_no", "file_date", *TRANSACTION.names)


def transaction_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid lines and unreadable files in the transaction feed, with reasons so the sender can fix them."""
    reader = feed_files.TRANSACTION_FILES
    rejects = _ingest_feed(spark, data_dir, reader).read(reader.quarantine)
    return rejects.selectExpr(
        "delivery_id", "line_no", "file_path", "reason", "raw_line"
    )


def read_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inbox's terminal workbooks into one table."""
    reader = feed_files.TERMINAL_WORKBOOKS
    terminals = _ingest_feed(spark, data_dir, reader).read(reader.rows)
    return terminals.selectExpr("delivery_id", "row_no", "file_date", *TERMINAL.names)


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inbox's passport blacklist workbooks into one table."""
    reader = feed_files.BLACKLIST_WORKBOOKS
    blacklist = _ingest_feed(spark, data_dir, reader).read(reader.rows)
    return blacklist.selectExpr(
        "delivery_id", "row_no", "file_date", *BLACKLIST_ENTRY.names
    )


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each transaction file atomically and report the status of each delivery."""
    warehouse = Warehouse.temporary(spark)
    feed_files.load_files_atomically(warehouse, Inputs(spark, data_dir).inbox())
    return feed_files.build_file_load_report(warehouse)


def ingest_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the inbox at the end of each arrival date, ingesting each feed file once, and return the ledger."""
    deliveries = Inputs(spark, data_dir).inbox()
    warehouse = Warehouse.temporary(spark)
    for arrival_date in collect_distinct_dates(deliveries, inbox.ARRIVAL_DATE):
        inbox.ingest_inbox(
            warehouse,
            deliveries.filter(f"{inbox.ARRIVAL_DATE} <= {date_literal(arrival_date)}"),
        )
    return warehouse.read(inbox.LEDGER).drop("arrived_at", "sha256")


def missing_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or late daily files per office, so a partial snapshot is not mistaken for deletions."""
    return inbox.find_overdue_files(Inputs(spark, data_dir).inbox())


def staging_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feeds by date, overwriting snapshots and appending transactions, and return control totals."""
    with staging.temporary_schema(spark) as schema_name:
        staging.stage_feeds(Inputs(spark, data_dir).feeds(), schema_name)
        return materialize(staging.staged_totals(spark, schema_name))
