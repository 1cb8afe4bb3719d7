"""Entry points that run against a new, empty warehouse in a temporary folder."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.grouping import union_all
from cardwatch.plans.cycle import from_files
from cardwatch.plans.cycle.intake import (
    get_file_statuses,
    stage_archives,
    stage_deliveries,
)
from cardwatch.plans.cycle.ledgers import build_transaction_file_ledger
from cardwatch.plans.history.dimensions import StoredHistory
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse

_FILE_STATUS_COLUMNS = ("feed", "file_date", "verdict")


def archive_to_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and parse the delivered archives, build the history tables, score each day and return the report."""
    inputs = Inputs(spark, data_dir)
    return from_files.run_archives(
        Warehouse.temporary(spark), inputs.read("feed_archives"), inputs.masters()
    ).report()


def inbox_to_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cycle on the first valid delivery of each standalone file path in the inbox, and return the report."""
    inputs = Inputs(spark, data_dir)
    return from_files.run_deliveries(
        Warehouse.temporary(spark), inputs.inbox(), inputs.masters()
    ).report()


def inbox_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each feed file that an office delivered: consumed, or why it was rejected or skipped."""
    warehouse = Warehouse.temporary(spark)
    stage_deliveries(warehouse, Inputs(spark, data_dir).inbox())
    return get_file_statuses(warehouse).selectExpr(
        "bigint(origin) AS delivery_id", "file_path", *_FILE_STATUS_COLUMNS
    )


def late_workbook_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inbox's workbooks in nightly batches, backfilling late ones, and return both dimension histories."""
    warehouse = Warehouse.temporary(spark)
    workbooks = Inputs(spark, data_dir).inbox().filter("file_path LIKE '%.xlsx'")
    for batch_date in from_files.get_batch_dates(workbooks):
        from_files.stage_nightly_batch(warehouse, workbooks, batch_date)
        from_files.merge_workbooks(warehouse)
    histories = union_all(
        StoredHistory(warehouse, dimension)
        .history()
        .selectExpr("*", f"'{feed}' AS feed", f"{dimension.keys[0]} AS key")
        for feed, dimension in from_files.DIMENSIONS.items()
    )
    tracked_columns = (
        name
        for dimension in from_files.DIMENSIONS.values()
        for name in dimension.tracked
    )
    return histories.selectExpr(
        "feed",
        "key AS key_value",
        *tracked_columns,
        "deleted_flg",
        "start_dttm",
        "string(end_dttm) AS end_dttm",
    )
