"""Stage the daily feeds, without validation, in catalog tables that can be queried with SQL."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.expressions import text_literal
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.session import run_in_parallel
from cardwatch.sources.database import SAVE_MODES, WriteMode
from cardwatch.sources.feeds import Feed, Feeds
from cardwatch.storage.scratch import create_scratch_folder


class StagingTable(NamedTuple):
    name: str
    mode: WriteMode


# One table per feed, in `Feeds` order. Snapshots are overwritten and transactions are appended.
STAGING_TABLES = (
    StagingTable("tmp_passport_blacklist", "replace"),
    StagingTable("tmp_terminals", "replace"),
    StagingTable("tmp_transactions", "append"),
)


def write_table(df: DataFrame, name: str, mode: WriteMode) -> None:
    """Overwrite or append to a catalog table, creating it if it does not exist."""
    df.write.saveAsTable(name, format="parquet", mode=SAVE_MODES[mode])


def stage_feeds(feeds: Feeds, schema_name: str) -> None:
    """Write each feed to its staging table in the given catalog schema, one date at a time."""
    writers = (
        partial(_stage_feed, feed, f"{schema_name}.{table.name}", table.mode)
        for feed, table in zip(feeds, STAGING_TABLES)
    )
    run_in_parallel(feeds.transactions.rows.sparkSession, *writers)


def _stage_feed(feed: Feed, name: str, mode: WriteMode) -> None:
    if not feed.dates:
        write_table(feed.rows, name, "append")
    for file_date in feed.dates:
        write_table(feed.on([file_date]).rows, name, mode)


def staged_totals(spark: SparkSession, schema_name: str) -> DataFrame:
    """Return control totals per staging table and date: row count, distinct keys and, for transactions, amount."""
    totals = []
    for table in STAGING_TABLES:
        df = spark.table(f"{schema_name}.{table.name}")
        amount_expr = "sum(amount)" if "amount" in df.columns else "NULL"
        totals.append(
            aggregate_by(
                df,
                [f"'{table.name}' AS table_name", "file_date"],
                "count(*) AS row_count",
                f"count(DISTINCT {df.columns[0]}) AS key_count",
                f"CAST({amount_expr} AS DECIMAL(28, 2)) AS amount_sum",
            )
        )
    return union_all(totals)


@contextmanager
def temporary_schema(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named catalog schema in scratch storage and drop it on exit."""
    schema_name = f"staging_{uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema_name} LOCATION {text_literal(create_scratch_folder(spark, 'staging'))}"
    )
    try:
        yield schema_name
    finally:
        spark.sql(f"DROP SCHEMA {schema_name} CASCADE")
