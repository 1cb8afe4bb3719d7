"""Parsing delivered feed files into stored tables. A delivery is taken once, and what cannot be used is quarantined."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardwatch.functions.expressions import sum_amount_if
from cardwatch.operators.grouping import aggregate_by
from cardwatch.schemas import (
    BLACKLIST_ENTRY,
    DATE,
    LONG,
    MONEY_TOTAL,
    TERMINAL,
    TEXT,
    TRANSACTION,
    make_schema,
)
from cardwatch.session import small_arrow_batches
from cardwatch.sources import feed_names
from cardwatch.sources.delimited import find_invalid_files, parse_transaction_files
from cardwatch.sources.workbooks import read_blacklists, read_terminal_lists
from cardwatch.storage.scratch import materialize
from cardwatch.storage.warehouse import Load, Table, Warehouse

SOURCE_FILE = make_schema(delivery_id=LONG, file_path=TEXT, file_date=DATE)
LINE = make_schema(SOURCE_FILE, make_schema(line_no=LONG), TRANSACTION)
BAD_LINE = make_schema(SOURCE_FILE, line_no=LONG, reason=TEXT, raw_line=TEXT)

LOADED_TRANSACTIONS = Table("loaded_transactions", LINE)
CONSUMED_FILES = Table("consumed_transaction_files", SOURCE_FILE)
REJECTED_FILES = Table(
    "refused_transaction_files", make_schema(SOURCE_FILE, status=TEXT, bad_lines=LONG)
)


@dataclass(frozen=True)
class FeedReader:
    """How the files of one feed are parsed, and where their rows and their faults go."""

    feed: str
    parse: Callable[[DataFrame, str], DataFrame]
    rows: Table
    quarantine: Table

    def files(self, deliveries: DataFrame) -> DataFrame:
        """Pick the feed's files by name."""
        named = feed_names.with_feed_and_date(deliveries, "file_path")
        return named.filter(f"feed = '{self.feed}'").selectExpr(
            *SOURCE_FILE.names, "file_bytes"
        )

    def parse_into(self, load: Load, deliveries: DataFrame) -> None:
        """Add the good rows of every file to a load, whatever else the file holds."""
        parsed = self.parse(self.files(deliveries), "file_bytes")
        with small_arrow_batches(parsed.sparkSession):
            load.route(parsed, {self.rows: "reason IS NULL", self.quarantine: "true"})

    def ingest(self, warehouse: Warehouse, deliveries: DataFrame) -> None:
        """Store the deliveries that have left neither rows nor faults in the warehouse so far."""
        with warehouse.load() as load:
            self.parse_into(
                load,
                _exclude_processed(warehouse, deliveries, self.rows, self.quarantine),
            )


def _make_workbook_reader(
    feed: str, parse: Callable[[DataFrame, str], DataFrame], schema: StructType
) -> FeedReader:
    rows = Table(
        f"{feed}_sheet_rows", make_schema(SOURCE_FILE, make_schema(row_no=LONG), schema)
    )
    return FeedReader(
        feed,
        parse,
        rows,
        Table(f"{feed}_workbooks_quarantine", make_schema(SOURCE_FILE, reason=TEXT)),
    )


TRANSACTION_FILES = FeedReader(
    feed_names.TRANSACTIONS,
    parse_transaction_files,
    Table("transaction_lines", LINE),
    Table("transaction_lines_quarantine", BAD_LINE),
)
TERMINAL_WORKBOOKS = _make_workbook_reader(
    feed_names.TERMINALS, read_terminal_lists, TERMINAL
)
BLACKLIST_WORKBOOKS = _make_workbook_reader(
    feed_names.BLACKLIST, read_blacklists, BLACKLIST_ENTRY
)


def _exclude_processed(
    warehouse: Warehouse, deliveries: DataFrame, *tables: Table
) -> DataFrame:
    for table in tables:
        if warehouse.loads(table):
            known = warehouse.read(table).select("delivery_id").distinct()
            deliveries = deliveries.join(known, "delivery_id", "left_anti")
    return deliveries


def load_files_atomically(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Load transaction files strictly: a file with one bad line loads nothing.

    Only loaded files are consumed. A refused file is tried again whenever it is offered, and its verdict is renewed.
    """
    files = TRANSACTION_FILES.files(
        _exclude_processed(warehouse, deliveries, CONSUMED_FILES)
    )
    lines = materialize(parse_transaction_files(files, "file_bytes"))
    not_offered_again = warehouse.read(REJECTED_FILES).join(
        files, "delivery_id", "left_anti"
    )
    with warehouse.load() as load:
        # Stored first, the refusals have a known size, and as a rule the lines need no shuffle to be joined to them.
        load.replace(
            REJECTED_FILES,
            not_offered_again.unionByName(find_invalid_files(lines, SOURCE_FILE.names)),
        )
        refused = load.written(REJECTED_FILES)
        load.write_all(
            {
                LOADED_TRANSACTIONS: lines.join(refused, "delivery_id", "left_anti"),
                CONSUMED_FILES: files.join(refused, "delivery_id", "left_anti"),
            }
        )


def build_file_load_report(warehouse: Warehouse) -> DataFrame:
    """Account for every file that `load_whole_files` was offered, with totals taken from the stored rows."""
    consumed = warehouse.read(CONSUMED_FILES).selectExpr(
        "*", "'loaded' AS status", "0L AS bad_lines"
    )
    totals = aggregate_by(
        warehouse.read(LOADED_TRANSACTIONS),
        ["delivery_id"],
        "count(*) AS rows",
        f"{sum_amount_if('amount')} AS amount",
    )
    return (
        consumed.unionByName(warehouse.read(REJECTED_FILES))
        .join(totals, "delivery_id", "left")
        .selectExpr(
            *REJECTED_FILES.schema.names,
            "coalesce(rows, 0) AS rows_loaded",
            f"CAST(coalesce(amount, 0) AS {MONEY_TOTAL.simpleString()}) AS amount_loaded",
        )
    )
