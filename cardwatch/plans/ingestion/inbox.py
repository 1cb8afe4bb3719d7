"""Track which inbox files have been ingested and which are overdue."""

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_array, date_in
from cardwatch.functions.expressions import struct_of, string_array
from cardwatch.operators.grouping import aggregate_by
from cardwatch.schemas import BYTES, DATE, LONG, TEXT, TIME, make_schema
from cardwatch.sources.feed_names import EXTENSIONS, with_feed_and_date
from cardwatch.sources.feeds import collect_distinct_dates
from cardwatch.storage.scratch import materialize
from cardwatch.storage.warehouse import Table, Warehouse

ARRIVAL_DATE = "CAST(arrived_at AS DATE)"

LEDGER = Table(
    "inbox_ledger",
    make_schema(
        delivery_id=LONG,
        file_path=TEXT,
        feed=TEXT,
        file_date=DATE,
        status=TEXT,
        size_bytes=LONG,
        arrived_at=TIME,
        sha256=TEXT,
    ),
)
FILE_ARCHIVE = Table(
    "inbox_archive", make_schema(delivery_id=LONG, file_path=TEXT, file_bytes=BYTES)
)


def get_first_deliveries(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the `delivery_id` and `extra_columns` of the earliest delivery for each `file_path`."""
    first_delivery_expr = (
        f"min({struct_of(['arrived_at', 'delivery_id', *extra_columns])}) AS first"
    )
    return (
        aggregate_by(deliveries, ["file_path"], first_delivery_expr)
        .selectExpr("file_path", "first.*")
        .drop("arrived_at")
    )


def ingest_inbox(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Record new deliveries in the ledger and archive the contents of ingested files.

    The first delivery of each feed file path is marked `ingested`. Later ones are marked `repeat` if the checksum
    matches and `conflict` otherwise. Files whose names match no feed are marked `ignored`.
    """
    ledger = warehouse.read(LEDGER)
    unprocessed = deliveries.join(
        ledger.select("delivery_id"), "delivery_id", "left_anti"
    )
    # Collect the dates with new deliveries first to keep file contents from other dates out of the joins.
    arrival_dates = collect_distinct_dates(unprocessed, ARRIVAL_DATE)
    if not arrival_dates:
        return
    date_filter = date_in(ARRIVAL_DATE, arrival_dates)
    with_checksums = unprocessed.filter(date_filter).selectExpr(
        "*", "length(file_bytes) AS size_bytes", "sha2(file_bytes, 256) AS sha256"
    )
    new_entries = materialize(
        with_feed_and_date(with_checksums.drop("file_bytes"), "file_path")
    )
    already_ingested = ledger.filter("status = 'ingested'").selectExpr(
        "file_path", "delivery_id", "sha256"
    )
    newly_ingested = get_first_deliveries(
        new_entries.filter("feed IS NOT NULL"), "sha256"
    ).join(already_ingested, "file_path", "left_anti")
    all_ingested = already_ingested.unionByName(newly_ingested).toDF(
        "file_path", "taken_id", "taken_sha256"
    )
    status_expr = """CASE
        WHEN feed IS NULL THEN 'ignored'
        WHEN delivery_id = taken_id THEN 'ingested'
        WHEN sha256 = taken_sha256 THEN 'repeat'
        ELSE 'conflict'
    END AS status"""
    with warehouse.load() as load:
        load.write_all(
            {
                LEDGER: new_entries.join(all_ingested, "file_path", "left").selectExpr(
                    "*", status_expr
                ),
                FILE_ARCHIVE: deliveries.filter(date_filter).join(
                    newly_ingested, "delivery_id", "left_semi"
                ),
            }
        )


def find_overdue_files(deliveries: DataFrame) -> DataFrame:
    """List expected files that are `missing` or `late` (first received after the day following their file date).

    Every folder containing a feed file is expected to have all three feeds for every file date seen in any folder.
    """
    files = with_feed_and_date(deliveries, "file_path").filter("feed IS NOT NULL")
    folder_expr = "left(file_path, length(file_path) - length(substring_index(file_path, '/', -1)) - 1) AS folder"
    arrivals = aggregate_by(
        files, [folder_expr, "file_date", "feed"], "min(arrived_at) AS first_arrived_at"
    )
    expected_files = (
        files.selectExpr(folder_expr)
        .distinct()
        .selectExpr(
            "folder",
            f"explode({date_array(collect_distinct_dates(files))}) AS file_date",
        )
        .selectExpr("*", f"explode({string_array(EXTENSIONS)}) AS feed")
    )
    return (
        expected_files.join(arrivals, ["folder", "file_date", "feed"], "left")
        .filter(
            "first_arrived_at IS NULL OR CAST(first_arrived_at AS DATE) > date_add(file_date, 1)"
        )
        .selectExpr(
            "folder",
            "file_date",
            "feed",
            "IF(first_arrived_at IS NULL, 'missing', 'late') AS status",
            "first_arrived_at",
        )
    )
