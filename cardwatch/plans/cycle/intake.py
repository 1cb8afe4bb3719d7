"""Stage delivered feed files, zipped or standalone, for the daily cycle.

Staging parses the new files and records, in a single commit, which are consumed and by which run. A file is rejected
if any part of it is invalid or if it is dated after its arrival. A valid file is skipped as a duplicate
(`repeated_path`) if an earlier delivery of the same path was consumed. There is no cutoff for late-arriving files: a
workbook is merged into the snapshot for its business date, and a transaction file is assigned to the next run.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from cardwatch.functions.clock import date_in, load_time, time_literal
from cardwatch.functions.expressions import window
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.plans.history.dimensions import StoredHistory
from cardwatch.plans.history.facts import VERSIONS
from cardwatch.plans.history.runs import (
    Parcels,
    Timetable,
    midnight,
    run_marks,
    runs_in,
    runs_of,
)
from cardwatch.plans.ingestion.archives import (
    MEMBER_CHUNKS,
    members_of,
    unpack_new_archives,
)
from cardwatch.plans.ingestion.inbox import ARRIVAL_DATE
from cardwatch.schemas import (
    BOOLEAN,
    DATE,
    STAGED_BLACKLIST_ENTRY,
    STAGED_TERMINAL,
    STAGED_TRANSACTION,
    TEXT,
    TIME,
    make_schema,
)
from cardwatch.session import run_in_parallel, small_arrow_batches
from cardwatch.sources import delimited
from cardwatch.sources.feed_names import (
    BLACKLIST,
    TERMINALS,
    TRANSACTIONS,
    with_feed_and_date,
)
from cardwatch.sources.feeds import Feed
from cardwatch.sources.folders import list_files
from cardwatch.sources.workbooks import read_blacklists, read_terminal_lists
from cardwatch.storage.scratch import materialize_measuring
from cardwatch.storage.warehouse import Load, Table, Warehouse

# Composite key of a delivered file: archive name (an empty string for standalone files), path and origin. The origin
# is the archive's origin, the inbox delivery id, or the modification time for a file in a folder.
SOURCE_FILE = make_schema(archive_name=TEXT, file_path=TEXT, origin=TEXT)
_FILE_STATUS = make_schema(SOURCE_FILE, feed=TEXT, file_date=DATE, arrived_at=TIME)

CONSUMED_FILES = Table(
    "consumed_feed_files",
    make_schema(_FILE_STATUS, create_dttm=TIME),
    once_per_date=False,
)
DUPLICATE_FILES = Table(
    "repeated_feed_files",
    make_schema(_FILE_STATUS, repeated=BOOLEAN),
    once_per_date=False,
)
REJECTED_FILES = Table(
    "refused_feed_files", make_schema(_FILE_STATUS, repeated=BOOLEAN, reason=TEXT)
)
# All parsed rows, including those of rejected files, so that each error can be reported to the sender.
PARSED_TABLES = {
    feed: Table(
        name, make_schema(schema, SOURCE_FILE, reason=TEXT), once_per_date=False
    )
    for feed, name, schema in (
        (BLACKLIST, "parsed_blacklists", STAGED_BLACKLIST_ENTRY),
        (TERMINALS, "parsed_terminal_lists", STAGED_TERMINAL),
        (
            TRANSACTIONS,
            "parsed_transactions",
            make_schema(STAGED_TRANSACTION, raw_line=TEXT),
        ),
    )
}
FUTURE_DATED = "future_dated"
_PARSERS = {
    BLACKLIST: read_blacklists,
    TERMINALS: read_terminal_lists,
    TRANSACTIONS: delimited.parse_transaction_files,
}


def stage_archives(warehouse: Warehouse, archives: DataFrame) -> None:
    """Unpack newly delivered archives and stage the feed files they contain, at any folder depth."""
    with warehouse.load() as load:
        unpack_new_archives(warehouse, load, archives)
        chunks = _filter_feed_files(
            load.written(MEMBER_CHUNKS).withColumnRenamed("member_path", "file_path")
        )

        def parse_feed(feed: str) -> DataFrame:
            if feed == TRANSACTIONS:
                return delimited.parse_transaction_chunks(
                    _select_files_to_parse(
                        chunks, feed, "chunk", "header", "first_line_no"
                    )
                )
            return _PARSERS[feed](
                _select_files_to_parse(chunks, feed, "chunk", "chunks_left"), "chunk"
            )

        _write_file_statuses(
            warehouse,
            load,
            _parse_and_validate(load, members_of(chunks), parse_feed),
            night=None,
        )


def stage_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, night: date | None = None
) -> None:
    """Stage the new rows of an inbox table, for a single run on `night` if given, otherwise for one run per date."""
    files = deliveries.selectExpr(
        "file_path",
        "string(delivery_id) AS origin",
        "arrived_at",
        "file_bytes AS content",
    )
    _stage_deliveries(warehouse, files, night)


def stage_folder(warehouse: Warehouse, folder: str) -> None:
    """Stage a folder's new files without moving them. Transaction files are read in splits, so they can be any size."""
    scan_text = partial(delimited.scan_transaction_files, warehouse.spark, folder)
    _stage_deliveries(
        warehouse, list_files(warehouse.spark, folder), night=None, scan_text=scan_text
    )


def merge_staged(history: StoredHistory, feed: str) -> None:
    """Merge a feed's consumed workbooks into its history table, restating from the earliest date with new data."""
    warehouse = history.warehouse
    parsed_table = PARSED_TABLES[feed]
    merged_ids = warehouse.marks(history.table)
    pending_loads = [
        entry
        for entry in warehouse.loads(parsed_table)
        if entry.dates and entry.load_id not in merged_ids
    ]
    if not pending_loads:
        return
    start_date = min(entry.dates[0] for entry in pending_loads)
    dates = tuple(day for day in warehouse.dates(parsed_table) if day >= start_date)
    # An invalid workbook has no valid rows. An empty workbook still counts as an empty snapshot for its date.
    valid_rows = warehouse.read(parsed_table, dates).filter("reason IS NULL")
    valid_rows = valid_rows.join(
        warehouse.read(DUPLICATE_FILES, dates), SOURCE_FILE.names, "left_anti"
    )
    history.restate(
        Feed(valid_rows, dates), marks=[entry.load_id for entry in pending_loads]
    )


def get_pending_staged_batches(warehouse: Warehouse) -> list[Parcels]:
    """Return a batch of consumed transaction rows for each staging load not yet in the fact table, oldest first."""
    parsed_table = PARSED_TABLES[TRANSACTIONS]
    loaded_ids = warehouse.marks(VERSIONS)
    batches = []
    for entry in warehouse.loads(parsed_table):
        if entry.dates and entry.load_id not in loaded_ids:
            consumed_files = warehouse.read_loads(CONSUMED_FILES, [entry]).selectExpr(
                *SOURCE_FILE.names, "create_dttm"
            )
            rows = warehouse.read_loads(parsed_table, [entry]).join(
                consumed_files, SOURCE_FILE.names
            )
            batches.append(
                Parcels(
                    rows, entry.dates, tuple(runs_in(entry.marks)), batch=entry.load_id
                )
            )
    return batches


def get_file_statuses(warehouse: Warehouse) -> DataFrame:
    """Return every staged file with its status in `verdict`: `consumed`, or the reason it was rejected or skipped."""
    files = union_all(
        map(warehouse.read, (CONSUMED_FILES, DUPLICATE_FILES, REJECTED_FILES))
    )
    return files.selectExpr(
        "*", "coalesce(reason, IF(repeated, 'repeated_path', 'consumed')) AS verdict"
    )


def _stage_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    night: date | None,
    scan_text: Callable[[list[date]], DataFrame] | None = None,
) -> None:
    """Stage new deliveries from their `content` column. If given, `scan_text` reads the transaction files instead."""
    files = _filter_feed_files(deliveries.selectExpr("*", "'' AS archive_name"))
    unprocessed = files.drop("content").join(
        get_file_statuses(warehouse), SOURCE_FILE.names, "left_anti"
    )
    new_files, new_feed_dates = materialize_measuring(
        unprocessed, "collect_set(struct(feed, file_date))"
    )
    if not new_feed_dates:
        return

    def parse_feed(feed: str) -> DataFrame:
        to_parse = _select_files_to_parse(new_files, feed)
        # Filter to dates with new files to keep the file contents of all other dates out of the join.
        dates = sorted(day for feed_name, day in new_feed_dates if feed_name == feed)
        if scan_text and feed == TRANSACTIONS:
            return (
                scan_text(dates)
                .selectExpr("*", "'' AS archive_name")
                .join(to_parse, SOURCE_FILE.names, "left_semi")
            )
        candidates = _select_files_to_parse(files, feed, "content").filter(
            date_in("file_date", dates)
        )
        return _PARSERS[feed](
            candidates.join(to_parse, SOURCE_FILE.names, "left_semi"), "content"
        )

    with warehouse.load() as load:
        _write_file_statuses(
            warehouse, load, _parse_and_validate(load, new_files, parse_feed), night
        )


def _filter_feed_files(files: DataFrame) -> DataFrame:
    """Filter to feed files, and set a rejection `reason` on future-dated ones so that they are not parsed."""
    feed_files = with_feed_and_date(files, "file_path").filter("feed IS NOT NULL")
    return feed_files.selectExpr(
        "*", f"IF(file_date > {ARRIVAL_DATE}, '{FUTURE_DATED}', NULL) AS reason"
    )


def _select_files_to_parse(files: DataFrame, feed: str, *columns: str) -> DataFrame:
    return files.filter(f"feed = '{feed}' AND reason IS NULL").selectExpr(
        *SOURCE_FILE.names, "file_date", *columns
    )


def _parse_and_validate(
    load: Load, files: DataFrame, parse_feed: Callable[[str], DataFrame]
) -> DataFrame:
    """Write each feed's parsed rows, and return one row per file with its rejection `reason`, if any.

    If a file has several reasons, the unreadable-file reason takes precedence, then the first in sort order.
    """

    def stage_and_get_errors(feed: str) -> DataFrame:
        load.append(PARSED_TABLES[feed], parse_feed(feed))
        return (
            load.written(PARSED_TABLES[feed])
            .filter("reason IS NOT NULL")
            .selectExpr(*SOURCE_FILE.names, "reason")
        )

    with small_arrow_batches(files.sparkSession):
        errors = run_in_parallel(
            files.sparkSession,
            *(partial(stage_and_get_errors, feed) for feed in PARSED_TABLES),
        )
    metadata_exprs = (
        f"min({name}) AS {name}"
        for name in _FILE_STATUS.names
        if name not in SOURCE_FILE.names
    )
    reason_expr = f"coalesce(min(IF(reason = '{delimited.UNREADABLE_FILE}', reason, NULL)), min(reason)) AS reason"
    return aggregate_by(
        union_all([files, *errors]), SOURCE_FILE.names, *metadata_exprs, reason_expr
    )


def _flag_duplicates(new_files: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Flag a delivery as `repeated` if it follows a valid one of the same path. Already consumed files sort first."""
    all_files = union_all(
        [
            new_files.selectExpr("*", "true AS is_new"),
            consumed_files.select("archive_name", "file_path"),
        ]
    )
    arrival_window = window(
        ["archive_name", "file_path"],
        ["is_new", "arrived_at", "try_cast(origin AS LONG)", "origin"],
    )
    duplicate_expr = f"count_if(reason IS NULL) OVER ({arrival_window}) > int(reason IS NULL) AS repeated"
    return all_files.selectExpr("*", duplicate_expr).filter("is_new")


def _write_file_statuses(
    warehouse: Warehouse, load: Load, validated_files: DataFrame, night: date | None
) -> None:
    """Write the file statuses, and record the dates with new data and the assigned transaction runs in the load log."""
    schedule = Timetable(
        {
            *runs_of(warehouse, VERSIONS),
            *runs_of(warehouse, PARSED_TABLES[TRANSACTIONS]),
        }
    )
    run_time_expr = schedule.free_time(
        time_literal(midnight(night)) if night else load_time()
    )
    statuses = _flag_duplicates(
        validated_files, warehouse.read(CONSUMED_FILES)
    ).selectExpr(
        "*", f"IF(feed = '{TRANSACTIONS}', {run_time_expr}, NULL) AS create_dttm"
    )
    file_group_expr = "IF(reason IS NULL, struct(feed, file_date, repeated, string(create_dttm) AS run), NULL)"
    observation = Observation()
    load.route(
        statuses.observe(observation, expr(f"collect_set({file_group_expr}) AS kinds")),
        {
            REJECTED_FILES: "reason IS NOT NULL",
            DUPLICATE_FILES: "repeated",
            CONSUMED_FILES: "true",
        },
    )
    file_groups = observation.get["kinds"]
    load.cover(
        DUPLICATE_FILES, {group.file_date for group in file_groups if group.repeated}
    )
    for feed, table in PARSED_TABLES.items():
        consumed_groups = [
            group for group in file_groups if group.feed == feed and not group.repeated
        ]
        run_times = {
            datetime.fromisoformat(group.run) for group in consumed_groups if group.run
        }
        load.cover(
            table, {group.file_date for group in consumed_groups}, run_marks(run_times)
        )
