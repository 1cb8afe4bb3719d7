"""Stored transactions: the fact table with every version, and a table of the latest versions only."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from cardwatch.functions.clock import OPEN_END_TIMESTAMP, timestamp_in
from cardwatch.functions.expressions import digest
from cardwatch.operators.grouping import aggregate_after_join, aggregate_by, union_all
from cardwatch.operators.skew import find_hot_keys
from cardwatch.operators.versions import number_copies, supersessions
from cardwatch.plans.history.runs import Parcels, Timetable, run_marks, runs_of
from cardwatch.plans.transactions import (
    HAS_DATE,
    PAYLOAD_COLUMNS,
    get_current_rows,
    get_invalid_rows,
)
from cardwatch.schemas import (
    DATE,
    LONG,
    STAGED_TRANSACTION,
    TEXT,
    TIME,
    conform_to_schema,
    make_schema,
)
from cardwatch.session import run_in_parallel
from cardwatch.sources.feeds import Feed, collect_distinct_dates
from cardwatch.storage.scratch import materialize
from cardwatch.storage.warehouse import Table, Warehouse

_RECEIVED = make_schema(STAGED_TRANSACTION, create_dttm=TIME, origin=TEXT)
_CHECKSUM = f"sum(hash({', '.join(PAYLOAD_COLUMNS)})) AS checksum"
_fact_table = partial(Table, once_per_date=False)
# Target rows per file. Each date is shuffled in groups of this size, or every task would write a small file per date.
FILE_ROWS = 500_000
# Sorting by date first lets duplicate numbering and the date-partitioned write share one sort.
_FILE_SORT_COLUMNS = ("file_date", "card_num", "transaction_date")

VERSIONS = _fact_table(
    "transactions", make_schema(_RECEIVED, copy_no=LONG), partitioned_by="file_date"
)
VERSIONS_QUARANTINE = _fact_table(
    "transactions_quarantine", make_schema(_RECEIVED, reason=TEXT)
)
SUPERSEDED_VERSIONS = _fact_table(
    "transaction_closings",
    make_schema(
        transaction_id=TEXT, create_dttm=TIME, superseded_at=TIME, row_count=LONG
    ),
)
LOAD_COUNTS = _fact_table(
    "transaction_loads",
    make_schema(
        file_date=DATE,
        create_dttm=TIME,
        rows_received=LONG,
        rows_loaded=LONG,
        checksum=LONG,
    ),
)

LATEST = _fact_table(
    "current_transactions",
    make_schema(STAGED_TRANSACTION, first_file_date=DATE, delivery_count=LONG),
)
LATEST_QUARANTINE = _fact_table(
    "current_transactions_quarantine", make_schema(STAGED_TRANSACTION, reason=TEXT)
)


def append_versions(warehouse: Warehouse, feed: Feed, batch: str | None = None) -> None:
    """Append the batches that `get_pending_batches` finds in a feed to the fact table."""
    append_batches(warehouse, get_pending_batches(warehouse, feed, batch))


def get_pending_batches(
    warehouse: Warehouse, feed: Feed, batch: str | None = None
) -> Parcels:
    """Assign load times to the feed rows that are not yet in the fact table.

    All rows of a named `batch` are new unless that batch is already loaded. Without a batch name, the feed may also
    contain previously loaded rows, as a staging table does. If a loaded date's row count or checksum has changed, its
    extra rows form an additional batch.
    """
    overlap = feed.on(() if batch else warehouse.dates(VERSIONS))
    if overlap.dates:
        new_feed = feed.without(overlap.dates)
        late_feed = _find_unloaded_rows(warehouse, overlap)
        feed = Feed(
            union_all([new_feed.rows, late_feed.rows]),
            tuple(sorted(new_feed.dates + late_feed.dates)),
        )
    return Timetable(runs_of(warehouse, VERSIONS)).parcels(feed, batch)


def _find_unloaded_rows(warehouse: Warehouse, feed: Feed) -> Feed:
    source_totals = aggregate_by(
        conform_to_schema(feed.rows, STAGED_TRANSACTION),
        ["file_date"],
        "count(*)",
        _CHECKSUM,
    )
    loaded_totals = aggregate_by(
        warehouse.read(LOAD_COUNTS, feed.dates),
        ["file_date"],
        "sum(rows_received)",
        "sum(checksum)",
    )
    changed = feed.on(collect_distinct_dates(source_totals.subtract(loaded_totals)))
    if not changed.dates:
        return changed
    stored = union_all(
        warehouse.read(table, changed.dates)
        for table in (VERSIONS, VERSIONS_QUARANTINE)
    )
    unloaded_rows = conform_to_schema(changed.rows, STAGED_TRANSACTION).exceptAll(
        conform_to_schema(stored, STAGED_TRANSACTION)
    )
    return Feed.of(materialize(unloaded_rows))


def append_batches(warehouse: Warehouse, batches: Parcels) -> None:
    """Append each timestamped row as a new version and close earlier versions of its id, in one commit.

    Retries are idempotent: they are detected by batch name, or by load time if the batch is unnamed.
    """
    if not batches.batch:
        batches = batches.at(set(batches.runs).difference(runs_of(warehouse, VERSIONS)))
    if not batches.runs or batches.batch in warehouse.marks(VERSIONS):
        return
    rows = conform_to_schema(batches.rows, _RECEIVED)
    valid_rows = rows.filter(HAS_DATE)
    hot_ids, hot_duplicates, hot_cards, hot_dates = find_hot_keys(
        valid_rows,
        "transaction_id",
        "transaction_id, transaction_date",
        "card_num",
        "file_date",
    )
    totals = (
        "count(*) AS rows_received",
        f"count_if({HAS_DATE}) AS rows_loaded",
        _CHECKSUM,
    )
    auxiliary_writes = {
        SUPERSEDED_VERSIONS: supersessions(
            valid_rows,
            warehouse.read(VERSIONS),
            "transaction_id",
            "create_dttm",
            bool(hot_ids),
        ),
        VERSIONS_QUARANTINE: rows.filter(f"NOT {HAS_DATE}").selectExpr(
            "*", "'missing_time' AS reason"
        ),
        LOAD_COUNTS: aggregate_by(rows, ["file_date", "create_dttm"], *totals),
    }

    def write_versions() -> None:
        # Colocate each card's daily rows so they compress well and pre-aggregate before the document rules' shuffle.
        shard_hash = f"IF({hot_cards.include('card_num')}, xxhash64(transaction_id, transaction_date), xxhash64(card_num))"
        file_no = (
            f"pmod({shard_hash}, {hot_dates.shards_of_size('file_date', FILE_ROWS)})"
        )
        reordered = valid_rows.select(
            *_FILE_SORT_COLUMNS, *valid_rows.drop(*_FILE_SORT_COLUMNS).columns
        )
        load.append(
            VERSIONS,
            number_copies(
                reordered, crowded=bool(hot_duplicates), bundle=f"file_date, {file_no}"
            ),
        )

    with warehouse.load(batches.dates, run_marks(batches.runs, batches.batch)) as load:
        run_in_parallel(
            warehouse.spark, write_versions, partial(load.write_all, auxiliary_writes)
        )


def read_versions(
    warehouse: Warehouse, scored_runs: Collection[datetime] = (), since: date = date.min
) -> DataFrame:
    """Return versions from file date `since` onward, with their id, validity period and `fraud_processed` flag.

    A version ends one second before the next load containing the same transaction id. Reading takes one scan and one
    join with `SUPERSEDED_VERSIONS`, which is written at load time.
    """
    stored = warehouse.read(
        VERSIONS, [day for day in warehouse.dates(VERSIONS) if day >= since]
    )
    join_keys = ["transaction_id", "create_dttm"]
    end_times = aggregate_after_join(
        warehouse.read(SUPERSEDED_VERSIONS),
        join_keys,
        "min(superseded_at) AS superseded_at",
    )
    return stored.join(end_times, join_keys, "left").selectExpr(
        f"{digest(VERSIONS.schema.names)} AS version_id",
        *PAYLOAD_COLUMNS,
        "file_date",
        "origin",
        "create_dttm",
        f"coalesce(superseded_at - INTERVAL 1 SECOND, {OPEN_END_TIMESTAMP}) AS update_dttm",
        f"{timestamp_in('create_dttm', scored_runs)} AS fraud_processed",
    )


def upsert_latest(warehouse: Warehouse, feed: Feed, batch: str | None = None) -> None:
    """Upsert the dates not yet loaded into `LATEST`, in any order, or all rows of a new `batch`.

    Only the latest incoming row per id is written. `read_latest` merges these with older rows on read, so the cost of
    an upsert scales with the incoming data rather than the table size.
    """
    pending = feed if batch else feed.without(warehouse.dates(LATEST))
    if not pending.dates or batch in warehouse.marks(LATEST):
        return
    latest_rows = get_current_rows(
        pending.rows, "min(file_date) AS first_file_date", "count(*) AS delivery_count"
    )
    with warehouse.load(pending.dates, [batch] if batch else []) as load:
        load.write_all(
            {LATEST: latest_rows, LATEST_QUARANTINE: get_invalid_rows(pending.rows)}
        )


def read_latest(warehouse: Warehouse) -> DataFrame:
    """Return the latest row per transaction id, with its first file date and the number of rows received for it."""
    stored = warehouse.read(LATEST)
    if len(warehouse.loads(LATEST)) <= 1:
        return stored
    merged = get_current_rows(
        stored,
        "min(first_file_date) AS first_file_date",
        "sum(delivery_count) AS delivery_count",
    )
    return conform_to_schema(merged, LATEST.schema)


def compact_latest(warehouse: Warehouse) -> None:
    """Compact all upserts into a single load so that reads need no shuffle."""
    if len(warehouse.loads(LATEST)) > 1:
        with warehouse.load(warehouse.dates(LATEST)) as load:
            load.replace(LATEST, read_latest(warehouse))
