"""Entry points for SCD history and versioning queries. Queries that write tables use a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.clock import date_array, load_time
from cardwatch.operators.history import Dimension, compare_histories, get_versions_as_of
from cardwatch.plans.history import facts
from cardwatch.plans.history.audit_trails import (
    find_attribute_changes,
    find_corrections,
)
from cardwatch.plans.history.dimensions import (
    BLACKLIST,
    FLEET,
    GAPLESS_TERMINALS,
    TERMINALS,
    StoredHistory,
    build_fleet_snapshots,
    build_history,
)
from cardwatch.plans.transactions import PAYLOAD_COLUMNS
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse

# Cast end_dttm to string because the sentinel for open versions is outside the pandas timestamp range.
_END_AS_TEXT = "string(end_dttm) AS end_dttm"


def _split_backfill_and_latest(feed: Feed) -> list[Feed]:
    """Split a feed into a backfill batch of all earlier dates and an incremental batch for the latest date."""
    return [feed.on(feed.dates[:-1]), feed.on(feed.dates[-1:])]


def _merge_history(feed: Feed, dimension: Dimension) -> StoredHistory:
    stored_history = StoredHistory(
        Warehouse.temporary(feed.rows.sparkSession), dimension
    )
    for batch in _split_backfill_and_latest(feed):
        stored_history.merge(batch)
    return stored_history


def _build_published_history(feed: Feed, dimension: Dimension) -> DataFrame:
    stored_history = _merge_history(feed, dimension)
    stored_history.publish_view()
    return stored_history.history().selectExpr(
        *dimension.schema.names, "deleted_flg", "start_dttm", _END_AS_TEXT
    )


def _get_middle_date(feed: Feed) -> list[date]:
    """Return the feed's lower median date as a single-item list, or an empty list if the feed is empty."""
    return [feed.dates[(len(feed.dates) - 1) // 2]] if feed.dates else []


def terminals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily terminal snapshots into an SCD Type 2 history with tombstones, ignoring changes to or from null."""
    return _build_published_history(
        Feed.of(Inputs(spark, data_dir).terminals()), TERMINALS
    )


def blacklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily passport blacklist snapshots into an SCD Type 2 history with tombstones."""
    return _build_published_history(
        Feed.of(Inputs(spark, data_dir).blacklist()), BLACKLIST
    )


def terminals_history_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a terminal history with no gaps or overlaps, using null-safe change detection."""
    return _build_published_history(
        Feed.of(Inputs(spark, data_dir).terminals()), GAPLESS_TERMINALS
    )


def composite_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of terminal counts, keyed by city and type."""
    terminals = Feed.of(Inputs(spark, data_dir).terminals())
    return _build_published_history(
        Feed(build_fleet_snapshots(terminals.rows), terminals.dates), FLEET
    )


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's inserted (I), updated (U) and deleted (D) terminals."""
    stored_history = _merge_history(
        Feed.of(Inputs(spark, data_dir).terminals()), TERMINALS
    )
    return stored_history.changes().selectExpr(
        "file_date", "change_type", *TERMINALS.schema.names
    )


def current_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `v_terminals` view of terminals that are active as of the latest snapshot."""
    stored_history = _merge_history(
        Feed.of(Inputs(spark, data_dir).terminals()), TERMINALS
    )
    return stored_history.publish_view().selectExpr(
        *TERMINALS.schema.names, "start_dttm"
    )


def blacklist_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist as of the middle snapshot's load time, one second earlier and 12 hours earlier."""
    feed = Feed.of(Inputs(spark, data_dir).blacklist())
    timestamps_sql = ", ".join(
        f"{load_time('day')} - INTERVAL {offset}"
        for offset in ("12 HOURS", "1 SECOND", "0 SECONDS")
    )
    exploded_history = build_history(feed, BLACKLIST).selectExpr(
        "*",
        f"explode(flatten(transform({date_array(_get_middle_date(feed))}, day -> array({timestamps_sql})))) AS as_of",
    )
    return get_versions_as_of(exploded_history, "as_of").selectExpr(
        "as_of", "passport", "entry_date", "start_dttm"
    )


def late_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the stored blacklist history when the middle snapshot is merged last."""
    feed = Feed.of(Inputs(spark, data_dir).blacklist())
    stored_history = _merge_history(feed.without(_get_middle_date(feed)), BLACKLIST)
    before_repair = stored_history.history()
    stored_history.repair(feed)
    differences = compare_histories(before_repair, stored_history.history(), BLACKLIST)
    return differences.selectExpr(
        "passport", "start_dttm", "action", "entry_date", "deleted_flg", _END_AS_TEXT
    )


def terminal_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a terminal's type, city or address, with the old and new values."""
    return find_attribute_changes(Inputs(spark, data_dir).terminals(), TERMINALS)


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files into the fact table, closing earlier versions when an ID is redelivered."""
    warehouse = Warehouse.temporary(spark)
    for batch in _split_backfill_and_latest(
        Feed.of(Inputs(spark, data_dir).transactions())
    ):
        facts.append_versions(warehouse, batch)
    versions = facts.read_versions(warehouse)
    return versions.selectExpr(
        *PAYLOAD_COLUMNS,
        "create_dttm",
        "string(update_dttm) AS update_dttm",
        "fraud_processed",
    )


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transaction files into a table that holds the latest version of each transaction."""
    warehouse = Warehouse.temporary(spark)
    for batch in _split_backfill_and_latest(
        Feed.of(Inputs(spark, data_dir).transactions())
    ):
        facts.upsert_latest(warehouse, batch)
    return facts.read_latest(warehouse)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each redelivered transaction and its previous delivery."""
    return find_corrections(Inputs(spark, data_dir).transactions())
