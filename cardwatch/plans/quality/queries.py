"""Entry points for the data-quality checks."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.grouping import union_all
from cardwatch.operators.history import find_rejected_snapshot_rows
from cardwatch.plans.history.dimensions import BLACKLIST, TERMINALS, build_history
from cardwatch.plans.quality import loads, masters, snapshots
from cardwatch.plans.transactions import get_current_rows
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return audit counts for each daily load: received, rejected and loaded rows, and new or re-sent ids."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        load.replace(
            loads.LOAD_AUDIT, loads.audit_loads(Inputs(spark, data_dir).transactions())
        )
    return warehouse.read(loads.LOAD_AUDIT)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival delays of transactions, which show when a business day can be considered complete."""
    return loads.compute_arrival_delays(Inputs(spark, data_dir).transactions())


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards and terminals that are referenced by transactions but missing from the warehouse."""
    inputs = Inputs(spark, data_dir)
    return loads.find_unknown_cards_and_terminals(
        inputs.transactions(), inputs.read("cards"), Feed.of(inputs.terminals())
    )


def master_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys, duplicate keys and broken references in the card, account and client master tables."""
    return masters.find_integrity_violations(Inputs(spark, data_dir).masters())


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each terminal and blacklist snapshot for null and duplicate keys, and count the keys it would delete."""
    inputs = Inputs(spark, data_dir)
    terminal_results = snapshots.validate_snapshots(
        Feed.of(inputs.terminals()), TERMINALS
    )
    return terminal_results.unionByName(
        snapshots.validate_snapshots(Feed.of(inputs.blacklist()), BLACKLIST)
    )


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminal and blacklist rows rejected from the history tables, with the reason, for upstream correction."""
    inputs = Inputs(spark, data_dir)
    rejects = union_all(
        find_rejected_snapshot_rows(df, dimension).selectExpr(
            "*", f"'{dimension.name}' AS feed"
        )
        for df, dimension in (
            (inputs.terminals(), TERMINALS),
            (inputs.blacklist(), BLACKLIST),
        )
    )
    return rejects.select(
        "feed",
        "file_date",
        "reason",
        "row_count",
        *TERMINALS.schema.names,
        *BLACKLIST.schema.names,
    )


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the terminal history missed because they changed only to or from null."""
    feed = Feed.of(Inputs(spark, data_dir).terminals())
    return snapshots.find_history_drift(
        feed.rows, build_history(feed, TERMINALS), TERMINALS
    )


def delisted_terminal_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions on delisted terminals, to distinguish real closures from gaps in the daily snapshots."""
    inputs = Inputs(spark, data_dir)
    history = build_history(Feed.of(inputs.terminals()), TERMINALS)
    return snapshots.find_delisted_terminal_usage(
        history, get_current_rows(inputs.transactions())
    )
