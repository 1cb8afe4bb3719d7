"""Checks on snapshots, before and after they are merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.clock import date_array, load_time
from cardwatch.functions.expressions import sum_amount_if, struct_of, window
from cardwatch.operators.grouping import aggregate_by
from cardwatch.operators.history import (
    Dimension,
    get_versions_as_of,
    deduplicate_snapshots,
)
from cardwatch.plans.transactions import EVENT_DATE
from cardwatch.sources.feeds import Feed


def validate_snapshots(feed: Feed, dimension: Dimension) -> DataFrame:
    """Count each snapshot's null, duplicate and conflicting keys, and the keys dropped since the previous snapshot."""
    keys = dimension.key_sql
    snapshot_dates = date_array(feed.dates)
    distinct_rows = aggregate_by(
        feed.rows, [*keys, *dimension.tracked_sql, "file_date"], "count(*) AS copies"
    )
    key_stats = aggregate_by(
        distinct_rows,
        [*keys, "file_date"],
        "sum(copies) AS rows",
        "count(*) AS variants",
    ).selectExpr(
        "*",
        " AND ".join(f"{key} IS NOT NULL" for key in keys) + " AS keyed",
        f"get({snapshot_dates}, CAST(array_position({snapshot_dates}, file_date) AS INT)) AS next_snapshot",
        f"lead(file_date) OVER ({window(keys, ['file_date'])}) AS next_listing",
    )
    # If a key is missing from the next snapshot, emit a zero-count entry for that snapshot.
    entries = key_stats.selectExpr(
        "keyed",
        """inline(array(
            struct(file_date, rows, variants),
            struct(IF(keyed, nullif(next_snapshot, next_listing), NULL) AS file_date, 0L AS rows, 0L AS variants)
        ))""",
    )
    counts = aggregate_by(
        entries.filter("file_date IS NOT NULL"),
        [f"'{dimension.name}' AS feed", "file_date"],
        "sum(rows) AS row_count",
        "sum(IF(keyed, 0, rows)) AS null_key_rows",
        "count_if(keyed AND rows > 0) AS key_count",
        "count_if(keyed AND rows > 1) AS repeated_keys",
        "count_if(keyed AND variants > 1) AS conflicting_keys",
        "count_if(rows = 0) AS dropped_keys",
    )
    return counts.withColumn("passed", expr("null_key_rows = 0 AND repeated_keys = 0"))


def find_history_drift(
    snapshots: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the snapshot values that differ from the history version in effect right after the snapshot was merged."""
    versions = history.selectExpr(
        *dimension.key_sql,
        f"{struct_of(dimension.tracked_sql)} AS kept",
        "deleted_flg",
        "start_dttm",
        "end_dttm",
    )
    joined_df = get_versions_as_of(
        deduplicate_snapshots(snapshots, dimension).join(
            versions, list(dimension.keys)
        ),
        load_time(),
    )
    comparisons = ", ".join(
        f"struct('{name}' AS column_name, string({column}) AS snapshot_value, string(kept.{column}) AS history_value)"
        for name, column in zip(dimension.tracked, dimension.tracked_sql)
    )
    unpivoted_df = joined_df.selectExpr(
        "file_date", *dimension.key_sql, f"inline(array({comparisons}))", "start_dttm"
    )
    return unpivoted_df.filter("NOT snapshot_value <=> history_value")


def find_delisted_terminal_usage(
    terminals_history: DataFrame, current_transactions: DataFrame
) -> DataFrame:
    """Return each terminal deletion with its relisting date, if any, and totals for the transactions in between.

    A closed terminal has no such transactions. Any activity indicates a gap in the snapshots, during which the
    two-city rule had no city for the terminal.
    """
    relisted_on_expr = f"lead(file_date) OVER ({window(['terminal_id'], ['file_date'])}) AS relisted_on"
    delisted_periods = terminals_history.selectExpr(
        "*", "file_date AS delisted_on", relisted_on_expr
    ).filter("deleted_flg = 1")
    daily_usage = aggregate_by(
        current_transactions,
        ["terminal", f"{EVENT_DATE} AS event_date"],
        "count(*) AS operations",
        "sum(amount) AS amount",
        "max(transaction_date) AS last_used_at",
    )
    join_condition = "terminal = terminal_id AND event_date >= delisted_on AND (event_date < relisted_on) IS NOT FALSE"
    return aggregate_by(
        delisted_periods.join(daily_usage, expr(join_condition), "left"),
        ["terminal_id", "terminal_city", "delisted_on", "relisted_on"],
        "coalesce(sum(operations), 0) AS operation_count",
        f"{sum_amount_if('amount')} AS amount_sum",
        "max(last_used_at) AS last_used_at",
    )
