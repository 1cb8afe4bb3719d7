"""Column-level audit trails of changes between deliveries."""

from pyspark.sql import DataFrame

from cardwatch.functions.expressions import struct_of, window
from cardwatch.operators.grouping import max_row_per_key
from cardwatch.operators.history import Dimension, deduplicate_snapshots
from cardwatch.operators.skew import find_hot_keys
from cardwatch.operators.versions import redelivered
from cardwatch.plans.transactions import NON_KEY_COLUMNS, HAS_ID_AND_DATE


def _with_previous_delivery(
    df: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Add the previous row for the same key as the struct `earlier`, dropping rows that have none.

    The input has one row per key and date, so the number of dates bounds the size of each window partition.
    """
    key_window = window([f"xxhash64({', '.join(keys)})", *keys], ["file_date"])
    previous_row_sql = (
        f"lag({struct_of(['file_date', *columns])}) OVER ({key_window}) AS earlier"
    )
    return df.selectExpr("*", previous_row_sql).filter("earlier IS NOT NULL")


def find_attribute_changes(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per value changed since the last snapshot containing its key, using null-safe comparison."""
    with_previous = _with_previous_delivery(
        deduplicate_snapshots(snapshots, dimension),
        dimension.key_sql,
        dimension.tracked_sql,
    )
    comparisons = ", ".join(
        f"struct('{name}' AS column_name, string(earlier.{column}) AS old_value, string({column}) AS new_value)"
        for name, column in zip(dimension.tracked, dimension.tracked_sql)
    )
    changes = with_previous.selectExpr("*", f"inline(array({comparisons}))").filter(
        "NOT old_value <=> new_value"
    )
    return changes.selectExpr(
        *dimension.key_sql,
        "file_date",
        "column_name",
        "earlier.file_date AS previous_date",
        "old_value",
        "new_value",
    )


def find_corrections(transactions: DataFrame) -> DataFrame:
    """Return each redelivered transaction's changed columns and amount delta relative to its previous delivery."""
    valid_rows = transactions.filter(HAS_ID_AND_DATE)
    [hot_ids] = find_hot_keys(valid_rows, "transaction_id")
    redelivered_rows = redelivered(valid_rows, "transaction_id", hot_ids)
    deduplicated = max_row_per_key(
        redelivered_rows, ["transaction_id", "file_date"], NON_KEY_COLUMNS
    )
    changed_columns_sql = ", ".join(
        f"IF({name} <=> earlier.{name}, NULL, '{name}')" for name in NON_KEY_COLUMNS
    )
    return _with_previous_delivery(
        deduplicated, ["transaction_id"], list(NON_KEY_COLUMNS)
    ).selectExpr(
        "transaction_id",
        "file_date",
        "earlier.file_date AS previous_date",
        f"array_compact(array({changed_columns_sql})) AS changed_columns",
        "CAST(amount - earlier.amount AS DECIMAL(28, 2)) AS amount_change",
    )
