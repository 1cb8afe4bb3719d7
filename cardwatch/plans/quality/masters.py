"""Key and referential integrity checks for the master tables."""

from pyspark.sql import DataFrame

from cardwatch.operators.grouping import (
    aggregate_for_skew_join,
    aggregate_by,
    union_all,
)
from cardwatch.sources.feeds import Masters


def find_integrity_violations(masters: Masters) -> DataFrame:
    """Return null keys, duplicate keys and broken references in the three master tables, with affected row counts."""
    cards, accounts, clients = masters
    return union_all(
        [
            _find_table_violations(
                "cards", cards, "card_num", parent_keys=accounts.select("account")
            ),
            _find_table_violations(
                "accounts",
                accounts,
                "account",
                parent_keys=clients.selectExpr("client_id AS client"),
                used_keys=cards.select("account"),
            ),
            _find_table_violations(
                "bank_clients",
                clients,
                "client_id",
                used_keys=accounts.selectExpr("client AS client_id"),
            ),
        ]
    )


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame | None, flag_col: str
) -> DataFrame:
    """Add a flag that is null for rows with no match in `lookup_df`, whose only column is the join key."""
    if lookup_df is None:
        return df.selectExpr("*", f"true AS {flag_col}")
    return df.join(
        aggregate_for_skew_join(lookup_df, *lookup_df.columns).selectExpr(
            "*", f"true AS {flag_col}"
        ),
        lookup_df.columns,
        "left",
    )


def _find_table_violations(
    table_name: str,
    df: DataFrame,
    key: str,
    parent_keys: DataFrame | None = None,
    used_keys: DataFrame | None = None,
) -> DataFrame:
    distinct_rows = _with_match_flag(
        aggregate_by(df, df.columns, "count(*) AS copies"), parent_keys, "has_parent"
    )
    key_stats = aggregate_by(
        distinct_rows,
        [key],
        "sum(copies) AS rows",
        "count(*) AS variants",
        "sum(IF(has_parent, 0, copies)) AS orphans",
    )
    violations_expr = f"""IF({key} IS NULL, map('null_key', rows), map(
        'repeated_row', IF(rows > 1 AND variants = 1, rows, 0),
        'conflicting_key', IF(variants > 1, rows, 0),
        'missing_parent', orphans,
        'unreferenced', IF(is_used, 0, rows)
    ))"""
    return (
        _with_match_flag(key_stats, used_keys, "is_used")
        .selectExpr(key, f"explode({violations_expr}) AS (problem, row_count)")
        .filter("row_count > 0")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "problem",
            f"{key} AS key_value",
            "row_count",
        )
    )
