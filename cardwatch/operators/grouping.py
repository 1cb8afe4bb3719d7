"""Aggregations that combine rows map-side before the shuffle, so that a hot key's rows never land in a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.expressions import struct_of


def aggregate_by(
    df: DataFrame, group_exprs: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Group and aggregate, with grouping keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(expr, group_exprs)).agg(*map(expr, agg_exprs))


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Aggregate to one row per key, with optional `agg_exprs`, for joining to a table that is skewed on `key`.

    Spark splits a skewed join only if both sides come directly from a shuffle, but it would reuse a plain aggregate's
    partitioning. Also grouping by the key's hash forces that shuffle without changing the result.
    """
    grouped = aggregate_by(
        df, [f"xxhash64({key}) AS _key_hash", key], "count(*) AS _rows", *agg_exprs
    )
    return grouped.drop("_key_hash", "_rows")


def aggregate_after_join(
    joined: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Group a join result by columns that include the join key, with optional `agg_exprs`.

    Spark would reuse the join's partitioning for the aggregate, leaving a skewed key in one task. Packing the columns
    into a struct forces a separate shuffle, so the skewed join can be split.
    """
    grouped = aggregate_by(
        joined, [f"{struct_of(group_cols)} AS _group"], "count(*) AS _rows", *agg_exprs
    )
    return grouped.selectExpr("_group.*", "*").drop("_group", "_rows")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the maximum row per key, ordered by `columns` with nulls lowest, plus optional `agg_exprs`.

    Spark uses a sort-based aggregate here, with a fast comparison on the key's 8-byte prefix. IDs often share that
    prefix, so the key's hash goes first.
    """
    group_exprs = [f"xxhash64({', '.join(keys)}) AS _key_hash", *keys]
    grouped = aggregate_by(
        df, group_exprs, f"max({struct_of(columns)}) AS _greatest", *agg_exprs
    )
    return grouped.selectExpr("*", "_greatest.*").drop("_key_hash", "_greatest")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    *agg_exprs: str,
) -> DataFrame:
    """Aggregate over several grouping sets in one pass, adding `row_count` and Spark's `grouping_id` of `keys`.

    Spark returns no grand total for empty input. A dummy all-null row, which null-skipping aggregates ignore, forces it.
    """
    dummy_row = df.sparkSession.sql("SELECT false AS _real")
    padded = union_all([df.selectExpr("*", "true AS _real"), dummy_row])
    grouped = padded.groupingSets(
        [list(grouping_set) for grouping_set in grouping_sets], *keys
    )
    totals = grouped.agg(
        *map(
            expr,
            [
                "grouping_id() AS grouping_id",
                "count_if(_real) AS row_count",
                *agg_exprs,
            ],
        )
    )
    return totals.filter(f"row_count > 0 OR grouping_id = {2 ** len(keys) - 1}")
