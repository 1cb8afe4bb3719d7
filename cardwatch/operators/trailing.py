"""Exact, skew-tolerant rolling sums over trailing time windows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from cardwatch.functions.clock import MICROSECOND, SECOND, time_bucket_index
from cardwatch.functions.expressions import struct_of, window
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.operators.timelines import SliceConfig, Timeline, repartition_for_window
from cardwatch.storage.scratch import materialize

MIN_LANES = 60


@dataclass(frozen=True)
class RollingSum:
    """The sum of a non-null `value` over a trailing `period` of whole seconds, with both bounds inclusive."""

    value: str
    period: timedelta


def with_rolling_sums(
    df: DataFrame, timeline: Timeline, sums: Mapping[str, RollingSum]
) -> DataFrame:
    """Add rolling sums at a per-row cost that is independent of the number of rows in the window.

    A hot key's slices are assigned round-robin to sub-partitions (lanes), in a cycle that divides every period. Both
    bounds of a row's window then fall in its own lane, and other lanes contribute only pre-aggregated whole slices.
    """
    if timeline.slicing and timeline.slicing.bursty:
        return _with_rolling_sums_by_timestamp(df, timeline, sums)
    value_exprs = [f"{spec.value} AS _{name}" for name, spec in sums.items()]
    values_df = df.selectExpr(
        "*", f"{time_bucket_index(timeline.time, MICROSECOND)} AS _micros", *value_exprs
    )
    keys = list(timeline.keys)
    if timeline.slicing:
        width_micros, num_lanes = _choose_lane_layout(
            [spec.period for spec in sums.values()], timeline.slicing.width
        )
        values_df = values_df.selectExpr(
            "*",
            f"IF({timeline.slicing.hot}, (_micros div {width_micros}) % {num_lanes}, NULL) AS _lane",
        )
        values_df = union_all(
            [values_df, _compute_cross_lane_sums(values_df, keys, sums, width_micros)]
        )
        keys.append("_lane")
    values_df, keys = repartition_for_window(values_df, keys)
    sum_exprs = {
        name: _rolling_sum_expr(f"_{name}", keys, spec.period)
        for name, spec in sums.items()
    }
    if timeline.slicing:
        cross_lane_sums = f"last(_others, true) OVER ({window(keys, ['_micros'])})"
        sum_exprs = {
            name: f"{lane_sum} + coalesce(({cross_lane_sums}).{name}, 0)"
            for name, lane_sum in sum_exprs.items()
        }
    result_df = values_df.selectExpr(
        *df.columns, *(f"{sql} AS {name}" for name, sql in sum_exprs.items())
    )
    return result_df.filter(f"{timeline.time} IS NOT NULL")


def _with_rolling_sums_by_timestamp(
    df: DataFrame, timeline: Timeline, sums: Mapping[str, RollingSum]
) -> DataFrame:
    """Compute a hot key's sums once per timestamp and join them back, since its rows at one timestamp share them."""
    is_hot = timeline.slicing.hot
    group_keys = [*timeline.keys, timeline.time]
    join_key_expr = f"{struct_of(group_keys)} AS _instant"
    hot_df = materialize(df.filter(is_hot)).selectExpr("*", join_key_expr)
    per_timestamp_df = with_rolling_sums(
        aggregate_by(
            hot_df,
            group_keys,
            *(f"sum({spec.value}) AS _own_{name}" for name, spec in sums.items()),
        ),
        replace(timeline, slicing=SliceConfig(is_hot, SECOND)),
        {name: replace(spec, value=f"_own_{name}") for name, spec in sums.items()},
    ).selectExpr(join_key_expr, *sums)
    [hot_timestamps] = find_hot_keys(hot_df, "_instant")
    hot_sums_df = salted_join(
        hot_df,
        per_timestamp_df,
        "_instant",
        hot_timestamps,
        spread_by=", ".join(timeline.order),
    )
    cold_sums_df = with_rolling_sums(
        df.filter(f"NOT ({is_hot})"), replace(timeline, slicing=None), sums
    )
    return union_all([cold_sums_df, hot_sums_df.drop("_instant")])


def _choose_lane_layout(
    periods: Sequence[timedelta], max_width: timedelta
) -> tuple[int, int]:
    """Choose a slice width, in microseconds, and a number of lanes whose product divides all periods."""
    cycle_seconds = math.gcd(*(period // SECOND for period in periods))
    max_seconds = max(1, min(max_width // SECOND, cycle_seconds // MIN_LANES))
    width_seconds = next(
        width for width in range(max_seconds, 0, -1) if cycle_seconds % width == 0
    )
    return width_seconds * SECOND // MICROSECOND, cycle_seconds // width_seconds


def _rolling_sum_expr(value: str, keys: Sequence[str], period: timedelta) -> str:
    """Build a rolling sum as the difference of two cumulative sums, because Spark recomputes sliding frames per row."""
    frame_prefix = f"{window(keys, ['_micros'])} RANGE BETWEEN UNBOUNDED PRECEDING AND"
    expired_sum = (
        f"sum({value}) OVER ({frame_prefix} {period // MICROSECOND + 1} PRECEDING)"
    )
    return (
        f"(sum({value}) OVER ({frame_prefix} CURRENT ROW) - coalesce({expired_sum}, 0))"
    )


def _compute_cross_lane_sums(
    values_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, RollingSum],
    width_micros: int,
) -> DataFrame:
    """Return one row at the start of each hot slice with the other lanes' contribution to its rolling sums."""
    slice_totals_df = aggregate_by(
        values_df.filter("_lane IS NOT NULL"),
        [*keys, "_lane", f"_micros - _micros % {width_micros} AS _micros"],
        *(f"sum(_{name}) AS _{name}" for name in sums),
    )
    cross_lane_sums = struct_of(
        f"{_rolling_sum_expr(f'_{name}', keys, spec.period)} - {_rolling_sum_expr(f'_{name}', [*keys, '_lane'], spec.period)}"
        f" AS {name}"
        for name, spec in sums.items()
    )
    return slice_totals_df.selectExpr(
        *keys, "_lane", "_micros", f"{cross_lane_sums} AS _others"
    )
