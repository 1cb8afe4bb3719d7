"""Exact, skew-tolerant window calculations over each key's rows in time order.

A standard window sends all rows of a key to one task. Here a hot key's timeline is split into slices that are
processed independently, and only a few rows per slice are regrouped to carry state across slice boundaries. Other
keys use a standard window, and the extra stages are omitted from the plan when there are no hot keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.clock import time_bucket_index
from cardwatch.functions.expressions import struct_of, window
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.storage.scratch import materialize


@dataclass(frozen=True)
class SliceConfig:
    """Settings for splitting the timelines of hot keys into slices.

    Attributes:
        hot: A SQL predicate that is true for all rows of a hot key and false for all others.
        width: The duration of a slice.
        bursty: Whether many rows of a key may share a timestamp or slice, making fixed-width slices ineffective.
    """

    hot: str
    width: timedelta
    bursty: bool = False


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `keys` and ordered by the non-null `time` column, then by `ties`, nulls first."""

    keys: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()
    slicing: SliceConfig | None = None

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)


@dataclass(frozen=True)
class LookBack:
    """Window metrics over the current row and at most `depth` preceding rows.

    Attributes:
        depth: The maximum number of preceding rows that the metrics read.
        measures: SQL expressions by output column, with a `{window}` placeholder for the window specification.
        lane: Additional partition columns for the window.
        still_needed: A predicate for the rows needed by later steps or the result. Other rows may be dropped early. It
            applies only to unsliced timelines, so it may use metrics that look back further than `depth`.
    """

    depth: int
    measures: Mapping[str, str]
    lane: tuple[str, ...] = ()
    still_needed: str | None = None

    def over(self, window_spec: str) -> dict[str, str]:
        return {
            name: sql.replace("{window}", window_spec)
            for name, sql in self.measures.items()
        }


def with_look_back_metrics(
    df: DataFrame,
    timeline: Timeline,
    steps: Sequence[LookBack],
    keep: str | None = None,
) -> DataFrame:
    """Add each step's metrics in order, so that later steps can use earlier ones, and filter by `keep`.

    All steps share one shuffle. Rows near a slice boundary are then recomputed together with the rows across that
    boundary. Rows already known to fail `keep` are filtered out before this second shuffle.
    """
    if timeline.slicing is None:
        metrics_df = _compute_slice_metrics(df, timeline, steps)
    elif keep is None:
        is_hot = timeline.slicing.hot
        cold_df = _compute_slice_metrics(
            df.filter(f"NOT ({is_hot})"), replace(timeline, slicing=None), steps
        )
        hot_df = _compute_slice_metrics(
            _with_slice(df.filter(is_hot), timeline), timeline, steps
        )
        metrics_df = union_all(
            [cold_df, _recompute_boundary_rows(hot_df, timeline, steps)]
        )
    else:
        sliced_df = _compute_slice_metrics(_with_slice(df, timeline), timeline, steps)
        metrics_df = _recompute_boundary_rows(
            sliced_df.filter(f"_seam_{len(steps) - 1} OR ({keep})"), timeline, steps
        )
    metric_columns = [name for step in steps for name in step.measures]
    return metrics_df.filter(keep or "true").selectExpr(*df.columns, *metric_columns)


def _with_slice(
    df: DataFrame, timeline: Timeline, read_twice: bool = False
) -> DataFrame:
    """Add `_slice`, which is non-decreasing along a hot key's timeline and null for other keys."""
    is_hot = timeline.slicing.hot
    if not timeline.slicing.bursty:
        time_bucket = time_bucket_index(timeline.time, timeline.slicing.width)
        return df.selectExpr("*", f"IF({is_hot}, {time_bucket}, NULL) AS _slice")
    # The full sort key splits rows that share a timestamp, and the source partition ID splits even exact duplicates.
    ranged_df = (
        df.filter(is_hot)
        .selectExpr("*", "spark_partition_id() AS _source")
        .repartitionByRange(*timeline.keys, *timeline.order, "_source")
        .selectExpr(*df.columns, "spark_partition_id() AS _slice")
    )
    # Range boundaries are sampled, so two reads are consistent only if the rows are materialized.
    return union_all(
        [
            materialize(ranged_df) if read_twice else ranged_df,
            df.filter(f"NOT ({is_hot})"),
        ]
    )


def repartition_for_window(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Repartition by key, and return the DataFrame and its window keys, prefixed with a hash for faster sorting."""
    # Hashes do not compress, so recompute the hash after the shuffle instead of including it in the shuffle data.
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    return df.repartition(key_hash).withColumn("_group", key_hash), ["_group", *keys]


def _compute_slice_metrics(
    df: DataFrame, timeline: Timeline, steps: Sequence[LookBack]
) -> DataFrame:
    """Compute metrics within each slice, ignoring earlier slices."""
    is_sliced = timeline.slicing is not None
    df, keys = repartition_for_window(
        df, [*timeline.keys, "_slice"] if is_sliced else timeline.keys
    )
    for step_index, step in enumerate(steps):
        # The first step assigns `_copy`, a tiebreaker that keeps exact duplicates in a stable order in later sorts.
        window_spec = window(
            [*keys, *step.lane],
            [*timeline.order, "_copy"] if step_index else timeline.order,
        )
        columns = step.over(window_spec)
        if step_index == 0:
            columns["_copy"] = f"row_number() OVER ({window_spec})"
        if is_sliced:
            columns |= _build_boundary_flags(step_index, step.depth, window_spec)
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in columns.items()))
        if step.still_needed:
            df = df.filter(
                f"_slice IS NOT NULL OR ({step.still_needed})"
                if is_sliced
                else step.still_needed
            )
    return df


def _build_boundary_flags(
    step_index: int, depth: int, window_spec: str
) -> dict[str, str]:
    """Build flags for rows that may depend on an earlier slice (`_unsettled_*`) and all rows they read (`_seam_*`)."""
    needs_recompute = f"row_number() OVER ({window_spec}) <= {depth}"
    is_boundary = (
        f"{needs_recompute} OR lead(_slice, {depth}) OVER ({window_spec}) IS NULL"
    )
    if step_index:
        prior_flag_prefix = f"max(_unsettled_{step_index - 1}) OVER ({window_spec} ROWS BETWEEN {depth} PRECEDING AND"
        needs_recompute += f" OR {prior_flag_prefix} CURRENT ROW)"
        is_boundary += (
            f" OR {prior_flag_prefix} {depth} FOLLOWING) OR _seam_{step_index - 1}"
        )
    return {
        f"_unsettled_{step_index}": f"_slice IS NOT NULL AND ({needs_recompute})",
        f"_seam_{step_index}": f"_slice IS NOT NULL AND ({is_boundary})",
    }


def _recompute_boundary_rows(
    df: DataFrame, timeline: Timeline, steps: Sequence[LookBack]
) -> DataFrame:
    """Co-locate each key's boundary rows and recompute the metrics that may depend on an earlier slice.

    Other rows pass through unchanged. They are spread into groups of about one row, so sorts compare only the hash.
    """
    df = df.selectExpr(
        "*", f"IF(_seam_{len(steps) - 1}, NULL, xxhash64(_slice, _copy)) AS _interior"
    )
    df, keys = repartition_for_window(df, [*timeline.keys, "_interior"])
    for step_index, step in enumerate(steps):
        metrics = step.over(
            window([*keys, *step.lane], ["_slice", *timeline.order, "_copy"])
        )
        recomputed = {
            name: expr(f"IF(_unsettled_{step_index}, {sql}, {name})")
            for name, sql in metrics.items()
        }
        df = df.withColumns(recomputed)
    return df


def with_next_match(
    df: DataFrame,
    timeline: Timeline,
    condition: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the first row at or after each row that satisfies `condition`, with unbounded lookahead.

    `output_col` is a struct of the timeline's order columns and `columns`, or null if there is no match.
    """
    descending_order = [f"{column} DESC" for column in timeline.order]
    marked_df = df.selectExpr(
        "*",
        f"IF({condition}, {struct_of([*timeline.order, *columns])}, NULL) AS _match",
    )
    keys = list(timeline.keys)
    if timeline.slicing:
        # Add one sentinel row per slice, with a null timestamp, that holds the earliest match in any later slice.
        marked_df = _with_slice(marked_df, timeline, read_twice=True)
        first_matches_df = aggregate_by(
            marked_df.filter("_slice IS NOT NULL"),
            [*keys, "_slice"],
            "min(_match) AS _match",
        )
        later_slices = f"{window(keys, ['_slice DESC'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        marked_df = union_all(
            [
                marked_df,
                first_matches_df.withColumn(
                    "_match", expr(f"min(_match) OVER ({later_slices})")
                ),
            ]
        )
        keys.append("_slice")
        descending_order[0] += " NULLS FIRST"
    marked_df, keys = repartition_for_window(marked_df, keys)
    next_match = f"last(_match, true) OVER ({window(keys, descending_order)} ROWS UNBOUNDED PRECEDING) AS {output_col}"
    return marked_df.selectExpr(*df.columns, next_match).filter(
        f"{timeline.time} IS NOT NULL"
    )
