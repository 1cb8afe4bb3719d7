"""Slowly changing dimension (SCD Type 2) history built from full snapshots.

History is stored as an append-only change log of inserts (I), updates (U) and deletes (D). Validity periods are
derived from the log, so closing a version does not rewrite existing rows. Change detection takes two shuffles
regardless of the number of snapshots.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardwatch.functions.clock import OPEN_END_TIMESTAMP, date_array, load_time
from cardwatch.functions.expressions import digest, quote_identifier, struct_of, window
from cardwatch.operators.grouping import (
    max_row_per_key,
    aggregate_after_join,
    aggregate_by,
)
from cardwatch.schemas import INT, TEXT, make_schema, to_sql_type


@dataclass(frozen=True)
class Dimension:
    """Snapshot schema and change-tracking settings for a dimension.

    Attributes:
        name: The base name for the dimension's tables and views.
        schema: The key columns and the tracked columns.
        keys: The business key columns.
        required: Tracked columns that must be non-null. A row missing any of them only marks its key as present.
        null_safe: Whether a change to or from null counts as a change.
        gapless: Whether each row ends exactly where the key's next row starts. Otherwise a row ends one second before
            the key's next update or deletion, and a tombstone stays open when its key is reinserted.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    null_safe: bool = False
    gapless: bool = False

    def __post_init__(self):
        unknown_columns = {*self.keys, *self.required}.difference(self.schema.names)
        if unknown_columns:
            raise ValueError(f"{self.name} has no columns {sorted(unknown_columns)}")
        if not self.keys or not self.tracked:
            raise ValueError(
                f"{self.name} needs at least one key column and one tracked column"
            )

    @property
    def tracked(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    @property
    def tracked_schema(self) -> StructType:
        return make_schema(
            **{name: self.schema[name].dataType for name in self.tracked}
        )

    @property
    def key_sql(self) -> list[str]:
        return [quote_identifier(name) for name in self.keys]

    @property
    def tracked_sql(self) -> list[str]:
        return [quote_identifier(name) for name in self.tracked]


def _all_not_null(columns: Sequence[str], prefix: str = "") -> str:
    return (
        " AND ".join(
            f"{prefix}{quote_identifier(name)} IS NOT NULL" for name in columns
        )
        or "true"
    )


def deduplicate_snapshots(snapshots_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the greatest row per key and `file_date`, with the row count before deduplication in `listings`."""
    keyed_df = snapshots_df.filter(_all_not_null(dimension.keys))
    return max_row_per_key(
        keyed_df,
        [*dimension.key_sql, "file_date"],
        dimension.tracked_sql,
        "count(*) AS listings",
    )


def find_rejected_snapshot_rows(
    snapshots_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the distinct snapshot rows that cannot become versions, with a `reason` and their `row_count`."""
    has_keys = _all_not_null(dimension.keys)
    has_required = _all_not_null(dimension.required)
    tracked_struct = struct_of(dimension.tracked_sql)
    flagged_df = deduplicate_snapshots(snapshots_df, dimension).filter(
        f"listings > 1 OR NOT ({has_required})"
    )
    retained_df = flagged_df.selectExpr(
        *dimension.key_sql, "file_date", f"{tracked_struct} AS _winner"
    )
    candidates_df = snapshots_df.join(
        retained_df, [*dimension.keys, "file_date"], "left"
    ).filter(f"_winner IS NOT NULL OR NOT ({has_keys})")
    reason = f"CASE WHEN NOT ({has_keys}) THEN 'null_key' WHEN {has_required} THEN 'repeated_key' ELSE 'missing_value' END"
    return aggregate_after_join(
        candidates_df,
        [
            *dimension.key_sql,
            *dimension.tracked_sql,
            "file_date",
            f"{reason} AS reason",
        ],
        f"count(*) - max(IF({has_required} AND {tracked_struct} = _winner, 1, 0)) AS row_count",
    ).filter("row_count > 0")


def find_changes(
    snapshots_df: DataFrame,
    dimension: Dimension,
    dates: Sequence[date],
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Detect changes across the snapshots for `dates`, in ascending order, starting from `initial_state_df`.

    A date without rows is an empty snapshot and deletes every key. Each change has a `file_date`, a `change_type`,
    its values and a `previous` struct. Inserts and updates carry the snapshot's values; deletes carry the last state.
    """
    keys = dimension.key_sql
    dates_expr = date_array(dates)
    values_expr = f"{struct_of(dimension.tracked_sql)} AS _values"
    indexed_df = deduplicate_snapshots(snapshots_df, dimension).selectExpr(
        *keys,
        values_expr,
        f"CAST(array_position({dates_expr}, file_date) AS INT) AS _day",
    )
    if initial_state_df is not None:
        indexed_df = indexed_df.unionByName(
            initial_state_df.selectExpr(*keys, values_expr, "0 AS _day")
        )

    # Most rows match the previous snapshot, so replay only the days on which a key appears, changes or disappears.
    day_window = window(keys, ["_day"])
    compared_df = indexed_df.selectExpr(
        "*",
        f"IF(lag(_day) OVER ({day_window}) = _day - 1, lag(_values) OVER ({day_window}), NULL) AS _before",
        f"lead(_day, 1, {len(dates) + 1}) OVER ({day_window}) > _day + 1 AS _ends",
    )
    has_changed = "_day > 0 AND NOT _values <=> _before"
    events_df = compared_df.filter(f"{has_changed} OR _ends").selectExpr(
        *keys,
        f"""array_compact(array(
            IF({has_changed}, struct(_day AS day, _before AS before, _values AS listed), NULL),
            IF(_ends, struct(_day + 1 AS day, _values AS before, IF(false, _values, NULL) AS listed), NULL)
        )) AS _events""",
    )
    # A key has at most one event per date, which bounds the size of the collected array.
    per_key_df = aggregate_by(
        events_df, keys, "sort_array(flatten(collect_list(_events))) AS _events"
    )
    changes_df = per_key_df.selectExpr(
        *keys, f"explode({_replay_events('_events', dimension)}) AS _change"
    ).filter("_change.day > 0")
    return changes_df.selectExpr(
        f"element_at({dates_expr}, _change.day) AS file_date",
        "_change.type AS change_type",
        *keys,
        "_change.state.*",
        "_change.previous AS previous",
    )


def _replay_events(events_col: str, dimension: Dimension) -> str:
    """Build a SQL expression that folds a key's events into an array of changes.

    A fold is required because an ignored snapshot row leaves the state unchanged, so the next row must be compared
    with the last accepted row rather than its immediate predecessor.
    """
    change_struct_type = to_sql_type(
        make_schema(
            day=INT,
            type=TEXT,
            state=dimension.tracked_schema,
            previous=dimension.tracked_schema,
        )
    )
    current_state = "IF(try_element_at(changes, -1).type != 'D', try_element_at(changes, -1).state, NULL)"
    if dimension.null_safe:
        has_changed = f"event.listed != {current_state}"
    else:
        has_changed = " OR ".join(
            f"event.listed.{column} != {current_state}.{column}"
            for column in dimension.tracked_sql
        )

    # Nothing changed before the first event, so the snapshot row that precedes it is the initial state.
    initial_state = f"{events_col}[0].before"
    initial_changes = f"IF({initial_state} IS NULL, array(), array(struct(0, 'I', {initial_state}, NULL)))"

    def append_change(change_type: str, state: str) -> str:
        change = f"struct(event.day AS day, '{change_type}' AS type, {state} AS state, {current_state} AS previous)"
        return f"concat(changes, array({change}))"

    return f"""aggregate({events_col}, CAST({initial_changes} AS ARRAY<{change_struct_type}>), (changes, event) -> CASE
        WHEN event.listed IS NULL THEN IF({current_state} IS NULL, changes, {append_change("D", current_state)})
        WHEN NOT ({_all_not_null(dimension.required, "event.listed.")}) THEN changes
        WHEN {current_state} IS NULL THEN {append_change("I", "event.listed")}
        WHEN {has_changed} THEN {append_change("U", "event.listed")}
        ELSE changes
    END)"""


def get_latest_state(changes_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest values for each key, excluding deleted keys."""
    latest_df = max_row_per_key(
        changes_df,
        dimension.key_sql,
        ["file_date", "change_type", *dimension.tracked_sql],
    )
    return latest_df.filter("change_type != 'D'").selectExpr(
        *dimension.key_sql, *dimension.tracked_sql
    )


def with_version_id(changes_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add `version_id`, which is unique because a key changes at most once per date."""
    return changes_df.selectExpr(
        "*", f"{digest([*dimension.key_sql, 'file_date'])} AS version_id"
    )


def with_validity_period(changes_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert changes to history rows by adding `deleted_flg`, `start_dttm` and `end_dttm`."""
    date_window = window(dimension.key_sql, ["file_date"])
    next_date = f"lead(file_date) OVER ({date_window})"
    if dimension.gapless:
        end_time = load_time(next_date)
    else:
        # An insert does not close the previous row, and the change after an insert is always an update or a delete.
        closing_date = f"IF(lead(change_type) OVER ({date_window}) = 'I', lead(file_date, 2) OVER ({date_window}), {next_date})"
        end_time = f"{load_time(closing_date)} - INTERVAL 1 SECOND"
    return changes_df.selectExpr(
        "*",
        "IF(change_type = 'D', 1, 0) AS deleted_flg",
        f"{load_time()} AS start_dttm",
        f"coalesce({end_time}, {OPEN_END_TIMESTAMP}) AS end_dttm",
    )


def valid_at(timestamp_expr: str) -> str:
    """Build a SQL predicate that checks whether a timestamp is within a row's validity period (end exclusive)."""
    return f"start_dttm <= {timestamp_expr} AND {timestamp_expr} < end_dttm"


def get_versions_as_of(history_df: DataFrame, timestamp_expr: str) -> DataFrame:
    """Return the versions valid as of a SQL timestamp expression, excluding tombstones."""
    return history_df.filter(f"deleted_flg = 0 AND {valid_at(timestamp_expr)}")


def compare_histories(
    old_df: DataFrame, new_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows that were `added`, `removed` or `changed`, matched on key and `start_dttm`."""
    version_keys = [*dimension.key_sql, "start_dttm"]
    values_struct = struct_of([*dimension.tracked_sql, "deleted_flg", "end_dttm"])
    joined_df = old_df.selectExpr(*version_keys, f"{values_struct} AS _old").join(
        new_df.selectExpr(*version_keys, f"{values_struct} AS _new"),
        [*dimension.keys, "start_dttm"],
        "full",
    )
    diff_df = joined_df.filter("NOT _old <=> _new").selectExpr(
        *version_keys,
        "CASE WHEN _old IS NULL THEN 'added' WHEN _new IS NULL THEN 'removed' ELSE 'changed' END AS action",
        "coalesce(_new, _old) AS _shown",
    )
    return diff_df.selectExpr(*version_keys, "action", "_shown.*")
