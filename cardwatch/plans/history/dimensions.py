"""The bank's snapshot dimensions and their stored SCD Type 2 histories."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from cardwatch.functions.clock import OPEN_END_TIMESTAMP
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.operators.history import (
    Dimension,
    find_changes,
    get_latest_state,
    find_rejected_snapshot_rows,
    with_validity_period,
    with_version_id,
)
from cardwatch.schemas import BLACKLIST_ENTRY, DATE, LONG, TERMINAL, TEXT, make_schema
from cardwatch.sources.feeds import Feed
from cardwatch.storage.warehouse import Table, Warehouse

TERMINALS = Dimension("terminals", TERMINAL, keys=("terminal_id",))
BLACKLIST = Dimension(
    "passport_blacklist", BLACKLIST_ENTRY, keys=("passport",), required=("entry_date",)
)
GAPLESS_TERMINALS = replace(
    TERMINALS, name="terminals_gapless", null_safe=True, gapless=True
)
FLEET = Dimension(
    "terminal_fleet",
    make_schema(terminal_city=TEXT, terminal_type=TEXT, terminal_count=LONG),
    keys=("terminal_city", "terminal_type"),
)


def build_fleet_snapshots(terminal_snapshots: DataFrame) -> DataFrame:
    """Count each day's terminals per city and type."""
    valid_rows = terminal_snapshots.filter(
        "terminal_city IS NOT NULL AND terminal_type IS NOT NULL"
    )
    return aggregate_by(
        valid_rows,
        [*FLEET.keys, "file_date"],
        "count(DISTINCT terminal_id) AS terminal_count",
    )


def build_history(feed: Feed, dimension: Dimension) -> DataFrame:
    """Build the full history from all snapshots without storing it."""
    return with_validity_period(
        find_changes(feed.rows, dimension, feed.dates), dimension
    )


class StoredHistory:
    """A dimension's history in a warehouse: a change log and a quarantine table for rejected snapshot rows."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.warehouse = warehouse
        self.dimension = dimension
        self.table = Table(
            f"{dimension.name}_hist",
            make_schema(
                dimension.schema,
                file_date=DATE,
                change_type=TEXT,
                previous=dimension.tracked_schema,
                version_id=TEXT,
            ),
        )
        self.quarantine = Table(
            f"{dimension.name}_quarantine",
            make_schema(dimension.schema, file_date=DATE, reason=TEXT, row_count=LONG),
        )

    def merge(self, feed: Feed, marks: Collection[str] = ()) -> None:
        """Atomically merge the snapshots that are not yet in the history, in date order."""
        merged_dates = self.warehouse.dates(self.table)
        pending = feed.without(merged_dates)
        if not pending.dates:
            return
        if merged_dates and pending.dates[0] < merged_dates[-1]:
            raise ValueError(
                f"{self.table.name} is already at {merged_dates[-1]}; use repair() to add {pending.dates[0]}"
            )
        latest_state = (
            get_latest_state(self.changes(), self.dimension) if merged_dates else None
        )
        with self.warehouse.load(pending.dates, marks) as load:
            load.write_all(
                {
                    self.table: self._changes_in(pending, latest_state),
                    self.quarantine: self._unused_rows(pending),
                }
            )

    def repair(self, feed: Feed) -> None:
        """Merge late-arriving snapshots as if they had arrived in order. The feed must include all later ones too."""
        if late_dates := feed.without(self.warehouse.dates(self.table)).dates:
            self.restate(feed.on(day for day in feed.dates if day >= late_dates[0]))

    def restate(self, feed: Feed, marks: Collection[str] = ()) -> None:
        """Rebuild the history from the feed's first date onward, preserving earlier changes.

        The history omits unchanged rows, which a late or newly completed snapshot can turn into changes, so the feed
        must include all later snapshots too. If the history ends before the feed starts, this is a regular merge.
        """
        merged_dates = self.warehouse.dates(self.table)
        prior_dates = [day for day in merged_dates if day < feed.dates[0]]
        if prior_dates == merged_dates:
            self.merge(feed, marks)
            return
        if missing_dates := sorted(
            set(merged_dates).difference(prior_dates, feed.dates)
        ):
            raise ValueError(
                f"repairing {self.table.name} needs the snapshots of {', '.join(map(str, missing_dates))}"
            )
        prior_changes, prior_rejects = (
            self.warehouse.read(table, prior_dates)
            for table in (self.table, self.quarantine)
        )
        restated = {
            self.table: union_all(
                [
                    prior_changes,
                    self._changes_in(
                        feed, get_latest_state(prior_changes, self.dimension)
                    ),
                ]
            ),
            self.quarantine: union_all([prior_rejects, self._unused_rows(feed)]),
        }
        with self.warehouse.load([*prior_dates, *feed.dates], marks) as load:
            load.write_all(replace=restated)

    def changes(self) -> DataFrame:
        return self.warehouse.read(self.table)

    def history(self) -> DataFrame:
        """Return all versions and tombstones with their validity periods."""
        return with_validity_period(self.changes(), self.dimension)

    def current(self) -> DataFrame:
        """Return the active versions as of the latest snapshot."""
        return self.history().filter(
            f"deleted_flg = 0 AND end_dttm = {OPEN_END_TIMESTAMP}"
        )

    def for_readers(self, history: DataFrame) -> DataFrame:
        """Select the history columns exposed to downstream consumers."""
        return history.select(
            "version_id",
            *self.dimension.schema.names,
            "deleted_flg",
            "start_dttm",
            "end_dttm",
        )

    def publish_view(self) -> DataFrame:
        """Publish the current state as the view `v_<dimension>`, and return it."""
        current = self.for_readers(self.current())
        current.createOrReplaceTempView(f"v_{self.dimension.name}")
        return current

    def _changes_in(self, feed: Feed, latest_state: DataFrame | None) -> DataFrame:
        return with_version_id(
            find_changes(feed.rows, self.dimension, feed.dates, latest_state),
            self.dimension,
        )

    def _unused_rows(self, feed: Feed) -> DataFrame:
        return find_rejected_snapshot_rows(feed.rows, self.dimension)
