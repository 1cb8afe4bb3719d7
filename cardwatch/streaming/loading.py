"""Streaming jobs that load the warehouse."""

from datetime import date

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_in, date_literal
from cardwatch.functions.expressions import digest
from cardwatch.operators.grouping import aggregate_by
from cardwatch.plans.cycle.daily import REPORT, DailyCycle
from cardwatch.plans.ingestion.feed_files import TRANSACTION_FILES
from cardwatch.plans.ingestion.inbox import get_first_deliveries
from cardwatch.plans.transactions import (
    EVENT_DATE,
    HAS_ID_AND_DATE,
    PAYLOAD_COLUMNS,
    get_invalid_rows,
)
from cardwatch.schemas import (
    BYTES,
    DATE,
    DELIVERY,
    LONG,
    STAGED_TRANSACTION,
    TEXT,
    make_schema,
)
from cardwatch.sources.feed_names import BLACKLIST, TERMINALS, TRANSACTIONS
from cardwatch.sources.feeds import Feeds, collect_distinct_dates
from cardwatch.storage.scratch import (
    materialize,
    materialize_measuring,
    temporary_scratch_folder,
)
from cardwatch.storage.warehouse import Table
from cardwatch.streaming.jobs import StreamJob
from cardwatch.streaming.landing import COMBINED_FEED, select_feed


class DailyCycleStream(StreamJob):
    """Runs the daily cycle for every incoming date. Each date is scored separately, regardless of batching.

    Late transactions for an earlier date get a separate run. Late snapshot rows, dated on or before the latest date
    in their history table, go to the `overdue` table.
    """

    schema = COMBINED_FEED
    output = REPORT

    def __init__(self, cycle: DailyCycle):
        super().__init__(cycle.warehouse)
        self.cycle = cycle

    def step(self, batch_df: DataFrame, batch_id: str) -> None:
        histories = {BLACKLIST: self.cycle.blacklist, TERMINALS: self.cycle.terminals}
        late_predicates = [
            f"(feed = '{feed}' AND file_date <= {date_literal(last_loaded_date)})"
            for feed, history in histories.items()
            for last_loaded_date in self.warehouse.dates(history.table)[-1:]
        ]
        is_overdue = " OR ".join(["file_date IS NULL", *late_predicates])
        # Every action rescans the whole micro-batch, so materialize the small, frequently used feeds first.
        with temporary_scratch_folder(self.warehouse.spark) as scratch_dir:
            small_feeds_df = batch_df.filter(
                f"feed != '{TRANSACTIONS}' OR file_date IS NULL"
            )
            small_feeds_df, any_overdue = materialize_measuring(
                small_feeds_df, f"bool_or({is_overdue})", scratch_dir
            )
            self.set_overdue_aside(
                small_feeds_df.filter(is_overdue) if any_overdue else None, batch_id
            )
            snapshots = (
                select_feed(small_feeds_df.filter(f"NOT ({is_overdue})"), feed)
                for feed in histories
            )
            self.cycle.catch_up(
                Feeds.of(
                    *snapshots,
                    select_feed(batch_df, TRANSACTIONS).filter("file_date IS NOT NULL"),
                ),
                batch_id,
            )


class FileIngest(StreamJob):
    """Appends each transaction file's valid lines once. Only a path's first delivery is used, even if it is invalid."""

    schema = DELIVERY
    output = TRANSACTION_FILES.rows
    consumed = Table(
        "consumed_inbox_paths", make_schema(file_path=TEXT, delivery_id=LONG)
    )

    def step(self, batch_df: DataFrame, batch_id: str) -> None:
        new_deliveries_df = get_first_deliveries(batch_df).join(
            self.warehouse.read(self.consumed), "file_path", "left_anti"
        )
        with self.warehouse.load() as load:
            load.append(self.consumed, new_deliveries_df)
            TRANSACTION_FILES.parse_into(
                load,
                batch_df.join(load.written(self.consumed), "delivery_id", "left_semi"),
            )


class TransactionDedup(StreamJob):
    """Deduplicates transaction rows so that only new and corrected rows are scored.

    Dates may arrive out of order and span any number of batches. Duplicates are detected however late they arrive.
    """

    schema = STAGED_TRANSACTION
    output = Table(
        "distinct_transactions",
        make_schema(STAGED_TRANSACTION, digest=BYTES, event_date=DATE),
        once_per_date=False,
        partitioned_by="event_date",
    )
    quarantine = Table(
        "distinct_transactions_quarantine",
        make_schema(STAGED_TRANSACTION, reason=TEXT),
        once_per_date=False,
    )

    def step(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in self.warehouse.marks(self.output):
            return
        key_exprs = (
            f"unhex({digest(PAYLOAD_COLUMNS)}) AS digest",
            f"{EVENT_DATE} AS event_date",
        )
        valid_df = batch_df.filter(HAS_ID_AND_DATE)
        new_df = aggregate_by(
            valid_df, PAYLOAD_COLUMNS, "min(file_date) AS file_date"
        ).selectExpr("*", *key_exprs)
        with temporary_scratch_folder(batch_df.sparkSession) as scratch_dir:
            if self.warehouse.loads(self.output):
                new_df = new_df.join(
                    self._passed_before(valid_df.selectExpr(*key_exprs), scratch_dir),
                    "digest",
                    "left_anti",
                )
            with self.warehouse.load(
                collect_distinct_dates(batch_df), [batch_id]
            ) as load:
                rebalanced_df = new_df.hint("rebalance", "event_date")
                load.write_all(
                    {
                        self.output: rebalanced_df,
                        self.quarantine: get_invalid_rows(batch_df),
                    }
                )

    def result(self) -> DataFrame:
        return super().result().drop("digest", "event_date")

    def _passed_before(self, incoming_df: DataFrame, scratch_dir: str) -> DataFrame:
        """Return a small set of stored digests that includes every one repeated in `incoming_df`.

        Only the partitions for incoming event dates are read. Past dates have many stored rows but few incoming ones,
        which are materialized first so that Spark knows their size and can use them to filter the scan. Future
        partitions hold only the few future-dated rows.
        """
        is_past = f"event_date <= {date_literal(max(self.warehouse.dates(self.output), default=date.min))}"
        stored_df = self.warehouse.read(self.output).filter(
            date_in("event_date", collect_distinct_dates(incoming_df, "event_date"))
        )
        late_df = materialize(incoming_df.filter(is_past).select("digest"), scratch_dir)
        duplicates_df = stored_df.filter(is_past).join(late_df, "digest", "left_semi")
        return duplicates_df.unionByName(stored_df.filter(f"NOT {is_past}")).select(
            "digest"
        )
