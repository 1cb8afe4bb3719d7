"""Streaming event-time aggregations that allow rows to arrive up to two days late."""

from abc import abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame

from cardwatch.functions.clock import (
    date_in,
    date_literal,
    interval,
    load_time,
    time_bucket_index,
    period_start,
)
from cardwatch.functions.expressions import sum_amount_if, window
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.plans.transactions import DECLINED, SUCCEEDED
from cardwatch.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    MONEY_TOTAL,
    STAGED_TRANSACTION,
    TEXT,
    TIME,
    make_schema,
)
from cardwatch.sources.feeds import Feed
from cardwatch.storage.warehouse import Table
from cardwatch.streaming.jobs import (
    QUARANTINED_ROW,
    DatedStreamJob,
    split_valid_and_quarantined,
)

MAX_DAYS_LATE = 2
_STEP_COLUMNS = make_schema(settled=BOOLEAN, file_date=DATE)


class WatermarkedAggregate(DatedStreamJob):
    """Writes provisional results immediately and flags them as final (`settled`) once late data cannot change them.

    Each micro-batch writes the results that were not already final, tagged with its last `file_date`. The full result
    is the final rows from all batches plus the provisional rows from the latest batch.
    """

    schema = STAGED_TRANSACTION
    key: ClassVar[str]
    set_aside: ClassVar[Table]

    @abstractmethod
    def aggregate(self, df: DataFrame, watermark: str) -> DataFrame:
        """Return the results that were not already final, with a `settled` flag. No later row predates `watermark`."""

    def carried_over(self, df: DataFrame, watermark: str) -> dict[Table, DataFrame]:
        """Return any state the next micro-batch needs in addition to the provisional results."""
        return {}

    def advance(self, feed: Feed) -> None:
        valid_df, quarantined_df = split_valid_and_quarantined(
            feed.rows, self.key, MAX_DAYS_LATE
        )
        last_date = date_literal(feed.dates[-1])
        watermark = self.horizon_after(last_date)
        with self.warehouse.load(feed.dates) as load:
            load.write_all(
                append={
                    self.output: self.aggregate(valid_df, watermark).selectExpr(
                        "*", f"{last_date} AS file_date"
                    ),
                    self.set_aside: quarantined_df,
                },
                replace=self.carried_over(valid_df, watermark),
            )

    def result(self) -> DataFrame:
        is_latest_batch = date_in("file_date", self.warehouse.dates(self.output)[-1:])
        return (
            super()
            .result()
            .filter(f"settled OR {is_latest_batch}")
            .drop(*_STEP_COLUMNS.names)
        )

    @staticmethod
    def horizon_after(file_date: str) -> str:
        """Return the watermark expression: the earliest event time accepted from any file after `file_date`."""
        return f"({load_time(file_date)} - INTERVAL {MAX_DAYS_LATE} DAYS)"


class CardSessions(WatermarkedAggregate):
    """Sessionizes each card's transactions, splitting on gaps over 20 minutes. A late row can merge two sessions."""

    gap = timedelta(minutes=20)
    key = "card_num"
    output = Table(
        "card_sessions",
        make_schema(
            _STEP_COLUMNS,
            card_num=TEXT,
            started_at=TIME,
            ended_at=TIME,
            operation_count=LONG,
            decline_count=LONG,
            success_amount=MONEY_TOTAL,
        ),
    )
    set_aside = Table("card_sessions_set_aside", QUARANTINED_ROW)

    def aggregate(self, df: DataFrame, watermark: str) -> DataFrame:
        # A card's rows in the same gap-sized time bucket always share a session. Pre-aggregating them limits skew:
        # even a hot card contributes only one row per bucket to the window below.
        partial_sessions_df = aggregate_by(
            df,
            [
                "card_num",
                f"{time_bucket_index('transaction_date', self.gap)} AS period",
            ],
            "min(transaction_date) AS started_at",
            "max(transaction_date) AS ended_at",
            "count(*) AS operation_count",
            f"count_if({DECLINED}) AS decline_count",
            f"{sum_amount_if('amount', SUCCEEDED)} AS success_amount",
        )
        open_sessions_df = self.warehouse.read(
            self.output, self.warehouse.dates(self.output)[-1:]
        ).filter("NOT settled")
        card_window = window(["card_num"], ["started_at"])
        session_expiry = f"max(ended_at) OVER ({card_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {interval(self.gap)}"
        sessionized_df = (
            union_all([partial_sessions_df, open_sessions_df])
            .selectExpr(
                "*", f"IF(started_at <= {session_expiry}, NULL, started_at) AS opens"
            )
            .selectExpr("*", f"max(opens) OVER ({card_window}) AS session")
        )
        return aggregate_by(
            sessionized_df,
            ["card_num", "session AS started_at"],
            "max(ended_at) AS ended_at",
            "sum(operation_count) AS operation_count",
            "sum(decline_count) AS decline_count",
            "sum(success_amount) AS success_amount",
            f"max(ended_at) + {interval(self.gap)} < {watermark} AS settled",
        )


class TerminalDeclines(WatermarkedAggregate):
    """Finds 10-minute windows, sliding every 5 minutes, in which a terminal declined at least three distinct cards."""

    slide = timedelta(minutes=5)
    min_declined_cards = 3
    key = "terminal"
    output = Table(
        "terminal_declines",
        make_schema(
            _STEP_COLUMNS,
            terminal=TEXT,
            period_start=TIME,
            operation_count=LONG,
            decline_count=LONG,
            declined_cards=LONG,
        ),
    )
    context = Table(
        "terminal_declines_context",
        make_schema(
            terminal=TEXT, transaction_date=TIME, card_num=TEXT, oper_result=TEXT
        ),
    )
    set_aside = Table("terminal_declines_set_aside", QUARANTINED_ROW)

    def aggregate(self, df: DataFrame, watermark: str) -> DataFrame:
        # There are about as many windows as rows, so use the declines alone to find the few that need a full count.
        bucketed_df = self._with_context(df).selectExpr(
            "*", f"{time_bucket_index('transaction_date', self.slide)} AS slot"
        )
        flagged_windows_df = aggregate_by(
            bucketed_df.filter(DECLINED).selectExpr(
                "*", "explode(array(slot - 1, slot)) AS period"
            ),
            ["terminal", "period"],
            "count(*) AS decline_count",
            "count(DISTINCT card_num) AS declined_cards",
        ).filter(f"declined_cards >= {self.min_declined_cards}")
        window_buckets_df = flagged_windows_df.selectExpr(
            "*", "explode(array(period, period + 1)) AS slot"
        )
        operations_df = bucketed_df.select("terminal", "slot").join(
            window_buckets_df, ["terminal", "slot"]
        )
        windows_df = aggregate_by(
            operations_df, flagged_windows_df.columns, "count(*) AS operation_count"
        )
        window_end = period_start("period + 2", self.slide)
        if processed_dates := self.warehouse.dates(self.output):
            # The stored state overlaps one window that the previous batch already finalized, so exclude that window.
            windows_df = windows_df.filter(
                f"{window_end} > {self.horizon_after(date_literal(processed_dates[-1]))}"
            )
        return windows_df.selectExpr(
            "*",
            f"{period_start('period', self.slide)} AS period_start",
            f"{window_end} <= {watermark} AS settled",
        )

    def carried_over(self, df: DataFrame, watermark: str) -> dict[Table, DataFrame]:
        return {
            self.context: self._with_context(df).filter(
                f"transaction_date >= {watermark} - {interval(self.slide)}"
            )
        }

    def _with_context(self, df: DataFrame) -> DataFrame:
        return union_all(
            [
                df.selectExpr(*self.context.schema.names),
                self.warehouse.read(self.context),
            ]
        )
