"""The sequence rules on a stream, where a card's sequence runs on across midnight."""

from abc import abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_in, date_literal, interval, load_time
from cardwatch.functions.expressions import window
from cardwatch.operators.grouping import max_row_per_key, union_all
from cardwatch.plans.fraud.rules import (
    AMOUNT_PROBING,
    CITY_CHANGE,
    AmountProbingRule,
    CityChangeRule,
    SequenceRule,
)
from cardwatch.plans.fraud.scoring import detect_sequence_hits
from cardwatch.plans.transactions import (
    OUTGOING,
    TIE_BREAKERS,
    SkewProfile,
    with_listed_city,
)
from cardwatch.schemas import MONEY, STAGED_TRANSACTION, TEXT, TIME, make_schema
from cardwatch.sources.feeds import Feed
from cardwatch.storage.warehouse import Table, Warehouse
from cardwatch.streaming.jobs import (
    QUARANTINED_ROW,
    DatedStreamJob,
    split_valid_and_quarantined,
)


class SequenceAlerts(DatedStreamJob):
    """Scores each micro-batch together with the few earlier rows that can still contribute to a rule hit."""

    schema = STAGED_TRANSACTION
    context: ClassVar[Table]
    set_aside: ClassVar[Table]

    def __init__(self, warehouse: Warehouse, rule: SequenceRule):
        super().__init__(warehouse)
        self.rule = rule

    @abstractmethod
    def prepare(self, feed: Feed, skew_profile: SkewProfile) -> DataFrame:
        """Return the rows the rule evaluates, with the columns it requires."""

    @abstractmethod
    def carried_over(self, df: DataFrame, next_day_start: str) -> DataFrame:
        """Return the rows to retain as state for scoring transactions at or after `next_day_start`."""

    def advance(self, feed: Feed) -> None:
        # Rows whose event date matches their file date arrive in event-time order, so no rescoring is needed.
        valid_df, quarantined_df = split_valid_and_quarantined(
            feed.rows, "card_num", max_days_late=0
        )
        skew_profile = SkewProfile.of(valid_df)
        new_df = self.prepare(Feed(valid_df, feed.dates), skew_profile)
        combined_df = union_all([new_df, self.warehouse.read(self.context)])
        hits_df = detect_sequence_hits(
            combined_df, skew_profile.timeline(), [self.rule]
        ).filter(date_in("file_date", feed.dates))
        with self.warehouse.load(feed.dates) as load:
            load.write_all(
                append={
                    self.output: hits_df.withColumnRenamed(
                        "transaction_date", "event_dt"
                    ),
                    self.set_aside: quarantined_df,
                },
                replace={
                    self.context: self.carried_over(
                        combined_df, load_time(date_literal(feed.dates[-1]))
                    )
                },
            )


class CityChangeAlerts(SequenceAlerts):
    """Emits city-change alerts, keeping the last location of each card used shortly before midnight as state."""

    output = Table(
        "city_change_alerts",
        make_schema(
            card_num=TEXT,
            transaction_id=TEXT,
            event_dt=TIME,
            city=TEXT,
            previous_dt=TIME,
            previous_city=TEXT,
        ),
    )
    context = Table("city_change_context", make_schema(STAGED_TRANSACTION, city=TEXT))
    set_aside = Table("city_change_set_aside", QUARANTINED_ROW)

    def __init__(
        self,
        warehouse: Warehouse,
        terminal_snapshots: Callable[[], DataFrame],
        rule: CityChangeRule = CITY_CHANGE,
    ):
        """`terminal_snapshots` is called for every micro-batch to pick up snapshots staged after the job started."""
        super().__init__(warehouse, rule)
        self.terminal_snapshots = terminal_snapshots

    def prepare(self, feed: Feed, skew_profile: SkewProfile) -> DataFrame:
        return with_listed_city(
            feed.rows,
            self.terminal_snapshots().filter(date_in("file_date", feed.dates)),
            skew_profile,
        )

    def carried_over(self, df: DataFrame, next_day_start: str) -> DataFrame:
        recent_df = df.filter(
            f"transaction_date >= {next_day_start} - {interval(self.rule.limit)}"
        )
        return max_row_per_key(
            recent_df,
            ["card_num"],
            ["transaction_date", *TIE_BREAKERS, "file_date", "city"],
        )


class AmountProbingAlerts(SequenceAlerts):
    """Emits amount-probing alerts, keeping each card's recent attempts and last amount per operation type as state."""

    output = Table(
        "amount_probing_alerts",
        make_schema(
            card_num=TEXT,
            transaction_id=TEXT,
            event_dt=TIME,
            amount=MONEY,
            first_dt=TIME,
        ),
    )
    context = Table("amount_probing_context", STAGED_TRANSACTION)
    set_aside = Table("amount_probing_set_aside", QUARANTINED_ROW)

    def __init__(self, warehouse: Warehouse, rule: AmountProbingRule = AMOUNT_PROBING):
        super().__init__(warehouse, rule)

    def prepare(self, feed: Feed, skew_profile: SkewProfile) -> DataFrame:
        return feed.rows.filter(OUTGOING)

    def carried_over(self, df: DataFrame, next_day_start: str) -> DataFrame:
        """Keep the latest row per card and operation type regardless of age, plus each recent attempt's predecessor."""
        latest_first_window = window(
            ["card_num", "oper_type"],
            [f"{name} DESC" for name in ("transaction_date", *TIE_BREAKERS)],
        )
        latest_df = df.selectExpr(
            "*", f"row_number() OVER ({latest_first_window}) AS age"
        ).filter(f"age <= {self.rule.attempts}")
        with_next_dt_df = latest_df.selectExpr(
            "*", f"lag(transaction_date) OVER ({latest_first_window}) AS next_dt"
        )
        return with_next_dt_df.filter(
            f"next_dt IS NULL OR next_dt >= {next_day_start} - {interval(self.rule.span)}"
        )
