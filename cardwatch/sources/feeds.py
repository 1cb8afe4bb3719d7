"""The inputs of a daily run: three dated feeds and three master tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_in
from cardwatch.session import run_in_parallel


def collect_distinct_dates(df: DataFrame, date_expr: str = "file_date") -> list[date]:
    """Return the sorted distinct non-null values of `date_expr`. Dates have low cardinality, so collecting is safe."""
    return sorted(
        row[0]
        for row in df.selectExpr(date_expr).distinct().collect()
        if row[0] is not None
    )


@dataclass(frozen=True)
class Feed:
    """Rows with a `file_date`, and the delivered dates in ascending order. A delivered date may have no rows."""

    rows: DataFrame
    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a feed, inferring the delivered dates from the `file_date` values in `df`."""
        return cls(df, tuple(collect_distinct_dates(df)))

    def on(self, dates: Iterable[date]) -> Self:
        selected_dates = tuple(sorted(set(self.dates).intersection(dates)))
        return (
            self
            if selected_dates == self.dates
            else type(self)(
                self.rows.filter(date_in("file_date", selected_dates)), selected_dates
            )
        )

    def without(self, dates: Iterable[date]) -> Self:
        return self.on(set(self.dates).difference(dates))

    def newest(self) -> DataFrame:
        """Return the rows for the latest delivered date."""
        return self.on(self.dates[-1:]).rows


class Feeds(NamedTuple):
    """The three feeds of a daily run. Their dates may differ."""

    blacklist: Feed
    terminals: Feed
    transactions: Feed

    @classmethod
    def of(
        cls, blacklist: DataFrame, terminals: DataFrame, transactions: DataFrame
    ) -> Self:
        feed_builders = (
            partial(Feed.of, df) for df in (blacklist, terminals, transactions)
        )
        return cls(*run_in_parallel(transactions.sparkSession, *feed_builders))

    @property
    def dates(self) -> list[date]:
        return sorted({day for feed in self for day in feed.dates})

    def on(self, dates: Iterable[date]) -> Self:
        selected_dates = set(dates)
        return type(self)(*(feed.on(selected_dates) for feed in self))


class Masters(NamedTuple):
    """The master tables. Cards reference accounts, and accounts reference clients."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
