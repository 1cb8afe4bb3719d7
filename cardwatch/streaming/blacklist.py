"""Streaming jobs for passport blacklist change capture and screening."""

from functools import partial

from pyspark.sql import DataFrame

from cardwatch.functions.clock import latest_on_or_before
from cardwatch.operators.grouping import aggregate_after_join
from cardwatch.operators.history import deduplicate_snapshots
from cardwatch.plans.fraud.holders import join_masters
from cardwatch.plans.history.dimensions import BLACKLIST, StoredHistory
from cardwatch.plans.transactions import HAS_DATE, SkewProfile
from cardwatch.schemas import (
    DATE,
    MONEY,
    STAGED_BLACKLIST_ENTRY,
    TEXT,
    TIME,
    make_schema,
)
from cardwatch.session import run_in_parallel
from cardwatch.sources import feed_names
from cardwatch.sources.feeds import Feed, Masters
from cardwatch.storage.scratch import materialize, temporary_scratch_folder
from cardwatch.storage.warehouse import Table, Warehouse
from cardwatch.streaming.jobs import DatedStreamJob
from cardwatch.streaming.landing import COMBINED_FEED, select_feed


class BlacklistChanges(DatedStreamJob):
    """Converts full blacklist snapshots into a change feed of inserts (I), entry date updates (U) and deletes (D)."""

    schema = STAGED_BLACKLIST_ENTRY

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.history = StoredHistory(warehouse, BLACKLIST)
        self.output = self.history.table

    def advance(self, feed: Feed) -> None:
        self.history.merge(feed)

    def result(self) -> DataFrame:
        return self.history.changes().selectExpr(
            "file_date",
            "passport",
            "change_type",
            "previous.entry_date AS old_entry_date",
            "IF(change_type = 'D', NULL, entry_date) AS new_entry_date",
        )


class BlacklistScreening(DatedStreamJob):
    """Screens each transaction's cardholder passports against the latest blacklist snapshot as of its file date."""

    schema = COMBINED_FEED
    output = Table(
        "blacklist_matches",
        make_schema(
            transaction_id=TEXT,
            transaction_date=TIME,
            card_num=TEXT,
            amount=MONEY,
            file_date=DATE,
            passport=TEXT,
            entry_date=DATE,
            list_date=DATE,
        ),
    )
    lists = Table("screening_lists", STAGED_BLACKLIST_ENTRY)

    def __init__(self, warehouse: Warehouse, masters: Masters):
        super().__init__(warehouse)
        self.masters = masters

    def advance(self, feed: Feed) -> None:
        spark = self.warehouse.spark
        transactions_df = select_feed(feed.rows, feed_names.TRANSACTIONS).filter(
            HAS_DATE
        )
        with temporary_scratch_folder(spark) as folder, self.warehouse.load(
            feed.dates
        ) as load:
            blacklisted_cards_df, skew_profile = run_in_parallel(
                spark,
                lambda: materialize(self._listed_cards(feed), folder),
                partial(SkewProfile.of_cards, transactions_df),
            )
            as_of_condition = f"{latest_on_or_before(self.warehouse.dates(self.lists), 'file_date')} = list_date"
            load.append(
                self.output,
                skew_profile.join_by_card(
                    transactions_df,
                    blacklisted_cards_df,
                    condition=as_of_condition,
                    how="inner",
                ),
            )

    def _listed_cards(self, feed: Feed) -> DataFrame:
        """Return the cards whose holders are blacklisted in this batch's snapshots or the latest earlier snapshot."""
        self._take_up_lists(Feed.of(select_feed(feed.rows, feed_names.BLACKLIST)))
        earlier_dates = [
            day for day in self.warehouse.dates(self.lists) if day < feed.dates[0]
        ]
        snapshots_df = self.warehouse.read(
            self.lists, [*earlier_dates[-1:], *feed.dates]
        )
        holders_df = join_masters(self.masters).selectExpr(
            "card_num", "passport_num AS passport"
        )
        blacklisted_df = holders_df.join(
            snapshots_df.withColumnRenamed("file_date", "list_date"), "passport"
        )
        return aggregate_after_join(blacklisted_df, blacklisted_df.columns)

    def _take_up_lists(self, snapshots: Feed) -> None:
        new_snapshots = snapshots.without(self.warehouse.dates(self.lists))
        if new_snapshots.dates:
            with self.warehouse.load(new_snapshots.dates) as load:
                load.append(
                    self.lists, deduplicate_snapshots(new_snapshots.rows, BLACKLIST)
                )
