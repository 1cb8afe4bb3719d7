"""Shared card transaction logic: feed code predicates, deduplication and skew profiling."""

import math
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from cardwatch.functions.clock import DAY, HOUR, MICROSECOND, time_bucket_index
from cardwatch.functions.expressions import window
from cardwatch.operators.grouping import max_row_per_key, aggregate_by, union_all
from cardwatch.operators.skew import HotKeys, find_hot_keys, salted_join
from cardwatch.operators.timelines import SliceConfig, Timeline, repartition_for_window
from cardwatch.schemas import TRANSACTION

# Feed codes are matched exactly. Any other spelling is treated as a different code.
SUCCEEDED = "oper_result = 'SUCCESS'"
DECLINED = "oper_result = 'REJECT'"
DEPOSIT = "oper_type = 'DEPOSIT'"
WITHDRAWAL = "oper_type = 'WITHDRAW'"
OUTGOING = "oper_type != 'DEPOSIT'"
SPENDING = f"({SUCCEEDED} AND {OUTGOING})"

HAS_DATE = "transaction_date IS NOT NULL"
HAS_ID_AND_DATE = f"(transaction_id IS NOT NULL AND {HAS_DATE})"
EVENT_DATE = "CAST(transaction_date AS DATE)"

PAYLOAD_COLUMNS = tuple(TRANSACTION.names)
NON_KEY_COLUMNS = tuple(name for name in PAYLOAD_COLUMNS if name != "transaction_id")
_RECENCY_ORDER = ("file_date", *NON_KEY_COLUMNS)
# Orders a card's transactions that share a timestamp, so that results never depend on input order.
TIE_BREAKERS = ("transaction_id", "amount", "oper_type", "oper_result", "terminal")

# Maps `SkewProfile` field names to the key expressions they profile.
_CARD_KEYS = {
    "cards": "card_num",
    "days": EVENT_DATE,
    "card_files": "card_num, file_date",
    "card_hours": f"card_num, {time_bucket_index('transaction_date', HOUR)}",
    "card_instants": "card_num, transaction_date",
}
# An hour with more than this share of the hottest card's rows is a burst. A normal day's peak hour stays far below it.
_BURST_SHARE = 0.25


@dataclass(frozen=True)
class SkewProfile:
    """Hot cards and terminals with too many transactions for one task, such as a shared corporate card."""

    cards: HotKeys = field(default_factory=HotKeys)
    terminals: HotKeys = field(default_factory=HotKeys)
    days: HotKeys = field(default_factory=HotKeys)
    card_files: HotKeys = field(default_factory=HotKeys)
    card_hours: HotKeys = field(default_factory=HotKeys)
    card_instants: HotKeys = field(default_factory=HotKeys)

    @classmethod
    def of(cls, transactions: DataFrame) -> Self:
        """Profile cards and terminals in one scan of four columns."""
        return cls._profile(transactions, _CARD_KEYS | {"terminals": "terminal"})

    @classmethod
    def of_cards(cls, transactions: DataFrame) -> Self:
        """Profile only the keys needed for timelines and joins by card."""
        return cls._profile(transactions, _CARD_KEYS)

    @classmethod
    def of_terminals(cls, transactions: DataFrame) -> Self:
        """Profile only the key needed for joins by terminal."""
        return cls._profile(transactions, {"terminals": "terminal"})

    @classmethod
    def _profile(cls, transactions: DataFrame, key_exprs: dict[str, str]) -> Self:
        return cls(
            **dict(
                zip(
                    key_exprs,
                    find_hot_keys(transactions.filter(HAS_DATE), *key_exprs.values()),
                )
            )
        )

    def timeline(
        self, *partition_cols: str, ties: tuple[str, ...] = TIE_BREAKERS
    ) -> Timeline:
        """Return a timeline partitioned by card and `partition_cols`, and ordered by transaction time."""
        is_skewed = self.cards and (
            self.card_files or "file_date" not in partition_cols
        )
        return Timeline(
            ("card_num", *partition_cols),
            "transaction_date",
            ties,
            self._slicing() if is_skewed else None,
        )

    def _slicing(self) -> SliceConfig:
        # Use sqrt(n) slices for the hottest card's n rows, to balance per-slice work against work at slice boundaries.
        slice_width = max(
            DAY * max(len(self.days.rows), 1) / math.sqrt(self.cards.most_rows),
            MICROSECOND,
        )
        is_bursty = (
            bool(self.card_instants)
            or self.card_hours.most_rows > _BURST_SHARE * self.cards.most_rows
        )
        return SliceConfig(self.cards.include("card_num"), slice_width, is_bursty)

    def join_by_card(
        self, transactions: DataFrame, cards: DataFrame, **options: str
    ) -> DataFrame:
        """Join on `card_num`, passing `options` to `salted_join`."""
        return salted_join(
            transactions,
            cards,
            "card_num",
            self.cards,
            spread_by="transaction_date",
            **options,
        )

    def join_by_terminal(
        self, transactions: DataFrame, terminals: DataFrame, **options: str
    ) -> DataFrame:
        """Join on `terminal`, passing `options` to `salted_join`."""
        return salted_join(
            transactions,
            terminals,
            "terminal",
            self.terminals,
            spread_by="transaction_date",
            **options,
        )


def get_current_rows(transactions: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return the latest version of each transaction, with any `agg_exprs` computed over all its versions.

    Ties within one file are resolved by taking the greatest row.
    """
    return _get_latest_per_id(transactions.filter(HAS_ID_AND_DATE), *agg_exprs)


def _get_latest_per_id(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return max_row_per_key(df, ["transaction_id"], _RECENCY_ORDER, *agg_exprs)


def get_delivered_and_current_rows(transactions: DataFrame) -> DataFrame:
    """Return the input rows, flagged `delivered`, and the latest version of each id, flagged `is_current`.

    Usually one row carries both flags. An id with too many rows for one task is pre-aggregated before the shuffle,
    and its current version is emitted as a separate row.
    """
    [hot_ids] = find_hot_keys(transactions.filter(HAS_ID_AND_DATE), "transaction_id")
    is_hot_id = hot_ids.include("transaction_id")
    is_regular_id = f"{HAS_ID_AND_DATE} AND NOT ({is_hot_id})"
    repartitioned_df, keys = repartition_for_window(
        transactions.filter(is_regular_id), ["transaction_id"]
    )
    is_latest = f"row_number() OVER ({window(keys, (f'{name} DESC' for name in _RECENCY_ORDER))}) = 1"
    return union_all(
        [
            repartitioned_df.selectExpr(
                *transactions.columns, "true AS delivered", f"{is_latest} AS is_current"
            ),
            transactions.filter(f"NOT ({is_regular_id})").selectExpr(
                "*", "true AS delivered", "false AS is_current"
            ),
            get_current_rows(transactions.filter(is_hot_id)).selectExpr(
                "*", "false AS delivered", "true AS is_current"
            ),
        ]
    )


def get_invalid_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows that are missing an id or a timestamp, with the `reason`."""
    reason_expr = "IF(transaction_id IS NULL, 'missing_id', 'missing_time') AS reason"
    return transactions.filter(f"NOT {HAS_ID_AND_DATE}").selectExpr("*", reason_expr)


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` label that analysts assigned to each `transaction_id`."""
    labeled_reviews = reviews.filter(
        "transaction_id IS NOT NULL AND is_fraud IS NOT NULL"
    )
    latest_reviews = max_row_per_key(
        labeled_reviews, ["transaction_id"], ["reviewed_at", "review_id", "is_fraud"]
    )
    return latest_reviews.selectExpr("transaction_id", "is_fraud")


def get_labeled_current_rows(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the current rows with a nullable `is_fraud`. Labels share the deduplication shuffle, avoiding a join."""
    # Label rows have no file date or timestamp, so they never outrank a transaction row.
    combined_df = union_all(
        [transactions.filter(HAS_ID_AND_DATE), get_fraud_labels(reviews)]
    )
    return _get_latest_per_id(combined_df, "max(is_fraud) AS is_fraud").filter(HAS_DATE)


def confirmed_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return all versions of the transactions labeled as fraud."""
    fraud_labels = get_fraud_labels(reviews).filter("is_fraud")
    [hot_ids] = find_hot_keys(transactions, "transaction_id")
    return salted_join(
        transactions,
        fraud_labels,
        "transaction_id",
        hot_ids,
        spread_by="card_num",
        how="left_semi",
    )


def with_listed_city(
    transactions: DataFrame, terminal_snapshots: DataFrame, skew_profile: SkewProfile
) -> DataFrame:
    """Add the terminal's `city` from the snapshot with the same `file_date`, taking the maximum if several exist."""
    cities = aggregate_by(
        terminal_snapshots.filter(
            "terminal_id IS NOT NULL AND terminal_city IS NOT NULL"
        ),
        ["terminal_id AS terminal", "file_date AS listed_on"],
        "max(terminal_city) AS city",
    )
    return skew_profile.join_by_terminal(
        transactions, cities, condition="file_date = listed_on"
    ).drop("listed_on")
