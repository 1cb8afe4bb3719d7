"""Retrospective blacklist screening and document expiry watchlists."""

from datetime import date

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_literal
from cardwatch.functions.expressions import sum_amount_if
from cardwatch.operators.grouping import (
    aggregate_for_skew_join,
    aggregate_after_join,
    aggregate_by,
    union_all,
)
from cardwatch.plans.transactions import HAS_DATE, EVENT_DATE, SPENDING
from cardwatch.sources.feeds import Masters


def _normalize_passport(passport_col: str) -> str:
    return (
        f"nullif(regexp_replace({passport_col}, '[^0-9]', ''), '') AS passport_digits"
    )


def aggregate_blacklisted_spending(
    transactions_df: DataFrame, blacklist_df: DataFrame, masters: Masters
) -> DataFrame:
    """Sum spending before and since the entry date for clients in one blacklist snapshot, joined on passport digits."""
    entries_df = blacklist_df.filter("entry_date IS NOT NULL").selectExpr(
        _normalize_passport("passport"), "entry_date"
    )
    first_entries_df = aggregate_for_skew_join(
        entries_df, "passport_digits", "min(entry_date) AS entry_date"
    )
    matches_df = masters.clients.selectExpr(
        "client_id AS client", _normalize_passport("passport_num")
    ).join(first_entries_df, "passport_digits")
    blacklisted_clients_df = aggregate_after_join(matches_df, matches_df.columns)
    # Use inner joins because Spark cannot split skewed partitions on the right side of a left join.
    # The union below restores clients without cards.
    blacklisted_cards_df = (
        blacklisted_clients_df.join(
            masters.accounts.selectExpr("client", "account").distinct(), "client"
        )
        .join(masters.cards.selectExpr("account", "card_num"), "account")
        .selectExpr("passport_digits", "entry_date", "card_num")
        .distinct()
    )
    card_daily_df = aggregate_by(
        transactions_df.filter(SPENDING),
        ["card_num", f"{EVENT_DATE} AS event_date"],
        "sum(amount) AS amount",
        "max(transaction_date) AS last_spent_at",
    )
    return aggregate_by(
        union_all(
            [
                blacklisted_cards_df.join(card_daily_df, "card_num", "left"),
                blacklisted_clients_df,
            ]
        ),
        ["passport_digits", "entry_date"],
        "count(DISTINCT card_num) AS card_count",
        f"{sum_amount_if('amount', 'event_date < entry_date')} AS amount_before",
        f"{sum_amount_if('amount', 'event_date >= entry_date')} AS amount_since",
        "max(last_spent_at) AS last_spent_at",
    )


def find_expiring_documents(
    transactions_df: DataFrame,
    holders_df: DataFrame,
    as_of_date: date,
    horizon_days: int,
) -> DataFrame:
    """List the passports and accounts linked to used cards that expire within `horizon_days` of `as_of_date`."""
    used_cards_df = aggregate_by(
        transactions_df.filter(HAS_DATE),
        ["card_num"],
        "max(transaction_date) AS last_used_at",
    )
    documents_df = holders_df.selectExpr(
        "card_num",
        """inline(array(
            struct('passport' AS kind, passport_num AS document_num, passport_valid_to AS valid_to),
            struct('account' AS kind, account AS document_num, account_valid_to AS valid_to)
        ))""",
    ).selectExpr("*", f"datediff(valid_to, {date_literal(as_of_date)}) AS days_left")
    expiring_df = documents_df.filter(
        f"document_num IS NOT NULL AND days_left BETWEEN 0 AND {horizon_days}"
    ).distinct()
    return aggregate_by(
        expiring_df.join(used_cards_df, "card_num"),
        ["kind", "document_num", "valid_to", "days_left"],
        "count(*) AS card_count",
        "max(last_used_at) AS last_used_at",
    )
