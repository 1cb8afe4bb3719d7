"""Entry points for card and account activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.activity import cards, flows, watchlists
from cardwatch.plans.fraud.holders import join_masters
from cardwatch.plans.transactions import SkewProfile, get_current_rows, with_listed_city
from cardwatch.sources.feeds import Feed, collect_distinct_dates
from cardwatch.sources.tables import Inputs

MIN_STREAK_LENGTH = 3
EXPIRY_HORIZON_DAYS = 30


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's counts and spending over the past hour and day, for velocity limits."""
    transactions_df = Inputs(spark, data_dir).transactions()
    return cards.with_velocity(
        get_current_rows(transactions_df), SkewProfile.of_cards(transactions_df)
    ).selectExpr(
        "transaction_id",
        "card_num",
        "transaction_date",
        "count_1h",
        "declines_1h",
        "count_24h",
        "CAST(spent_24h AS DECIMAL(28, 2)) AS spent_24h",
    )


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive declines on a card, and the transaction that followed each."""
    transactions_df = Inputs(spark, data_dir).transactions()
    return cards.find_decline_streaks(
        get_current_rows(transactions_df),
        SkewProfile.of_cards(transactions_df),
        MIN_STREAK_LENGTH,
    )


def account_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily inflow, outflow and running net flow, after corrections."""
    inputs = Inputs(spark, data_dir)
    return flows.compute_daily_account_flows(
        get_current_rows(inputs.transactions()), inputs.read("cards")
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, declines, cards and turnover by day, city and operation type, with subtotals."""
    inputs = Inputs(spark, data_dir)
    transactions_df = inputs.transactions()
    enriched_df = with_listed_city(
        get_current_rows(transactions_df),
        inputs.terminals(),
        SkewProfile.of_terminals(transactions_df),
    )
    return flows.aggregate_turnover_by_level(enriched_df)


def blacklist_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all historical spending against the latest blacklist, matching on normalized passport numbers."""
    inputs = Inputs(spark, data_dir)
    latest_blacklist_df = Feed.of(inputs.blacklist()).newest()
    return watchlists.aggregate_blacklisted_spending(
        get_current_rows(inputs.transactions()), latest_blacklist_df, inputs.masters()
    )


def expiry_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passports and accounts in use that expire within 30 days of the latest transaction file."""
    inputs = Inputs(spark, data_dir)
    transactions_df = inputs.transactions()
    as_of_date = max(collect_distinct_dates(transactions_df), default=date.min)
    return watchlists.find_expiring_documents(
        transactions_df, join_masters(inputs.masters()), as_of_date, EXPIRY_HORIZON_DAYS
    )
