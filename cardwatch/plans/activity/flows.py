"""Account cash flows and bank-wide turnover. Both jobs expect input deduplicated by transaction ID."""

from pyspark.sql import DataFrame

from cardwatch.functions.expressions import sum_amount_if, window
from cardwatch.operators.grouping import aggregate_by, with_subtotals
from cardwatch.plans.transactions import (
    DECLINED,
    DEPOSIT,
    EVENT_DATE,
    OUTGOING,
    SUCCEEDED,
)


def compute_daily_account_flows(
    transactions_df: DataFrame, cards_df: DataFrame
) -> DataFrame:
    """Aggregate successful transactions by account and day, with a running net flow. Each card maps to one account."""
    card_daily_df = aggregate_by(
        transactions_df.filter(
            f"{SUCCEEDED} AND amount IS NOT NULL AND oper_type IS NOT NULL"
        ),
        ["card_num", f"{EVENT_DATE} AS event_date"],
        "count(*) AS operation_count",
        f"sum(IF({DEPOSIT}, amount, NULL)) AS inflow",
        f"sum(IF({OUTGOING}, amount, NULL)) AS outflow",
    )
    card_accounts_df = aggregate_by(
        cards_df.filter("account IS NOT NULL"), ["card_num"], "max(account) AS account"
    )
    account_daily_df = aggregate_by(
        card_daily_df.join(card_accounts_df, "card_num"),
        ["account", "event_date"],
        "sum(operation_count) AS operation_count",
        f"{sum_amount_if('inflow')} AS inflow",
        f"{sum_amount_if('outflow')} AS outflow",
    )
    running_net = f"sum(inflow - outflow) OVER ({window(['account'], ['event_date'])})"
    return account_daily_df.selectExpr(
        "*", f"CAST({running_net} AS DECIMAL(28, 2)) AS running_net"
    )


def aggregate_turnover_by_level(transactions_df: DataFrame) -> DataFrame:
    """Roll up transactions enriched with `city` by date, city and type. `level` is a row's number of grouping keys."""
    keys = ["event_date", "city", "oper_type"]
    totals_df = with_subtotals(
        transactions_df.selectExpr(
            f"{EVENT_DATE} AS event_date",
            "city",
            "oper_type",
            "card_num",
            "oper_result",
            "amount",
        ),
        keys,
        [keys[:num_keys] for num_keys in range(len(keys) + 1)],
        f"count_if({DECLINED}) AS decline_count",
        "count(DISTINCT card_num) AS card_count",
        f"{sum_amount_if('amount', SUCCEEDED)} AS turnover",
    )
    level = f"{len(keys)} - bit_count(grouping_id) AS level"
    return totals_df.selectExpr(
        level,
        *keys,
        "row_count AS operation_count",
        "decline_count",
        "card_count",
        "turnover",
    )
