"""Card activity over time. Both jobs expect input deduplicated by transaction ID and ignore file boundaries."""

from pyspark.sql import DataFrame

from cardwatch.functions.clock import DAY, HOUR
from cardwatch.operators.grouping import aggregate_by
from cardwatch.operators.timelines import with_next_match
from cardwatch.operators.trailing import RollingSum, with_rolling_sums
from cardwatch.plans.transactions import DECLINED, SPENDING, SkewProfile

VELOCITY_METRICS = {
    "count_1h": RollingSum("1", HOUR),
    "declines_1h": RollingSum(f"IF({DECLINED}, 1, 0)", HOUR),
    "count_24h": RollingSum("1", DAY),
    "spent_24h": RollingSum(f"IF({SPENDING}, coalesce(amount, 0), 0)", DAY),
}


def with_velocity(transactions_df: DataFrame, skew_profile: SkewProfile) -> DataFrame:
    """Add rolling 1-hour and 24-hour card metrics, including the current row, to each transaction with a card."""
    return with_rolling_sums(
        transactions_df.filter("card_num IS NOT NULL"),
        skew_profile.timeline(),
        VELOCITY_METRICS,
    )


def find_decline_streaks(
    transactions_df: DataFrame, skew_profile: SkewProfile, min_length: int
) -> DataFrame:
    """Find each card's streaks of consecutive declines and the transaction that ended each streak.

    Declines in a streak share the same next non-declined transaction, so grouping by that transaction handles
    streaks of any length.
    """
    next_match_df = with_next_match(
        transactions_df.filter("card_num IS NOT NULL"),
        skew_profile.timeline(ties=("transaction_id",)),
        f"({DECLINED}) IS NOT TRUE",
        ["oper_result", "amount"],
        "ended_by",
    )
    streaks_df = aggregate_by(
        next_match_df.filter(DECLINED),
        ["card_num", "ended_by"],
        "min(struct(transaction_date, transaction_id)) AS first",
        "max(transaction_date) AS ended_at",
        "count(*) AS decline_count",
        "count(DISTINCT terminal) AS terminal_count",
    )
    return streaks_df.filter(f"decline_count >= {min_length}").selectExpr(
        "card_num",
        "first.transaction_id AS first_id",
        "first.transaction_date AS started_at",
        "ended_at",
        "decline_count",
        "terminal_count",
        "ended_by.oper_result AS next_result",
        "ended_by.amount AS next_amount",
    )
