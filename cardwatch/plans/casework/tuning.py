"""Evaluate the sequence rules at different thresholds, against analysts' fraud labels, and on corrected data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from cardwatch.functions.clock import SECOND, date_array, interval
from cardwatch.functions.expressions import sum_amount_if, string_array
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.operators.skew import HotKeys, salted_join
from cardwatch.plans.fraud.rules import CityChangeRule, SequenceRule
from cardwatch.plans.fraud.scoring import (
    detect_daily_hits,
    detect_sequence_hits,
    materialize_terminal_locations,
    with_terminal_at_run,
)
from cardwatch.plans.transactions import (
    EVENT_DATE,
    SkewProfile,
    confirmed_fraud,
    get_delivered_and_current_rows,
    get_fraud_labels,
)
from cardwatch.sources.feeds import collect_distinct_dates

ANY_RULE = "any_rule"


def sweep_city_limit(
    transactions: DataFrame,
    terminals_history: DataFrame,
    skew: SkewProfile,
    limits_minutes: Sequence[int],
) -> DataFrame:
    """Aggregate city-change hits, cards and amounts per date and time limit, scoring once at the largest limit."""
    widest_rule = CityChangeRule(timedelta(minutes=max(limits_minutes)))
    limits_expr = (
        f"explode(array({', '.join(map(str, limits_minutes))})) AS limit_minutes"
    )
    hits = (
        detect_daily_hits(transactions, terminals_history, skew, [widest_rule])
        .selectExpr(
            "file_date",
            "card_num",
            "amount",
            "transaction_date - previous_dt AS gap",
            limits_expr,
        )
        .filter("gap <= limit_minutes * INTERVAL 1 MINUTE")
    )
    dates = transactions.sparkSession.sql(
        f"SELECT explode({date_array(collect_distinct_dates(transactions))}) AS file_date"
    )
    return aggregate_by(
        union_all([hits, dates.selectExpr("file_date", limits_expr)]),
        ["limit_minutes", "file_date"],
        "count(gap) AS hit_count",
        "count(DISTINCT card_num) AS card_count",
        f"{sum_amount_if('amount')} AS amount_sum",
    )


def count_hits_by_city_pair(
    hits: DataFrame, reviews: DataFrame, hot_ids: HotKeys
) -> DataFrame:
    """Count total, reviewed and confirmed city-change hits per unordered city pair.

    Many hits with few confirmations suggest neighbouring cities. `spelt_apart` flags pairs whose names differ only in
    case or surrounding spaces; their alerts are caused by data quality issues in the terminal list.
    """
    labelled = salted_join(
        hits,
        get_fraud_labels(reviews),
        "transaction_id",
        hot_ids,
        spread_by="transaction_date",
    )
    city_pairs = aggregate_by(
        labelled,
        [
            "least(city, previous_city) AS first_city",
            "greatest(city, previous_city) AS second_city",
        ],
        "count(*) AS hit_count",
        "count(DISTINCT card_num) AS card_count",
        f"min(transaction_date - previous_dt) div {interval(SECOND)} AS shortest_gap_seconds",
        "count(is_fraud) AS reviewed",
        "count_if(is_fraud) AS confirmed",
    )
    return city_pairs.selectExpr(
        "*", "lower(trim(first_city)) = lower(trim(second_city)) AS spelt_apart"
    )


def compute_precision_recall(
    transactions: DataFrame,
    terminals_history: DataFrame,
    skew: SkewProfile,
    rules: Sequence[SequenceRule],
    reviews: DataFrame,
) -> DataFrame:
    """Compute precision and recall of flagged transaction ids against fraud labels, per rule and across all rules."""
    flagged = (
        detect_daily_hits(transactions, terminals_history, skew, rules)
        .selectExpr(
            "transaction_id", f"explode(array(rule_name, '{ANY_RULE}')) AS rule_name"
        )
        .distinct()
        .join(get_fraud_labels(reviews), "transaction_id", "left")
    )
    rule_names = string_array([*(rule.name for rule in rules), ANY_RULE])
    counts = aggregate_by(
        union_all(
            [
                flagged,
                transactions.sparkSession.sql(
                    f"SELECT explode({rule_names}) AS rule_name"
                ),
            ]
        ),
        ["rule_name"],
        "count(transaction_id) AS flagged",
        "count(is_fraud) AS reviewed",
        "count_if(is_fraud) AS confirmed",
    )
    fraud_transactions = confirmed_fraud(transactions, reviews)
    fraud_count = fraud_transactions.selectExpr(
        "count(DISTINCT transaction_id)"
    ).scalar()
    return counts.withColumns(
        {
            "precision_rate": try_divide("confirmed", "reviewed"),
            "recall_rate": try_divide("confirmed", fraud_count),
        }
    )


def restate_hits(
    transactions: DataFrame,
    terminals_history: DataFrame,
    skew: SkewProfile,
    rules: Sequence[SequenceRule],
) -> DataFrame:
    """Rescore the latest version of each transaction on its event date, and compare with the original hits.

    A transaction id is `confirmed` if both passes flag it, `withdrawn` if only the original pass does, and `added` if
    only the restated pass does.
    """
    # Most rows are alike in both passes. Stacked copies are adjacent and go to the same task, so they compress well.
    passes_expr = f"stack(2, delivered, false, file_date, is_current, true, {EVENT_DATE}) AS (counted, restated, file_date)"
    stacked = get_delivered_and_current_rows(transactions).selectExpr(
        "* EXCEPT (file_date, delivered, is_current)", passes_expr
    )
    enriched = with_terminal_at_run(
        stacked.filter("counted"),
        materialize_terminal_locations(terminals_history),
        skew,
    )
    hits = detect_sequence_hits(
        enriched, skew.timeline("file_date"), rules, apart=["restated"]
    )
    status_expr = "CASE WHEN bool_and(restated) THEN 'added' WHEN bool_or(restated) THEN 'confirmed' ELSE 'withdrawn' END"
    return aggregate_by(
        hits.filter("transaction_id IS NOT NULL"),
        ["rule_name", "transaction_id"],
        f"{status_expr} AS status",
    )
