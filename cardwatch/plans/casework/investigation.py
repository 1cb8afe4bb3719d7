"""Alert summaries, rankings and supporting evidence for fraud investigators."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, try_divide

from cardwatch.functions.clock import interval, load_time, time_bucket_index
from cardwatch.functions.expressions import sum_amount_if, window
from cardwatch.operators.grouping import aggregate_by, union_all, with_subtotals
from cardwatch.operators.ranking import with_global_rank
from cardwatch.operators.skew import salted_join
from cardwatch.plans.fraud.rules import AMOUNT_PROBING, CITY_CHANGE
from cardwatch.plans.transactions import SPENDING, SkewProfile, get_fraud_labels
from cardwatch.storage.scratch import materialize


def summarize_alerts(report: DataFrame) -> DataFrame:
    """Count alerts and passports per report day and rule, per day, per rule and in total."""
    group_keys = ["report_date", "event_type"]
    totals = with_subtotals(
        report.selectExpr(
            "CAST(report_dt AS DATE) AS report_date",
            "event_type",
            "passport",
            "event_dt",
        ),
        group_keys,
        [group_keys, ["report_date"], ["event_type"], []],
        "count(DISTINCT passport) AS passport_count",
        "count(passport) AS identified_count",
        "min(event_dt) AS first_event",
        "max(event_dt) AS last_event",
    )
    return totals.selectExpr(
        "array('day_rule', 'day', 'rule', 'total')[grouping_id] AS level",
        *group_keys,
        "row_count AS alert_count",
        "passport_count",
        "row_count - identified_count AS unidentified_count",
        "first_event",
        "last_event",
    )


def rank_offenders(report: DataFrame) -> DataFrame:
    """Rank passports by number of rules triggered, then by days with alerts, then by distinct alerts."""
    daily_alerts = aggregate_by(
        report.filter("passport IS NOT NULL").distinct(),
        ["passport", "CAST(report_dt AS DATE) AS report_date"],
        "count(*) AS alert_count",
        "collect_set(event_type) AS event_types",
        "max(event_dt) AS last_event",
    )
    # Gaps and islands: the date minus its row number is constant across a passport's consecutive days.
    streaks = daily_alerts.selectExpr(
        "*",
        f"date_sub(report_date, row_number() OVER ({window(['passport'], ['report_date'])})) AS streak",
    ).selectExpr("*", "count(*) OVER (PARTITION BY passport, streak) AS streak_length")
    offenders = aggregate_by(
        streaks,
        ["passport"],
        "sum(alert_count) AS alert_count",
        "count(*) AS day_count",
        "size(array_distinct(flatten(collect_set(event_types)))) AS rule_count",
        "sort_array(array_distinct(flatten(collect_set(event_types)))) AS event_types",
        "max(streak_length) AS longest_streak",
        "max(last_event) AS last_event",
    )
    sort_order = [
        desc("rule_count"),
        desc("day_count"),
        desc("alert_count"),
        asc("passport"),
    ]
    return with_global_rank(offenders, sort_order, "queue_position")


def find_surrounding_transactions(
    hits: DataFrame, current_rows: DataFrame, skew: SkewProfile, max_gap: timedelta
) -> DataFrame:
    """Return, for each distinct card and hit time, the card's transactions within `max_gap` before or after it.

    The range join uses time buckets of width `2 * max_gap`, so each alert joins only the two buckets that its window
    overlaps. Rows of a hot card are distributed across tasks even within a single bucket.
    """
    bucket_width = 2 * max_gap
    margin = interval(max_gap)
    buckets_expr = f"array({time_bucket_index(f'event_dt - {margin}', bucket_width)}, {time_bucket_index(f'event_dt + {margin}', bucket_width)})"
    alerts = hits.selectExpr("card_num", "transaction_date AS event_dt").distinct()
    candidates = skew.join_by_card(
        current_rows,
        alerts.selectExpr("*", f"explode({buckets_expr}) AS period"),
        condition=f"{time_bucket_index('transaction_date', bucket_width)} = period",
        how="inner",
    )
    return candidates.filter(
        f"transaction_date BETWEEN event_dt - {margin} AND event_dt + {margin}"
    ).selectExpr(
        "card_num",
        "event_dt",
        "transaction_id",
        "transaction_date",
        "amount",
        "oper_type",
        "oper_result",
        "terminal",
    )


def aggregate_spending_after_first_hit(
    hits: DataFrame, current_rows: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Aggregate each flagged card's spending after its first hit, split into before and after the hit was reported."""
    first_hit_expr = f"min(struct({load_time()} AS report_dt, transaction_date AS event_dt)) AS first"
    flagged_cards = materialize(
        aggregate_by(
            hits.filter("card_num IS NOT NULL"), ["card_num"], first_hit_expr
        ).selectExpr("card_num", "first.*")
    )
    spending = skew.join_by_card(
        current_rows.filter(SPENDING),
        flagged_cards,
        condition="transaction_date > event_dt",
        how="inner",
    )
    before_report = "transaction_date < report_dt"
    after_report = "transaction_date >= report_dt"
    return aggregate_by(
        union_all([spending, flagged_cards]),
        ["card_num", "event_dt", "report_dt"],
        f"count_if({before_report}) AS waiting_count",
        f"{sum_amount_if('amount', before_report)} AS waiting_amount",
        f"count_if({after_report}) AS later_count",
        f"{sum_amount_if('amount', after_report)} AS later_amount",
    )


def find_top_terminals(hits: DataFrame, terminals: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` terminals in each city by number of distinct cards with a rule hit.

    Spark applies the per-city limit to each partition before the shuffle, so a large city does not overload one task.
    """
    counts = aggregate_by(
        hits,
        ["terminal AS terminal_id"],
        "count(DISTINCT card_num) AS card_count",
        f"count_if(rule_name = '{CITY_CHANGE.name}') AS city_hits",
        f"count_if(rule_name = '{AMOUNT_PROBING.name}') AS probing_hits",
    )
    city_window = window(
        ["terminal_city"],
        ["card_count DESC", "city_hits + probing_hits DESC", "terminal_id"],
    )
    ranked = counts.join(
        terminals.filter("terminal_city IS NOT NULL"), "terminal_id"
    ).selectExpr(
        "terminal_city",
        f"row_number() OVER ({city_window}) AS city_rank",
        *counts.columns,
    )
    return ranked.filter(f"city_rank <= {top_n}")


def find_suspect_terminals(
    current_rows: DataFrame, reviews: DataFrame, skew: SkewProfile, min_cards: int
) -> DataFrame:
    """Compare each terminal's share of cards defrauded after a visit with the pooled share across terminals.

    A high `lift` suggests that card data was stolen at the terminal. Terminals with fewer than `min_cards` cards
    are excluded because the sample is too small.
    """
    fraud_labels = get_fraud_labels(reviews).filter("is_fraud")
    visits = materialize(
        aggregate_by(
            current_rows.filter("card_num IS NOT NULL").join(
                fraud_labels, "transaction_id", "left"
            ),
            ["card_num", "terminal"],
            "min(transaction_date) AS first_visit",
            "min(IF(is_fraud, transaction_date, NULL)) AS first_fraud",
        )
    )
    victims = aggregate_by(
        visits.filter("first_fraud IS NOT NULL"),
        ["card_num"],
        "min(first_fraud) AS defrauded_at",
    )
    counts = aggregate_by(
        salted_join(
            visits.filter("terminal IS NOT NULL"),
            victims,
            "card_num",
            skew.cards,
            spread_by="terminal",
        ),
        ["terminal"],
        "count(*) AS card_count",
        "count_if(first_visit < defrauded_at) AS victim_count",
    )
    terminals = materialize(counts.filter(f"card_count >= {min_cards}"))
    pooled_share = terminals.selectExpr(
        "try_divide(sum(victim_count), sum(card_count))"
    ).scalar()
    shares = terminals.selectExpr("*", "victim_count / card_count AS victim_share")
    return shares.withColumn("lift", try_divide("victim_share", pooled_share))
