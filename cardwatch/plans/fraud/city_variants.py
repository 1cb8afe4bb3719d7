"""Variants of the city-change rule that handle file boundaries and terminals relocated after a transaction."""

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_array, interval, latest_on_or_before
from cardwatch.functions.expressions import struct_of
from cardwatch.operators.history import deduplicate_snapshots
from cardwatch.operators.timelines import LookBack, with_look_back_metrics
from cardwatch.plans.fraud.rules import CITY_CHANGE, CityChangeRule
from cardwatch.plans.fraud.scoring import detect_sequence_hits, with_terminal_at_run
from cardwatch.plans.history.dimensions import TERMINALS
from cardwatch.plans.transactions import HAS_DATE, EVENT_DATE, TIE_BREAKERS, SkewProfile
from cardwatch.sources.feeds import Feed, collect_distinct_dates

_HAS_DATE_AND_CARD = f"{HAS_DATE} AND card_num IS NOT NULL"
_HIT_COLUMNS = (
    "file_date",
    "card_num",
    "transaction_id",
    "transaction_date AS event_dt",
    "city",
    "previous_dt",
    "previous_city",
)


def detect_city_changes_as_of_event(
    transactions: DataFrame, terminals: Feed, rule: CityChangeRule = CITY_CHANGE
) -> DataFrame:
    """Detect city changes using the terminal snapshot as of each transaction's event date rather than its run date."""
    skew = SkewProfile.of(transactions)
    snapshots = deduplicate_snapshots(terminals.rows, TERMINALS).selectExpr(
        "terminal_id AS terminal", "file_date AS listed_on", "terminal_city AS city"
    )
    as_of_condition = f"{latest_on_or_before(terminals.dates, EVENT_DATE)} = listed_on"
    enriched = skew.join_by_terminal(
        transactions.filter(_HAS_DATE_AND_CARD), snapshots, condition=as_of_condition
    )
    return detect_sequence_hits(
        enriched, skew.timeline("file_date"), [rule]
    ).selectExpr(*_HIT_COLUMNS)


def detect_city_changes_across_files(
    transactions: DataFrame,
    terminals_history: DataFrame,
    skew: SkewProfile,
    rule: CityChangeRule = CITY_CHANGE,
) -> DataFrame:
    """Compare each transaction's city with that of the card's previous transaction across all files up to its own.

    Each run sees a different timeline, so two passes are used to avoid building them all. The first scans the combined
    timeline for adjacent transactions within the time limit that differ in city or file. The later row of each pair is
    a candidate for its own run. The earlier row is context for the runs from its own file date through the later
    row's, since subsequent runs see the later row instead. These rows include every candidate's predecessor in its
    run, so the second pass evaluates the rule on them alone.
    """
    tie_breakers = (*TIE_BREAKERS, "file_date")
    row_struct = struct_of(["transaction_date", *tie_breakers, "city"])
    enriched = with_terminal_at_run(
        transactions.filter(_HAS_DATE_AND_CARD), terminals_history, skew
    )
    adjacent_pairs = with_look_back_metrics(
        enriched,
        skew.timeline(ties=tie_breakers),
        [LookBack(1, {"before": f"lag({row_struct}) OVER ({{window}})"})],
        keep=f"transaction_date - before.transaction_date <= {interval(rule.limit)}"
        " AND (file_date != before.file_date OR city != before.city)",
    )

    context_dates_expr = f"filter({date_array(collect_distinct_dates(transactions))}, day -> day >= before.file_date AND day <= file_date)"
    run_entries_expr = f"""concat(
        array(struct(file_date AS run_date, false AS is_context, {row_struct} AS entry)),
        transform({context_dates_expr}, day -> struct(day AS run_date, true AS is_context, before AS entry))
    )"""
    run_entries = adjacent_pairs.selectExpr(
        "card_num", f"inline({run_entries_expr})"
    ).selectExpr("card_num", "run_date", "is_context", "entry.*")
    [look_back] = rule.steps
    hits = with_look_back_metrics(
        run_entries,
        skew.timeline("run_date", ties=(*tie_breakers, "is_context")),
        [
            LookBack(
                1,
                {
                    **look_back.measures,
                    "previous_file_date": "lag(file_date) OVER ({window})",
                },
            )
        ],
        keep=f"NOT is_context AND {rule.condition}",
    )
    return hits.selectExpr(*_HIT_COLUMNS, "previous_file_date")
