"""Edge case tests for the fraud investigation queries."""

from datetime import timedelta

from cardwatch.plans.casework import investigation, queries
from cardwatch.plans.transactions import SkewProfile
from cardwatch.schemas import ALERT, STAGED_TRANSACTION, create_small_df
from tests.support.frames import (
    at,
    to_multiset,
    day,
    make_transaction,
    to_tuples,
    write_tables,
)


def test_evidence_window_includes_exactly_30_minutes_before_and_after(spark):
    alert_seconds = [0, 19_800, 40_000.5]
    offsets = [-1800.5, -1800, 0, 1800, 1800.5]
    hits_df = create_small_df(
        spark,
        STAGED_TRANSACTION,
        [make_transaction("hit", at(1, second)) for second in alert_seconds * 2],
    )
    rows = [
        make_transaction(str(offset), at(1, second + offset))
        for second in alert_seconds
        for offset in offsets
    ]
    current_df = create_small_df(
        spark,
        STAGED_TRANSACTION,
        [*rows, make_transaction("other card", at(1), card="other")],
    )
    evidence_df = investigation.find_surrounding_transactions(
        hits_df, current_df, SkewProfile(), timedelta(minutes=30)
    )
    expected = [
        (at(1, second), str(offset))
        for second in alert_seconds
        for offset in offsets[1:-1]
    ]
    assert to_multiset(evidence_df.select("event_dt", "transaction_id")) == to_multiset(
        expected
    )


def test_sweep_thresholds_are_inclusive_and_days_without_hits_report_zero(
    spark, tmp_path
):
    events = [(0, "A"), (300, "B"), (600.5, "A"), (15_000.5, "B"), (29_401, "A")]
    rows = [
        make_transaction("1", at(1, second), terminal=terminal_id)
        for second, terminal_id in events
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=[*rows, make_transaction("undated", None, filed=day(2))],
        terminal_snapshots=[
            (name, "POS", f"city {name}", None, day(1)) for name in "AB"
        ],
    )
    sweep_df = queries.city_threshold_sweep(spark, data_dir).orderBy(
        "file_date", "limit_minutes"
    )
    assert [hit_count for (hit_count,) in to_tuples(sweep_df.select("hit_count"))] == [
        1,
        2,
        2,
        2,
        2,
        3,
    ] + [0] * 6


def test_offenders_are_ranked_by_rule_count_before_day_count(spark):
    def make_alert(passport: str | None, rule: str, day_num: int) -> tuple:
        return at(day_num), passport, None, None, rule, at(day_num + 1)

    frequent_alerts = [
        make_alert("often", "a", day_num) for day_num in (1, 1, 3, 4, 5, 7)
    ]
    report_df = create_small_df(
        spark,
        ALERT,
        [
            *frequent_alerts,
            make_alert("varied", "b", 1),
            make_alert("varied", "a", 1),
            make_alert(None, "a", 1),
        ],
    )
    assert sorted(to_tuples(investigation.rank_offenders(report_df))) == [
        ("often", 5, 5, 1, ("a",), 3, at(7), 2),
        ("varied", 2, 1, 2, ("a", "b"), 1, at(1), 1),
    ]


def test_city_pairs_combine_both_directions_and_flag_spelling_variants(spark, tmp_path):
    cities = {"A": "Омск", "B": "ОМСК ", "C": "Тула"}
    events = [("A", 0), ("B", 60), ("A", 90.5), ("C", 3690.5), ("A", 7291)]
    data_dir = write_tables(
        tmp_path,
        terminal_snapshots=[
            (terminal, "POS", city, None, day(1)) for terminal, city in cities.items()
        ],
        card_transactions=[
            make_transaction(str(n), at(1, second), terminal=terminal_id)
            for n, (terminal_id, second) in enumerate(events)
        ],
        case_reviews=[(1, "1", at(2), False), (2, "3", at(2), True)],
    )
    assert to_multiset(queries.city_pair_alerts(spark, data_dir)) == to_multiset(
        [
            ("ОМСК ", "Омск", 2, 1, 30, 1, 0, True),
            ("Омск", "Тула", 1, 1, 3600, 1, 1, False),
        ]
    )
