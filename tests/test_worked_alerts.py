"""Tests for alert, case review and streaming queries against hand-calculated results."""

import pytest

from cardwatch.plans.fraud.rules import CITY_CHANGE_EVENT, EXPIRED_PASSPORT_EVENT
from tests.support.frames import at, to_multiset, day, make_transaction

CARDHOLDER_TABLES = {
    "cards": [("card", "account", None, None)],
    "accounts": [("account", day(90), "client", None, None)],
    "bank_clients": [
        ("client", "Doe", "Sam", None, None, "P", day(0), "+0", None, None)
    ],
}


def listed(number: int, **cities: str | None) -> list[tuple]:
    return [
        (terminal, "POS", city, None, day(number)) for terminal, city in cities.items()
    ]


def make_cross_city_transactions(
    card: str, number: int = 1, seconds: float = 60, **overrides
) -> list[tuple]:
    return [
        make_transaction(
            f"{card} out", at(number), card=card, terminal="A", **overrides
        ),
        make_transaction(
            f"{card} back", at(number, seconds), card=card, terminal="B", **overrides
        ),
    ]


def reviewed(**verdicts: bool | None) -> list[tuple]:
    return [
        (i, name.replace("_", " "), at(9), verdict)
        for i, (name, verdict) in enumerate(verdicts.items())
    ]


TWO_CITY_TERMINALS = listed(1, A="Ayr", B="Bath")


def test_risk_propagates_between_defrauded_card_and_terminal(result_of):
    rows = [
        make_transaction(name, at(1), card=name, terminal=name)
        for name in ("fraud", "fraud", "cleared")
    ]
    reviews = [*reviewed(fraud=True, cleared=False), (9, "cleared", at(8), True)]
    actual = result_of(
        "fraud_risk_propagation", card_transactions=rows, case_reviews=reviews
    )
    # Closed form of ten iterations of s = 0.15 + 0.85 * (1 - s), starting from s = 1.
    card_score = (1 + 0.85**11) / 1.85
    expected = {
        ("card", "fraud", 1): card_score,
        ("terminal", "fraud", 1): 1 - card_score,
    }
    expected |= {("card", "cleared", 1): 0, ("terminal", "cleared", 1): 0}
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_restatement_withdraws_alert_on_correction_and_adds_alert_on_late_arrival(
    result_of,
):
    corrected = make_transaction(
        "wrong back", at(1, 60), card="wrong", terminal="A", filed=day(2)
    )
    rows = [
        *make_cross_city_transactions("true"),
        *make_cross_city_transactions("wrong"),
        corrected,
        make_cross_city_transactions("late", filed=day(2))[0],
        make_cross_city_transactions("late")[1],
    ]
    assert result_of(
        "alert_restatement",
        card_transactions=rows,
        terminal_snapshots=TWO_CITY_TERMINALS,
    ) == to_multiset(
        ("city_change", f"{card} back", status)
        for card, status in (
            ("true", "confirmed"),
            ("wrong", "withdrawn"),
            ("late", "added"),
        )
    )


def test_late_transaction_joins_terminal_snapshot_as_of_event_date(result_of):
    rows = [
        *make_cross_city_transactions("late", 2, 3600, filed=day(3)),
        *make_cross_city_transactions("slow", 2, 3601),
        *make_cross_city_transactions("moved", 3),
        *make_cross_city_transactions("unlisted", 0),
    ]
    terminals = TWO_CITY_TERMINALS + listed(3, A="Ayr", B="Ayr")
    assert result_of(
        "fraud_city_as_of", card_transactions=rows, terminal_snapshots=terminals
    ) == to_multiset([(day(3), "late", "late back", at(2, 3600), "Bath", at(2), "Ayr")])


def test_enrichment_uses_reference_data_as_of_each_run(result_of):
    first_txn, second_txn = (
        make_transaction("1", at(day_number), terminal="A") for day_number in (1, 2)
    )
    unmatched_txn = make_transaction("2", at(1), card=None, terminal=None)
    actual = result_of(
        "enriched_transactions",
        card_transactions=[
            first_txn,
            second_txn,
            unmatched_txn,
            make_transaction("3", None, filed=day(1)),
        ],
        terminal_snapshots=TWO_CITY_TERMINALS + listed(2, B="Bath"),
        blacklist_snapshots=[("P", day(7), day(2))],
        **CARDHOLDER_TABLES,
    )
    cardholder = ("account", day(90), "client", "Doe Sam ", "P", day(0))
    assert actual == to_multiset(
        [
            (*first_txn, *cardholder, "POS", "Ayr", None),
            (*second_txn, *cardholder, None, None, day(7)),
            (*unmatched_txn, *[None] * 9),
        ]
    )


def test_precision_counts_only_existing_transaction_ids_with_verdicts(result_of):
    rows = [
        *make_cross_city_transactions("a"),
        *make_cross_city_transactions("b"),
        *make_cross_city_transactions("c"),
        *make_cross_city_transactions("a", 2),
    ]
    reviews = reviewed(
        a_back=True,
        b_back=False,
        c_back=None,
        a_out=True,
        b_out=True,
        c_out=True,
        nowhere=True,
    )
    actual = result_of(
        "rule_precision",
        card_transactions=rows,
        terminal_snapshots=TWO_CITY_TERMINALS,
        case_reviews=reviews,
    )
    assert actual == to_multiset(
        [(rule, 3, 2, 1, 0.5, 0.25) for rule in ("city_change", "any_rule")]
        + [(rule, 0, 0, 0, None, 0.0) for rule in ("amount_probing", "amount_falling")]
    )


def test_alert_summary_aggregates_at_each_grouping_level(result_of):
    rows = [
        *make_cross_city_transactions("card"),
        *make_cross_city_transactions("unknown", seconds=90),
    ]
    city_metrics = (2, 1, 1, at(1, 60), at(1, 90))
    passport_metrics = (1, 1, 0, at(1), at(1))
    total_metrics = (3, 1, 1, at(1), at(1, 90))
    assert result_of(
        "alert_summary",
        card_transactions=rows,
        terminal_snapshots=TWO_CITY_TERMINALS,
        **CARDHOLDER_TABLES,
    ) == to_multiset(
        [
            ("day_rule", day(2), CITY_CHANGE_EVENT, *city_metrics),
            ("day_rule", day(2), EXPIRED_PASSPORT_EVENT, *passport_metrics),
            ("rule", None, CITY_CHANGE_EVENT, *city_metrics),
            ("rule", None, EXPIRED_PASSPORT_EVENT, *passport_metrics),
            ("day", day(2), None, *total_metrics),
            ("total", None, None, *total_metrics),
        ]
    )


def test_exposure_starts_after_alert_and_splits_at_report_time(result_of):
    rows = [
        *make_cross_city_transactions("card"),
        make_transaction("waiting", at(2, -1), 5),
        make_transaction("later", at(2), -7),
        make_transaction("unpriced", at(3), None),
        make_transaction("deposit", at(3), kind="DEPOSIT"),
        make_transaction("declined", at(3), result="REJECT"),
    ]
    actual = result_of(
        "post_alert_exposure",
        card_transactions=rows,
        terminal_snapshots=TWO_CITY_TERMINALS,
    )
    assert actual == to_multiset([("card", at(1, 60), at(2), 1, 5, 2, -7)])


def test_terminals_rank_by_card_count_then_alert_count_then_id(result_of):
    visits = [*((terminal, "x") for terminal in "BCDEFG"), ("G", "y"), ("F", "x")]
    rows = [
        make_transaction("1", at(1, 7200 * i + offset), card=card, terminal=terminal)
        for i, (destination, card) in enumerate(visits)
        for offset, terminal in enumerate(("A", destination))
    ]
    terminals = listed(1, A="Ayr", **dict.fromkeys("BCDEFG", "Bath"))
    expected_ranking = [("G", 2, 2), ("F", 1, 2), ("B", 1, 1), ("C", 1, 1), ("D", 1, 1)]
    actual = result_of(
        "terminal_alert_ranking", card_transactions=rows, terminal_snapshots=terminals
    )
    assert actual == to_multiset(
        ("Bath", rank, *row, 0) for rank, row in enumerate(expected_ranking, 1)
    )


def test_common_purchase_points_attribute_fraud_only_to_earlier_visits(result_of):
    visits = {"before": (1, "abcde"), "during": (2, "abcde"), "small": (1, "abcd")}
    rows = [
        make_transaction(
            f"{card} {terminal}", at(day_number), card=card, terminal=terminal
        )
        for terminal, (day_number, cards) in visits.items()
        for card in cards
    ]
    actual = result_of(
        "common_purchase_points",
        card_transactions=rows,
        case_reviews=reviewed(a_during=True),
    )
    assert actual == to_multiset(
        [("before", 5, 1, 0.2, 2.0), ("during", 5, 0, 0.0, 0.0)]
    )


def test_city_change_stream_retains_state_for_exactly_one_hour_across_midnight(
    result_of,
):
    rows = [
        make_transaction(
            terminal, event_time, card=card, terminal=terminal, filed=day(file_day)
        )
        for card, gap_seconds, first_file_day in (
            ("hour", 3600, 1),
            ("longer", 3601, 1),
            ("late", 1, 2),
        )
        for terminal, event_time, file_day in (
            ("A", at(2, -gap_seconds), first_file_day),
            ("B", at(2), 2),
        )
    ]
    actual = result_of(
        "stream_city_change",
        card_transactions=rows,
        terminal_snapshots=TWO_CITY_TERMINALS + listed(2, B="Bath"),
    )
    assert actual == to_multiset([("hour", "B", at(2), "Bath", at(2, -3600), "Ayr")])


def test_decline_windows_are_end_exclusive_and_accept_rows_two_days_late(result_of):
    declines = [
        ("a", 0, 1),
        ("a", 1, 1),
        (None, 2, 1),
        ("b", 300, 1),
        ("c", 599, 3),
        ("b", 600, 1),
        ("d", 400, 4),
    ]
    rows = [
        make_transaction(
            "1", at(1, seconds), card=card, result="REJECT", filed=day(file_day)
        )
        for card, seconds, file_day in declines
    ]
    actual = result_of(
        "stream_terminal_declines",
        card_transactions=[*rows, make_transaction("2", at(1, 5))],
    )
    assert actual == to_multiset([("terminal", at(1), 6, 5, 3)])


def test_screening_uses_latest_blacklist_as_of_file_date(result_of):
    rows = [
        make_transaction(str(file_day), at(1), filed=day(file_day))
        for file_day in range(1, 5)
    ]
    blacklist_rows = [
        ("P", None, day(2)),
        ("P", day(9), day(2)),
        ("other", day(1), day(4)),
    ]
    assert result_of(
        "stream_blacklist_screening",
        card_transactions=rows,
        blacklist_snapshots=blacklist_rows,
        **CARDHOLDER_TABLES,
    ) == to_multiset(
        (str(file_day), at(1), "card", 100, day(file_day), "P", day(9), day(2))
        for file_day in (2, 3)
    )
