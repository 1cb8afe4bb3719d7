"""Tests for audit, data quality and activity queries against hand-calculated results."""

from cardwatch.sources.feed_names import (
    BLACKLIST,
    TERMINALS,
    TRANSACTIONS,
    format_file_name,
)
from tests.support.frames import at, to_multiset, day, make_transaction

RESENT_TRANSACTIONS = [
    make_transaction("1", at(1), 5),
    make_transaction("1", at(1), 7),
    make_transaction("1", None, filed=day(2)),
    make_transaction("1", at(1), 7, filed=day(3)),
    make_transaction("2", at(1), None, filed=day(3)),
    make_transaction("1", at(1), 9, card=None, filed=day(4)),
    make_transaction("3", at(5), 1, filed=day(4)),
]
TERMINAL_SNAPSHOT_ROWS = [
    ("A", "POS", "Ayr", None, day(1)),
    ("A", "ATM", "Ayr", None, day(1)),
    ("B", "POS", "Bath", None, day(1)),
    ("B", "POS", "Bath", None, day(1)),
    (None, "POS", None, None, day(1)),
    ("A", "POS", None, None, day(2)),
    ("B", "POS", "BATH", None, day(4)),
]


def client(client_id: str, passport: str, valid_to=None) -> tuple:
    return client_id, None, None, None, None, passport, valid_to, None, None, None


def test_transaction_corrections(result_of):
    assert result_of(
        "transaction_corrections", card_transactions=RESENT_TRANSACTIONS
    ) == to_multiset(
        [("1", day(3), day(1), (), 0), ("1", day(4), day(3), ("amount", "card_num"), 2)]
    )


def test_load_audit(result_of):
    assert result_of(
        "load_audit", card_transactions=RESENT_TRANSACTIONS
    ) == to_multiset(
        [
            (day(1), 2, 0, 2, 12, 1, 0, 0),
            (day(2), 1, 1, 0, 0, 0, 0, 0),
            (day(3), 2, 0, 2, 7, 1, 1, 2),
            (day(4), 2, 0, 2, 10, 1, 1, 1),
        ]
    )


def test_late_arrivals(result_of):
    assert result_of(
        "late_arrivals", card_transactions=RESENT_TRANSACTIONS
    ) == to_multiset([(day(1), 0, 1, 0.5), (day(1), 2, 1, 1.0), (day(5), -1, 1, 1.0)])


def test_staging_overwrites_snapshots_and_appends_transactions(result_of):
    assert result_of(
        "staging_write_modes",
        card_transactions=RESENT_TRANSACTIONS[:3],
        terminal_snapshots=TERMINAL_SNAPSHOT_ROWS,
    ) == to_multiset(
        [
            ("tmp_transactions", day(1), 2, 1, 12),
            ("tmp_transactions", day(2), 1, 1, 100),
            ("tmp_terminals", day(4), 1, 1, None),
        ]
    )


def test_attribute_changes_include_null_and_case_changes_across_snapshot_gaps(
    result_of,
):
    assert result_of(
        "terminal_attribute_changes", terminal_snapshots=TERMINAL_SNAPSHOT_ROWS
    ) == to_multiset(
        [
            ("A", day(2), "terminal_city", day(1), "Ayr", None),
            ("B", day(4), "terminal_city", day(1), "Bath", "BATH"),
        ]
    )


def test_history_drifts_when_attribute_becomes_null(result_of):
    drift = result_of("history_drift", terminal_snapshots=TERMINAL_SNAPSHOT_ROWS)
    assert drift == to_multiset([(day(2), "A", "terminal_city", None, "Ayr", at(2))])


def test_snapshot_validation(result_of):
    assert result_of(
        "snapshot_validation", terminal_snapshots=TERMINAL_SNAPSHOT_ROWS
    ) == to_multiset(
        [
            (TERMINALS, day(1), 5, 1, 2, 2, 1, 0, False),
            (TERMINALS, day(2), 1, 0, 1, 0, 0, 1, True),
            (TERMINALS, day(4), 1, 0, 1, 0, 0, 1, True),
        ]
    )


def test_references_are_matched_against_latest_available_snapshot(result_of):
    rows = [
        make_transaction("1", at(day_number), day_number, terminal="B")
        for day_number in range(5)
    ]
    rows.append(
        make_transaction("2", None, None, card="card ", terminal=None, filed=day(2))
    )
    cards = [("card", None, None, None)] * 2
    assert result_of(
        "unmatched_references",
        card_transactions=rows,
        terminal_snapshots=TERMINAL_SNAPSHOT_ROWS,
        cards=cards,
    ) == to_multiset(
        [
            ("terminal", "B", 3, 5, day(0), day(3)),
            ("card", "card ", 1, 0, day(2), day(2)),
        ]
    )


def test_master_integrity(result_of):
    cards = [
        ("twice", "a"),
        ("twice", "a"),
        ("torn", "a"),
        ("torn", None),
        (None, "nowhere"),
    ]
    actual = result_of(
        "master_integrity",
        cards=[(*card, None, None) for card in cards],
        accounts=[("a", None, "c", None, None), ("idle", None, "gone", None, None)],
        bank_clients=[client("c", "1"), client("alone", "2")],
    )
    assert actual == to_multiset(
        [
            ("cards", "repeated_row", "twice", 2),
            ("cards", "conflicting_key", "torn", 2),
            ("cards", "missing_parent", "torn", 1),
            ("cards", "null_key", None, 1),
            ("accounts", "missing_parent", "idle", 1),
            ("accounts", "unreferenced", "idle", 1),
            ("bank_clients", "unreferenced", "alone", 1),
        ]
    )


def test_feed_file_is_late_from_midnight_two_days_after_file_date(result_of):
    arrivals = [(TRANSACTIONS, at(3, -1)), (TRANSACTIONS, at(9)), (TERMINALS, at(3))]
    files = [
        (i, f"north/{format_file_name(feed, day(1))}", arrival_time, b"")
        for i, (feed, arrival_time) in enumerate(arrivals)
    ]
    assert result_of(
        "missing_feed_files", inbox_files=[*files, (9, "south/notes.txt", at(1), b"")]
    ) == to_multiset(
        [
            ("north", day(1), TERMINALS, "late", at(3)),
            ("north", day(1), BLACKLIST, "missing", None),
        ]
    )


def test_account_flow_counts_only_latest_version_of_successful_transactions(result_of):
    rows = [
        make_transaction("in", at(1), 50, kind="DEPOSIT"),
        make_transaction("out", at(1), 99),
        make_transaction("out", at(1), 20, filed=day(2)),
        make_transaction("refund", at(3), -5),
        make_transaction("declined", at(2), result="REJECT"),
    ]
    cards = [("card", account, None, None) for account in ("a", "b", None)]
    assert result_of(
        "account_daily_flow", card_transactions=rows, cards=cards
    ) == to_multiset([("b", day(1), 2, 50, 20, 30), ("b", day(3), 1, 0, -5, 35)])


def test_turnover_rollup_distinguishes_null_city_from_subtotal(result_of):
    rows = [
        make_transaction("1", at(1), 5, terminal="A"),
        make_transaction("2", at(1), 7, result="REJECT"),
    ]
    known_city_metrics = (1, 0, 1, 5)
    null_city_metrics = (1, 1, 1, 0)
    total_metrics = (2, 1, 1, 5)
    assert result_of(
        "turnover_rollup",
        card_transactions=rows,
        terminal_snapshots=TERMINAL_SNAPSHOT_ROWS,
    ) == to_multiset(
        [
            (3, day(1), "Ayr", "PAYMENT", *known_city_metrics),
            (3, day(1), None, "PAYMENT", *null_city_metrics),
            (2, day(1), "Ayr", None, *known_city_metrics),
            (2, day(1), None, None, *null_city_metrics),
            (1, day(1), None, None, *total_metrics),
            (0, None, None, None, *total_metrics),
        ]
    )


def test_blacklist_lookback_ignores_spaces_and_splits_spending_at_earliest_entry_date(
    result_of,
):
    actual = result_of(
        "blacklist_lookback",
        card_transactions=[
            make_transaction("1", at(2, -1), 5),
            make_transaction("2", at(2), 7),
        ],
        blacklist_snapshots=[
            ("1234", day(2), day(5)),
            ("12 34 ", day(3), day(5)),
            ("56", day(1), day(4)),
        ],
        cards=[("card", "a", None, None)] * 2,
        accounts=[("a", None, "c", None, None)],
        bank_clients=[client("c", "12 34"), client("delisted", "56")],
    )
    assert actual == to_multiset([("1234", day(2), 1, 5, 7, at(2))])


def test_expiry_watchlist_covers_today_through_thirty_days_ahead(result_of):
    expiry_dates = {str(day_number): day(day_number) for day_number in (0, 1, 31, 32)}
    actual = result_of(
        "expiry_watchlist",
        card_transactions=[
            make_transaction("1", at(1), card=card) for card in expiry_dates
        ],
        cards=[(key, key, None, None) for key in [*expiry_dates, "unused"]],
        accounts=[
            (account, valid_to, "c", None, None)
            for account, valid_to in (expiry_dates | {"unused": day(2)}).items()
        ],
        bank_clients=[client("c", "P", day(11))],
    )
    assert actual == to_multiset(
        [
            ("account", "1", day(1), 0, 1, at(1)),
            ("account", "31", day(31), 30, 1, at(1)),
            ("passport", "P", day(11), 10, 4, at(1)),
        ]
    )
