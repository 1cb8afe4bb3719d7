"""Boundary cases for the five fraud rules. All personal and document data is synthetic."""

from datetime import timedelta

import pytest

from cardwatch.plans.fraud import queries, rules
from cardwatch.plans.fraud.export import EXPORT, export_report
from cardwatch.plans.fraud.scoring import detect_daily_hits
from cardwatch.plans.transactions import SkewProfile
from cardwatch.schemas import ALERT, STAGED_TRANSACTION, create_small_df
from tests.support.frames import (
    at,
    to_multiset,
    day,
    settings,
    make_transaction,
    to_tuples,
    write_tables,
)

RESULTS = {"S": "SUCCESS", "R": "REJECT", "N": None}
TYPES = {"P": "PAYMENT", "W": "WITHDRAW", "D": "DEPOSIT"}

# Per card: offsets in seconds, amounts, results, types, and whether the last row triggers the rising and falling rules.
ATTEMPTS = {
    "five rising": (
        [0, 60, 120, 180, 240],
        [10, 20, 30, 40, 50],
        "RRRRS",
        "PPPPP",
        True,
        False,
    ),
    "only four rows": (
        [0, 60, 120, 180],
        [20, 30, 40, 50],
        "RRRS",
        "PPPP",
        False,
        False,
    ),
    "falling": ([0, 60, 120, 180], [50, 40, 30, 20], "RRRS", "PPPP", False, True),
    "exactly 20 minutes": (
        [0, 7200, 7260, 7320, 8400],
        [10, 20, 30, 40, 50],
        "SRRRS",
        "PPPPP",
        True,
        False,
    ),
    "half a second over": (
        [0, 7200, 7260, 7320, 8400.5],
        [10, 20, 30, 40, 50],
        "SRRRS",
        "PPPPP",
        False,
        False,
    ),
    "two successes": (
        [0, 60, 120, 180, 240],
        [10, 20, 30, 40, 50],
        "RRSRS",
        "PPPPP",
        False,
        False,
    ),
    "equal amounts": (
        [0, 60, 120, 180, 240],
        [10, 20, 30, 30, 50],
        "RRRRS",
        "PPPPP",
        False,
        False,
    ),
    "deposit between": (
        [0, 60, 120, 150, 180, 240],
        [10, 20, 30, 5, 40, 50],
        "RRRSRS",
        "PPPDPP",
        True,
        False,
    ),
    "mixed types": (
        [0, 60, 120, 180, 240, 300],
        [100, 1, 200, 2, 300, 3],
        "SSRRRS",
        "PWPWPW",
        True,
        False,
    ),
    "null results": (
        [0, 60, 120, 180, 240],
        [10, 20, 30, 40, 50],
        "RNNNS",
        "PPPPP",
        True,
        False,
    ),
    "across midnight": (
        [86280, 86340, 86399, 86400, 86460],
        [10, 20, 30, 40, 50],
        "RRRRS",
        "PPPPP",
        False,
        False,
    ),
}
ATTEMPT_ROWS = [
    make_transaction(
        str(n), at(1, offset), amount, card, TYPES[type_code], RESULTS[result_code]
    )
    for card, case in ATTEMPTS.items()
    for n, (offset, amount, result_code, type_code) in enumerate(zip(*case[:4]))
]


def holder(
    name: str, passport_valid_to=None, account_valid_to=None
) -> dict[str, tuple]:
    """Build a cardholder's dimension rows, using `name` as the client ID and the passport, account and card number."""
    return {
        "cards": (name, name, None, None),
        "accounts": (name, account_valid_to, name, None, None),
        "bank_clients": (
            name,
            "Doe",
            "Sam",
            None,
            None,
            name,
            passport_valid_to,
            "+0",
            None,
            None,
        ),
    }


def masters(*holders: dict[str, tuple]) -> dict[str, list[tuple]]:
    return {table: [rows[table] for rows in holders] for table in holders[0]}


def test_amount_rules(spark, tmp_path):
    data_dir = write_tables(tmp_path, card_transactions=ATTEMPT_ROWS)
    for query, flag_index in (
        (queries.fraud_amount_probing, 4),
        (queries.fraud_amount_falling, 5),
    ):
        expected = [
            (card, at(1, case[0][-1]))
            for card, case in ATTEMPTS.items()
            if case[flag_index]
        ]
        assert to_multiset(
            query(spark, data_dir).select("card_num", "event_dt")
        ) == to_multiset(expected)


def test_amount_probing_rule_is_configurable(spark):
    custom_rule = rules.AmountProbingRule(comparisons=3, span=timedelta(minutes=3))
    hits_df = detect_daily_hits(
        create_small_df(spark, STAGED_TRANSACTION, ATTEMPT_ROWS),
        None,
        SkewProfile(),
        [custom_rule],
    )
    cards = {card for (card,) in to_tuples(hits_df.select("card_num"))}
    assert cards == {
        "five rising",
        "only four rows",
        "deposit between",
        "mixed types",
        "null results",
    }
    with pytest.raises(ValueError, match="comparisons"):
        rules.AmountProbingRule(comparisons=5)


def test_city_change_rule(spark, tmp_path):
    events_by_card = {
        "an hour": [(0, "A"), (3600, "B")],
        "just over": [(0, "A"), (3600.5, "B")],
        "there and back": [(0, "A"), (60, "B"), (120, "A")],
        "via nowhere": [(0, "A"), (60, "unlisted"), (120, "B")],
        "two files": [(86_100, "A"), (86_700, "B")],
        None: [(0, "A"), (1, "B")],
    }
    rows = [
        make_transaction("1", at(1, offset), card=card, terminal=terminal_id)
        for card, events in events_by_card.items()
        for offset, terminal_id in events
    ]
    terminals = [(name, "POS", f"city {name}", None, day(1)) for name in "AB"]
    data_dir = write_tables(
        tmp_path,
        card_transactions=rows,
        terminal_snapshots=terminals,
        **masters(holder("an hour")),
    )
    assert to_multiset(
        queries.fraud_city_change(spark, data_dir).select(
            "card_num", "event_dt", "fio", "report_dt"
        )
    ) == to_multiset(
        [
            ("an hour", at(1, 3600), "Doe Sam ", at(2)),
            ("there and back", at(1, 60), None, at(2)),
            ("there and back", at(1, 120), None, at(2)),
            (None, at(1, 1), None, at(2)),
        ]
    )
    cross_batch_df = queries.fraud_city_cross_batch(spark, data_dir).filter(
        "file_date != previous_file_date"
    )
    assert to_tuples(cross_batch_df.select("card_num")) == [("two files",)]


def test_card_with_multiple_holders(spark, tmp_path):
    amounts = [1, 2, 3, 4, 5, 4, 3, 2, 1]
    rows = [
        make_transaction(
            str(n),
            at(1, n),
            amount,
            result="SUCCESS" if n in (4, 8) else "REJECT",
            terminal="AB"[n == 8],
        )
        for n, amount in enumerate(amounts)
    ]
    dimensions = masters(holder("first"), holder("second"))
    dimensions["cards"] = [
        ("card", account, None, None) for account in ("first", "second", "unknown")
    ]
    terminals = [(name, "POS", f"city {name}", None, day(1)) for name in "AB"]
    data_dir = write_tables(
        tmp_path, card_transactions=rows, terminal_snapshots=terminals, **dimensions
    )
    for query, expected_passports in (
        (queries.fraud_city_change, ["second"]),
        (queries.fraud_amount_probing, []),
        (queries.fraud_amount_falling, ["first", "second", None]),
    ):
        assert to_multiset(query(spark, data_dir).select("passport")) == to_multiset(
            zip(expected_passports)
        )
    assert (
        queries.fraud_amount_probing(
            spark, write_tables(tmp_path / "unheld", card_transactions=rows)
        ).count()
        == 1
    )


def test_expiry_rules_exclude_last_valid_day_and_report_each_client_once_per_run(
    spark, tmp_path
):
    timestamps = [at(1, 86_399), at(2, 5), at(2), at(3, 7)]
    rows = [
        make_transaction("1", timestamp, card=card)
        for timestamp in timestamps
        for card in ("passport", "account", "timeless")
    ]
    dimensions = masters(
        holder("passport", passport_valid_to=day(1)),
        holder("account", account_valid_to=day(1)),
        holder("timeless"),
    )
    data_dir = write_tables(tmp_path, card_transactions=rows, **dimensions)
    for query, passport, event_type in (
        (queries.fraud_expired_passport, "passport", "просроченный паспорт"),
        (queries.fraud_expired_account, "account", "не действующий договор"),
    ):
        assert sorted(to_tuples(query(spark, data_dir))) == [
            (at(2), passport, "Doe Sam ", "+0", event_type, at(3)),
            (at(3, 7), passport, "Doe Sam ", "+0", event_type, at(4)),
        ]


def test_blacklist_date_as_upper_and_lower_bound(spark, tmp_path):
    day_by_card = {"before": 1, "on": 2, "after": 3, "delisted": 4}
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            make_transaction("1", at(day_number), card=name)
            for name, day_number in day_by_card.items()
        ],
        blacklist_snapshots=[
            *((name, day(2), day(1)) for name in day_by_card),
            ("other", day(2), day(4)),
        ],
        **masters(*map(holder, day_by_card)),
    )
    assert sorted(
        to_tuples(
            queries.fraud_blacklisted_passport(spark, data_dir).select("passport")
        )
    ) == [
        ("before",),
        ("on",),
    ]
    assert sorted(
        to_tuples(queries.fraud_blacklisted_since(spark, data_dir).select("passport"))
    ) == [("after",), ("on",)]


def test_export_is_sorted_and_overwrites_previous_export(spark, warehouse):
    alerts = [
        (at(1, n % 20), None, None, None, "ab"[n % 3 == 0], at(2)) for n in range(100)
    ]
    export_report(warehouse, create_small_df(spark, ALERT, alerts[:5]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_dir = export_report(warehouse, create_small_df(spark, ALERT, alerts))
    files = sorted(spark.read.parquet(export_dir).inputFiles())
    exported = [row for file in files for row in to_tuples(spark.read.parquet(file))]
    sorted_alerts = sorted(alerts, key=lambda alert: (at(9) - alert[0], alert[4]))
    assert len(files) > 1 and exported == [
        (*alert, sorted_alerts.index(alert) + 1) for alert in sorted_alerts
    ]
    assert to_multiset(warehouse.read(EXPORT)) == to_multiset(exported)
