"""Generate a small bank dataset dense with edge cases: nulls, duplicates, ties, late arrivals and orphaned keys.

All names, passports, phones and card numbers are synthetic.
"""

import random
from datetime import timedelta

from tests.support.feed_files import build_transaction_file, workbook
from tests.support.frames import at, day, make_transaction

# Daylight saving time starts in New York on day 14. Day 16 has no files.
DAYS = (11, 12, 13, 14, 15, 17, 18)
CARDS = ["pooled"] * 6 + [f"card{n}" for n in range(12)] + ["unknown", None]
TERMINALS = ["T0"] * 4 + [f"T{n}" for n in range(1, 9)] + ["unlisted", None]
PASSPORTS = [f"00{n:02} 00000{n % 7}" for n in range(14)] + ["0001000001", "", None]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    reviews = [
        (
            n,
            rng.choice(transactions)[0],
            at(20, rng.randrange(3)),
            rng.choice([True, False, False, False, None]),
        )
        for n in range(150)
    ]
    return {
        "card_transactions": transactions,
        "terminal_snapshots": _generate_terminal_snapshots(rng),
        "blacklist_snapshots": _generate_blacklist_snapshots(rng),
        "case_reviews": [
            *reviews,
            *((n + 1000, *rest[:2], not rest[2]) for n, *rest in reviews[:30]),
            (2000, "?", at(20), True),
        ],
        "master_inserts": _generate_master_inserts(rng),
        "inbox_files": _generate_inbox_files(rng),
        **_generate_master_tables(rng),
    }


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for burst in range(420):
        start = at(
            rng.choice(DAYS),
            rng.choice([0, 7000, 40_000, 83_000, 85_900]) + 100 * rng.randrange(6),
        )
        event_time, card = start, rng.choice(CARDS)
        terminal = rng.choice(TERMINALS)
        oper_type = rng.choice(["PAYMENT", "WITHDRAW"])
        burst_size = rng.randint(1, 6)
        amount_step = rng.choice([-10, 10])
        for n in range(burst_size):
            event_time += timedelta(
                seconds=(
                    rng.choice([0, 0, 0.5, 1, 1, 2, 100, 400, 1200, 3600, 3600.5])
                    if burst % 2
                    else 1
                )
            )
            base_values = [
                f"{burst:03}{n}",
                event_time,
                500 + amount_step * n,
                card,
                oper_type,
                "SUCCESS" if n == burst_size - 1 else "REJECT",
                terminal,
            ]
            edge_cases = [
                rng.choice([None, "0010"]),
                None,
                rng.choice([None, 0, "-5.50", "9999999999999999.99"]),
                rng.choice(CARDS),
                rng.choice(["DEPOSIT", "DEPOSIT", "deposit", None]),
                rng.choice(["SUCCESS", "reject", None]),
                rng.choice(TERMINALS),
            ]
            values = [
                edge_case if rng.random() < 0.05 else value
                for value, edge_case in zip(base_values, edge_cases)
            ]
            on_time = rng.random() < 0.9 and event_time.day in DAYS
            rows.append(
                make_transaction(
                    *values,
                    filed=event_time.date() if on_time else day(rng.choice(DAYS)),
                )
            )
    redelivered = [(*row[:7], day(rng.choice(DAYS))) for row in rng.sample(rows, 60)]
    corrected = [(*row[:2], *rng.choice(rows)[2:]) for row in rng.sample(rows, 60)]
    rows += redelivered + corrected + rng.choices(rows[:300], k=80)
    rng.shuffle(rows)
    return rows


def _generate_terminal_snapshots(rng: random.Random) -> list[tuple]:
    choices = [
        ["ATM", "POS", None],
        ["Ayr", "Ayr", "ayr", "Ёж", "𝔸", None],
        ["1 Main St", '"2"; Side St', None],
    ]
    rows = []
    for terminal in [*(f"T{n}" for n in range(14)), None]:
        values = [rng.choice(options) for options in choices]
        for day_num in (12, 13, 14, 17, 18, 19):
            values = [
                rng.choice(options) if rng.random() < 0.25 else value
                for value, options in zip(values, choices)
            ]
            records = [values, values, [rng.choice(options) for options in choices]]
            rows += [
                (terminal, *record, day(day_num))
                for record in records[: rng.choice([0, 1, 1, 1, 1, 2, 3])]
            ]
    return rows


def _generate_blacklist_snapshots(rng: random.Random) -> list[tuple]:
    return [
        (
            passport,
            rng.choice([day(14), day(14), day(14), day(12), day(30), None]),
            day(day_num),
        )
        for passport in [*PASSPORTS, "chain0", "chain1", "chain9"]
        for day_num in (10, 12, 13, 15, 17, 18)
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2]))
    ]


def _generate_master_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def pick_expiry_date():
        return rng.choice([None, day(13), day(18), day(48), day(49)])

    accounts = [*(f"A{n}" for n in range(10)), None]
    clients = [*(f"C{n}" for n in range(9)), None]
    card_rows = [
        (card, rng.choice(accounts + ["gone"]), day(1), None)
        for card in CARDS[5:-2] + ["card0", "spare", None]
    ]
    account_rows = [
        (
            account,
            pick_expiry_date(),
            rng.choice(clients + ["gone"]),
            day(1),
            rng.choice([None, day(2)]),
        )
        for account in accounts + accounts[:3]
    ]
    client_rows = [
        (
            client,
            rng.choice(["Doe", None]),
            "Sam",
            rng.choice([" Lee", None]),
            day(-9000),
            rng.choice(PASSPORTS),
        )
        + (pick_expiry_date(), rng.choice(["+1", "+2", "", None]), day(1), None)
        for client in clients + clients[:2]
    ]
    chain_rows = [
        (
            f"L{n:02}",
            *[None] * 4,
            f"chain{n // 2}",
            None,
            f"+{(n + 1) // 2 + 2}",
            None,
            None,
        )
        for n in range(24)
    ]
    shared_identifier_rows = [
        (
            f"S{n:02}",
            *[None] * 4,
            "twenty" if n < 20 else None,
            None,
            "placeholder",
            None,
            None,
        )
        for n in range(21)
    ]
    return {
        "cards": card_rows + card_rows[1:2],
        "accounts": account_rows + account_rows[4:5],
        "bank_clients": client_rows
        + client_rows[3:4]
        + chain_rows
        + shared_identifier_rows,
    }


def _generate_master_inserts(rng: random.Random) -> list[tuple]:
    dates = ["2021-03-01"] * 8 + [
        None,
        "2021-02-29",
        "2021-3-1",
        "2021-03-01\n",
        " 2021-03-01",
        "0000-01-01",
        "",
    ]
    rows = []
    for insert_id in range(150):
        fields = [
            (
                "account",
                rng.choice(
                    [
                        f"A{rng.randrange(14)}",
                        f"A{rng.randrange(14)}",
                        None,
                        "𝔸" * 128,
                        "x" * 129,
                    ]
                ),
            ),
            ("create_dt", rng.choice(dates)),
            *rng.choice(
                [
                    [],
                    [],
                    [],
                    [("client", "C1")],
                    [("valid_to", "2030-01-01")],
                    [("account", "A1")],
                    [(None, "")],
                ]
            ),
        ]
        rng.shuffle(fields)
        names, literals = map(list, zip(*fields))
        names_and_literals = rng.choice(
            [(names, literals)] * 12
            + [(None, literals), (names, None), ([], []), (names, literals[1:])]
        )
        rows.append(
            (
                insert_id,
                rng.choice(["accounts"] * 5 + ["cards", "bank_clients", "Cards", None]),
                *names_and_literals,
            )
        )
    return [
        *rows,
        (
            1000,
            "bank_clients",
            ["phone", "date_of_birth", "client_id"],
            [" +1", "1990-12-31", None],
        ),
    ]


def _generate_inbox_files(rng: random.Random) -> list[tuple]:
    content_by_pattern = {
        "transactions_{}.txt": build_transaction_file([make_transaction("1", at(1))]),
        "terminals_{}.xlsx": workbook([["terminal_id"]]),
        "passport_blacklist_{}.xlsx": workbook([["date", "passport"]]),
        "terminals_{}.txt": b"",
        "~$terminals_{}.xlsx": b"",
        "transactions_{}.txt\n": b"",
    }
    rows = []
    for delivery_id in rng.sample(range(90), 90):
        pattern, content = rng.choice(list(content_by_pattern.items()))
        filename = pattern.format(rng.choice(["28022021", "01032021", "29022021"]))
        arrived_at = at(rng.randint(1, 3), rng.choice([0, 86_399]))
        rows.append(
            (
                delivery_id,
                rng.choice(["in/a/", "in/b_1/", ""]) + filename,
                arrived_at,
                rng.choice([content, content, b"x"]),
            )
        )
    return rows
