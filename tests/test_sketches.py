"""Compare sketch-based estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardwatch.operators import bloom
from cardwatch.plain_sql import build_sql_statement
from cardwatch.plans.sketches import queries, resent_ids
from cardwatch.sources.tables import Inputs
from tests.support.frames import (
    at,
    to_multiset,
    read_table,
    run_sql,
    make_transaction,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write data with too many distinct values for exact sketches and cards just above and below the heavy-hitter bounds."""
    rng = random.Random(2)
    cards = ["heavy"] * 450 + ["light"] * 359
    cards += [str(rng.randrange(70_000)) for _ in range(90_000 - len(cards))]
    rng.shuffle(cards)
    rows = [
        make_transaction(
            str(rng.randrange(900_000)),
            at(rng.choice([1, 7, 7, 8])),
            Decimal(rng.randrange(10**18)) / 100,
            card,
        )
        for card in cards
    ]
    terminals = [
        ("terminal", "POS", "Ayr", None, at(day_number).date())
        for day_number in (1, 7, 8)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        card_transactions=rows,
        terminal_snapshots=terminals,
    )


@pytest.fixture(params=["messy_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_cards(spark, data_dir):
    cities = {
        (terminal, file_date): city
        for terminal, file_date, city in to_tuples(
            run_sql(data_dir, build_sql_statement("listed_cities"))
        )
    }
    cards_by_city_date = defaultdict(list)
    for _, timestamp, _, card, _, _, terminal, file_date in read_table(
        data_dir, "card_transactions"
    ):
        if (
            timestamp
            and card
            and terminal
            and (city := cities.get((terminal, file_date)))
        ):
            cards_by_city_date[city, file_date].append(card)
    estimates = to_tuples(queries.approx_active_cards(spark, data_dir))
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(cards)) for key, cards in cards_by_city_date.items()
    )
    for city, file_date, _, daily_estimate, weekly_estimate in estimates:
        weekly_cards = {
            card
            for days_ago in range(7)
            for card in cards_by_city_date.get(
                (city, file_date - timedelta(days=days_ago)), []
            )
        }
        assert daily_estimate == pytest.approx(
            len(set(cards_by_city_date[city, file_date])), rel=0.05
        )
        assert weekly_estimate == pytest.approx(len(weekly_cards), rel=0.05)


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for _, timestamp, amount, _, oper_type, _, _, file_date in read_table(
        data_dir, "card_transactions"
    ):
        if timestamp and amount is not None:
            groups[file_date, oper_type].append(amount)
    estimates = to_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for file_date, oper_type, row_count, *quantiles in estimates:
        amounts, tolerance = sorted(groups[file_date, oper_type]), 0.002 * row_count + 1
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_heavy_hitters(spark, data_dir):
    rows = read_table(data_dir, "card_transactions")
    heavy_hitters = to_tuples(queries.approx_heavy_hitters(spark, data_dir))
    for key_type, column_index in (("card", 3), ("terminal", 6)):
        counts = Counter(
            row[column_index] for row in rows if row[column_index] is not None
        )
        total, estimates = counts.total(), {
            value: row_count
            for row_key_type, value, row_count in heavy_hitters
            if row_key_type == key_type
        }
        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        assert all(
            counts[value] >= 0.004 * total
            and abs(counts[value] - estimate) <= 0.001 * total
            for value, estimate in estimates.items()
        )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    date_id_pairs = {
        (row[7], row[0])
        for row in read_table(data_dir, "card_transactions")
        if row[0] and row[1]
    }
    first_seen = set(
        {
            transaction_id: (file_date, transaction_id)
            for file_date, transaction_id in sorted(date_id_pairs, reverse=True)
        }.values()
    )
    candidates = to_tuples(queries.resent_id_prefilter(spark, data_dir))
    assert (
        len(candidates) == len(set(candidates))
        and date_id_pairs - first_seen <= set(candidates) <= date_id_pairs
    )
    assert len(first_seen.intersection(candidates)) <= 0.01 * len(first_seen)
    assert min(date_id_pairs)[0] < min(candidates)[0]


def test_incremental_bloom_filters_match_batch_result(spark, warehouse, messy_dir):
    transactions_df = Inputs(spark, messy_dir).transactions()
    for cutoff_day in (12, 15, 15, 31):
        resent_ids.store_id_filters(
            warehouse, transactions_df.filter(f"day(file_date) <= {cutoff_day}")
        )
    assert to_multiset(
        resent_ids.find_resent_candidates(warehouse, transactions_df)
    ) == to_multiset(queries.resent_id_prefilter(spark, messy_dir))


@given(key_count=st.integers(1, 10**12), filter_no=st.integers(1, 5000))
def test_bloom_filters_meet_false_positive_budget(key_count, filter_no):
    block_count = bloom.block_count(key_count, filter_no, 0.005)
    assert bloom.false_positive_rate(key_count / block_count) <= 0.005 / (
        filter_no * (filter_no + 1)
    )
