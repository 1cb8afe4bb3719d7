"""Tests for stored SCD Type 2 histories and transaction versions, using a reference model that updates in place."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import product

import pytest

from cardwatch.operators.history import Dimension
from cardwatch.plans.history import facts
from cardwatch.plans.history.dimensions import BLACKLIST, StoredHistory
from cardwatch.schemas import (
    DATE,
    INT,
    STAGED_BLACKLIST_ENTRY,
    STAGED_TRANSACTION,
    TEXT,
    create_small_df,
    make_schema,
)
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse
from tests.support.frames import (
    assert_matches_sql,
    at,
    to_multiset,
    day,
    make_transaction,
    to_tuples,
)

OPEN_END_DTTM = datetime(5999, 12, 31, 23, 59, 59)
SHOPS = Dimension(
    "shops",
    make_schema(region=INT, shop=INT, **{"sign colour": TEXT, "order": TEXT}),
    keys=("region", "shop"),
)
SHOP_SNAPSHOT_SCHEMA = make_schema(SHOPS.schema, file_date=DATE)
# The snapshot for day 9 is delivered but empty.
DATES = tuple(map(day, (1, 2, 3, 5, 6, 9)))


def generate_all_key_histories() -> list[tuple]:
    """Generate snapshot rows with one key per five-date sequence of states: absent, present or present with nulls."""
    states = [None, ("red", "a"), ("red", None), ("red", "b"), (None, "b")]
    return [
        (*divmod(key_index, 50), *state, snapshot_date)
        for key_index, state_sequence in enumerate(product(states, repeat=5))
        for state, snapshot_date in zip(state_sequence, DATES)
        if state
    ]


def build_reference_history(rows: list[tuple], dimension: Dimension) -> list[tuple]:
    required_indices = [dimension.tracked.index(name) for name in dimension.required]
    history: dict[tuple, list[list]] = {}
    for snapshot_date in DATES:
        load_time = datetime.combine(
            snapshot_date + timedelta(days=1), datetime.min.time()
        )
        snapshot = {row[:2]: row[2:4] for row in rows if row[4] == snapshot_date}
        for key in snapshot.keys() | history.keys():
            versions, incoming = history.setdefault(key, []), snapshot.get(key)
            current = next(
                (
                    values
                    for values, deleted, _, end in versions
                    if end == OPEN_END_DTTM and not deleted
                ),
                None,
            )
            if incoming == current or (
                incoming and any(incoming[index] is None for index in required_indices)
            ):
                continue
            if (
                incoming
                and current
                and not dimension.null_safe
                and all(
                    a is None or b is None or a == b for a, b in zip(incoming, current)
                )
            ):
                continue
            for version in versions:
                if version[3] == OPEN_END_DTTM and (current or dimension.gapless):
                    version[3] = (
                        load_time
                        if dimension.gapless
                        else load_time - timedelta(seconds=1)
                    )
            versions.append(
                [incoming or current, int(incoming is None), load_time, OPEN_END_DTTM]
            )
    return [
        (*key, *values, *rest)
        for key, versions in history.items()
        for values, *rest in versions
    ]


def collect_history(store: StoredHistory):
    return to_multiset(
        store.history().select(
            *store.dimension.schema.names, "deleted_flg", "start_dttm", "end_dttm"
        )
    )


@pytest.mark.parametrize(
    "dimension",
    [
        SHOPS,
        replace(SHOPS, required=("order",)),
        replace(SHOPS, null_safe=True, gapless=True),
    ],
    ids=["plain", "required", "gapless"],
)
@pytest.mark.parametrize(
    "cuts", [(6,), (1, 2, 4, 4, 6)], ids=["at once", "in steps with a retry"]
)
def test_history_matches_reference_model(spark, warehouse, dimension, cuts):
    rows = generate_all_key_histories()
    store = StoredHistory(warehouse, dimension)
    feed = Feed(create_small_df(spark, SHOP_SNAPSHOT_SCHEMA, rows), DATES)
    for cutoff in cuts:
        store.merge(feed.on(DATES[:cutoff]))
    assert collect_history(store) == to_multiset(
        build_reference_history(rows, dimension)
    )


def test_repair_matches_history_and_version_ids_of_in_order_load(spark, warehouse):
    feed = Feed(
        create_small_df(spark, SHOP_SNAPSHOT_SCHEMA, generate_all_key_histories()),
        DATES,
    )
    in_order = StoredHistory(Warehouse.temporary(spark), SHOPS)
    repaired = StoredHistory(warehouse, SHOPS)
    in_order.merge(feed)
    repaired.merge(feed.without([day(2), day(5)]))
    with pytest.raises(ValueError, match="use repair"):
        repaired.merge(feed)
    with pytest.raises(ValueError, match="needs the snapshots"):
        repaired.repair(feed.on([day(2)]))
    for _ in range(2):
        repaired.repair(feed)
        assert collect_history(repaired) == collect_history(in_order)
    id_counts = to_multiset(repaired.changes().select("version_id"))
    assert (
        id_counts == to_multiset(in_order.changes().select("version_id"))
        and max(id_counts.values()) == 1
    )


def test_rejected_snapshot_rows_are_quarantined_and_excluded_from_view(
    spark, warehouse
):
    entries = [(None, day(1)), (None, day(1)), ("undated", None), ("once", day(1))]
    entries += [
        ("often", None),
        ("often", day(1)),
        ("often", day(2)),
        ("often", day(2)),
        ("often", day(2)),
    ]
    store = StoredHistory(warehouse, BLACKLIST)
    store.merge(
        Feed.of(
            create_small_df(
                spark, STAGED_BLACKLIST_ENTRY, [(*entry, day(3)) for entry in entries]
            )
        )
    )
    assert to_multiset(
        warehouse.read(store.quarantine).drop("file_date")
    ) == to_multiset(
        [
            (None, day(1), "null_key", 2),
            ("undated", None, "missing_value", 1),
            ("often", None, "missing_value", 1),
            ("often", day(1), "repeated_key", 1),
            ("often", day(2), "repeated_key", 2),
        ]
    )
    store.publish_view()
    view = spark.sql("SELECT passport, entry_date FROM v_passport_blacklist")
    assert sorted(to_tuples(view)) == [("often", day(2)), ("once", day(1))]


def test_dimension_rejects_unknown_key_columns():
    with pytest.raises(ValueError, match="no columns"):
        replace(SHOPS, keys=("town",))


@pytest.mark.parametrize("order", [(1, 2, 2, 3), (3, 1, 2)])
def test_incremental_version_loads_are_idempotent_and_order_independent(
    spark, warehouse, order
):
    duplicate = make_transaction("1", at(1))
    rows = [
        duplicate,
        duplicate,
        (*duplicate[:7], day(3)),
        make_transaction("1", None, filed=day(2)),
        make_transaction("01", at(2)),
    ]
    rows += [make_transaction(None, at(1)), make_transaction(None, at(2))]
    feed = Feed.of(create_small_df(spark, STAGED_TRANSACTION, rows))
    for day_num in order:
        facts.append_versions(warehouse, feed.on([day(day_num)]))
    versions = facts.read_versions(warehouse, scored_runs=[at(2)])
    assert to_multiset(
        versions.select(
            "transaction_id", "create_dttm", "update_dttm", "fraud_processed"
        )
    ) == to_multiset(
        [("1", at(2), at(4, -1), True)] * 2
        + [
            ("1", at(4), OPEN_END_DTTM, False),
            ("01", at(3), OPEN_END_DTTM, False),
            (None, at(2), OPEN_END_DTTM, True),
            (None, at(3), OPEN_END_DTTM, False),
        ]
    )
    assert versions.select("version_id").distinct().count() == 6
    assert to_tuples(
        warehouse.read(facts.VERSIONS_QUARANTINE).select("file_date", "reason")
    ) == [(day(2), "missing_time")]
    counts = warehouse.read(facts.LOAD_COUNTS).select(
        "file_date", "rows_received", "rows_loaded"
    )
    assert sorted(to_tuples(counts)) == [(day(1), 3, 3), (day(2), 3, 2), (day(3), 1, 1)]


def test_new_rows_for_loaded_date_are_appended_as_separate_batch(spark, warehouse):
    def load_amounts(*amounts: int, batch: str | None = None) -> None:
        df = create_small_df(
            spark,
            STAGED_TRANSACTION,
            [make_transaction("1", at(1), amount) for amount in amounts],
        )
        facts.append_versions(warehouse, Feed.of(df), batch)

    for amounts in ([1], [2], [2], [1, 2], [1, 2, 2]):
        load_amounts(*amounts)
    for _ in range(2):
        load_amounts(1, batch="named")
    assert sorted(
        to_tuples(
            facts.read_versions(warehouse).select(
                "create_dttm", "update_dttm", "amount"
            )
        )
    ) == [
        (at(2), at(2), 1),
        (at(2, 1), at(2, 1), 2),
        (at(2, 2), at(2, 2), 2),
        (at(2, 3), OPEN_END_DTTM, 1),
    ]


def test_upserts_in_any_order_with_retries_and_compaction(spark, warehouse, messy_dir):
    feed = Feed.of(Inputs(spark, messy_dir).transactions())
    shuffled_dates = random.Random(3).sample(feed.dates, len(feed.dates))
    facts.upsert_latest(warehouse, feed.on(shuffled_dates[:2]))
    facts.upsert_latest(warehouse, feed.on(shuffled_dates[1:4]))
    facts.compact_latest(warehouse)
    assert len(warehouse.loads(facts.LATEST)) == 1
    facts.upsert_latest(warehouse, feed)
    assert_matches_sql(facts.read_latest(warehouse), messy_dir, "current_transactions")
    accepted_count = (
        facts.read_latest(warehouse).selectExpr("sum(delivery_count)").first()[0]
    )
    assert (
        accepted_count + warehouse.read(facts.LATEST_QUARANTINE).count()
        == feed.rows.count()
    )
