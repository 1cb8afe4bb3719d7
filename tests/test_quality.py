"""Edge case tests for the data quality checks."""

from cardwatch.plans.quality import queries
from tests.support.frames import at, to_multiset, day, make_transaction, write_tables


def test_terminal_is_delisted_from_first_snapshot_without_it_until_it_reappears(
    spark, tmp_path
):
    snapshot_days = {"steady": (1, 2, 3, 4), "closed": (1,), "flickering": (1, 3)}
    timestamps = [at(2, -1), at(2), at(3, -1), at(3), at(9)]
    data_dir = write_tables(
        tmp_path,
        terminal_snapshots=[
            (name, "POS", "Ayr", None, day(n))
            for name, days in snapshot_days.items()
            for n in days
        ],
        card_transactions=[
            make_transaction(str(ts), ts, terminal="flickering")
            for ts in timestamps * 2
        ],
    )
    assert to_multiset(queries.delisted_terminal_use(spark, data_dir)) == to_multiset(
        [
            ("closed", "Ayr", day(2), None, 0, 0, None),
            ("flickering", "Ayr", day(2), day(3), 2, 200, at(3, -1)),
            ("flickering", "Ayr", day(4), None, 1, 100, at(9)),
        ]
    )
