"""Daily Bloom filters for detecting transaction ids that may already have been loaded."""

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_in
from cardwatch.operators import bloom
from cardwatch.operators.grouping import aggregate_by
from cardwatch.plans.transactions import HAS_ID_AND_DATE
from cardwatch.storage.warehouse import Table, Warehouse

ID_BLOOM_FILTERS = Table("transaction_id_filters", bloom.FILTER_SCHEMA)

# Upper bound on the combined false positive rate, regardless of how many days are stored.
FALSE_POSITIVE_RATE = 0.005
# The error budgets from filter n onward sum to 1/n of the total. A high start keeps budgets and sizes stable for months.
_FIRST_FILTER_NO = 100


def store_id_filters(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Store a Bloom filter of transaction ids for each date that does not have one yet.

    Filter sizes never decrease, so a low-volume day has the same size as adjacent days and can share their probe.
    """
    stored_dates = warehouse.dates(ID_BLOOM_FILTERS)
    pending_df = transactions.filter(
        f"{HAS_ID_AND_DATE} AND NOT {date_in('file_date', stored_dates)}"
    )
    row_counts = dict(
        sorted(aggregate_by(pending_df, ["file_date"], "count(*)").collect())
    )
    if not row_counts:
        return
    num_blocks = max(
        bloom.get_first_dates_by_size(warehouse.read(ID_BLOOM_FILTERS)), default=1
    )
    blocks_by_date = {}
    for filter_no, (day, row_count) in enumerate(
        row_counts.items(), start=len(stored_dates) + _FIRST_FILTER_NO
    ):
        blocks_by_date[day] = num_blocks = max(
            num_blocks,
            bloom.block_count(
                row_count, filter_no, FALSE_POSITIVE_RATE * _FIRST_FILTER_NO
            ),
        )
    with warehouse.load(blocks_by_date) as load:
        load.append(
            ID_BLOOM_FILTERS,
            bloom.build_filters(pending_df, "transaction_id", blocks_by_date),
        )


def find_resent_candidates(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Return the dates and ids to look up in the fact table, with no false negatives for earlier stored dates."""
    return bloom.probe_earlier_filters(
        transactions.filter(HAS_ID_AND_DATE),
        "transaction_id",
        warehouse.read(ID_BLOOM_FILTERS),
    )
