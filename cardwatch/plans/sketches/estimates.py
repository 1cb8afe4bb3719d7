"""Single-scan estimates of distinct cards, amount quantiles and heavy-hitter cards and terminals."""

from pyspark.sql import DataFrame

from cardwatch.operators.grouping import aggregate_by
from cardwatch.plans.transactions import HAS_DATE, SkewProfile, with_listed_city
from cardwatch.schemas import BYTES, DATE, LONG, TEXT, make_schema
from cardwatch.sources.feeds import Feed
from cardwatch.storage.warehouse import Table, Warehouse

CARD_SKETCHES = Table(
    "active_card_sketches",
    make_schema(city=TEXT, file_date=DATE, row_count=LONG, cards=BYTES),
)

# 2^14 HyperLogLog buckets take 8 KB and have a standard error of 0.8 percent.
CARD_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error below 0.04 percent, with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch of this size has a count error of at most 0.03 percent of the rows.
MAX_TRACKED_ITEMS = 10_000
# Halfway between 0.4 and 0.5 percent, so count error cannot include a value below that range or exclude one above it.
HEAVY_HITTER_SHARE = 0.0045
# Per-partition sketches are first merged into this many buckets, so that no single task merges them all.
NUM_MERGE_BUCKETS = 256

_MERGE_BUCKET_EXPR = f"spark_partition_id() % {NUM_MERGE_BUCKETS} AS lane"


def store_card_sketches(
    warehouse: Warehouse, feed: Feed, terminal_snapshots: DataFrame
) -> None:
    """Store one HyperLogLog sketch of active cards per city and new date."""
    pending_feed = feed.without(warehouse.dates(CARD_SKETCHES))
    if not pending_feed.dates:
        return
    enriched_df = with_listed_city(
        pending_feed.rows.filter(f"{HAS_DATE} AND card_num IS NOT NULL"),
        terminal_snapshots,
        SkewProfile.of_terminals(pending_feed.rows),
    )
    sketches = aggregate_by(
        enriched_df.filter("city IS NOT NULL"),
        ["city", "file_date"],
        "count(*) AS row_count",
        f"hll_sketch_agg(xxhash64(card_num), {CARD_SKETCH_BITS}) AS cards",
    )
    with warehouse.load(pending_feed.dates) as load:
        load.append(CARD_SKETCHES, sketches)


def estimate_active_cards(warehouse: Warehouse) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cards per city, using only the stored sketches."""
    exploded_sketches = warehouse.read(CARD_SKETCHES).selectExpr(
        "*", "explode(sequence(0, 6)) AS age"
    )
    totals = aggregate_by(
        exploded_sketches,
        ["city", "date_add(file_date, age) AS file_date"],
        "max(IF(age = 0, row_count, NULL)) AS row_count",
        "max(IF(age = 0, hll_sketch_estimate(cards), NULL)) AS cards_day",
        "hll_sketch_estimate(hll_union_agg(cards)) AS cards_week",
    )
    return totals.filter("row_count IS NOT NULL")


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per date and operation type.

    Amounts are sketched as integer cents, so each estimate is an observed amount.
    """
    keys = ["file_date", "oper_type"]
    cents_df = transactions.filter(f"{HAS_DATE} AND amount IS NOT NULL").selectExpr(
        *keys, "CAST(amount * 100 AS BIGINT) AS cents", _MERGE_BUCKET_EXPR
    )
    partial_sketches = aggregate_by(
        cents_df,
        [*keys, "lane"],
        "count(*) AS row_count",
        f"kll_sketch_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    merged_sketches = aggregate_by(
        partial_sketches,
        keys,
        "sum(row_count) AS row_count",
        f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) * 0.01 AS DECIMAL(18, 2)) AS p{percentile}"
        for percentile in percentiles
    )
    return merged_sketches.selectExpr(*keys, "row_count", *quantile_exprs)


def estimate_heavy_hitters(
    transactions: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the cards and terminals estimated to make up at least `min_share` of their column's non-null values."""
    unpivoted_df = transactions.selectExpr(
        "stack(2, 'card', card_num, 'terminal', terminal) AS (kind, value)",
        _MERGE_BUCKET_EXPR,
    ).filter("value IS NOT NULL")
    partial_sketches = aggregate_by(
        unpivoted_df,
        ["kind", "lane"],
        "count(*) AS total",
        f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS}) AS sketch",
    )
    merged_sketches = aggregate_by(
        partial_sketches,
        ["kind"],
        "sum(total) AS total",
        f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch",
    )
    return (
        merged_sketches.selectExpr(
            "kind",
            "total",
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS}))",
        )
        .filter(f"count >= total * {min_share}")
        .selectExpr("kind", "item AS key_value", "count AS estimated_rows")
    )
