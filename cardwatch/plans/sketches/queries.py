"""Entry points for the approximate queries."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.sketches import estimates, resent_ids
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cards per city, daily and over the past week, from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    estimates.store_card_sketches(
        warehouse, Feed.of(inputs.transactions()), inputs.terminals()
    )
    return estimates.estimate_active_cards(warehouse)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile of amounts per day and operation type."""
    return estimates.estimate_amount_quantiles(Inputs(spark, data_dir).transactions())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for roughly 0.5 percent or more of all transactions."""
    return estimates.estimate_heavy_hitters(Inputs(spark, data_dir).transactions())


def resent_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's possibly re-sent ids, based on the stored Bloom filters of earlier days."""
    transactions = Inputs(spark, data_dir).transactions()
    warehouse = Warehouse.temporary(spark)
    resent_ids.store_id_filters(warehouse, transactions)
    return resent_ids.find_resent_candidates(warehouse, transactions)
