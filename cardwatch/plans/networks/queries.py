"""Entry points for network analysis."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.networks import identities, risk
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client records that are transitively linked by shared passport or phone numbers."""
    return identities.find_identity_rings(Inputs(spark, data_dir).read("bank_clients"))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients linked to the latest blacklist through shared passport or phone numbers, with their hop counts."""
    inputs = Inputs(spark, data_dir)
    return identities.compute_blacklist_distance(
        inputs.read("bank_clients"), Feed.of(inputs.blacklist()).newest()
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cards and terminals for investigation by the risk propagated from cards with confirmed fraud."""
    inputs = Inputs(spark, data_dir)
    return risk.propagate_risk(inputs.transactions(), inputs.reviews())
