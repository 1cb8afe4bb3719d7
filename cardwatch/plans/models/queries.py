"""Entry points for the models. Each fits a model, saves it to a temporary warehouse and loads it for scoring."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.models import anomalies, classifier, segments
from cardwatch.plans.transactions import get_current_rows
from cardwatch.sources.feeds import collect_distinct_dates
from cardwatch.sources.tables import Inputs
from cardwatch.storage.scratch import materialize
from cardwatch.storage.warehouse import Warehouse

HELD_OUT_DATES = 3
SEGMENT_COUNT = 5


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud classifier on older labeled data and score every transaction from the latest three file dates."""
    inputs = Inputs(spark, data_dir)
    transactions = inputs.transactions()
    features = classifier.build_transaction_features(
        transactions, inputs.terminals(), inputs.reviews()
    )
    held_out = collect_distinct_dates(transactions)[-HELD_OUT_DATES:]
    return classifier.train_and_score(
        Warehouse.temporary(spark), features, reviews=None, held_out=held_out
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five behavioral segments so that limits can be set per segment."""
    warehouse = Warehouse.temporary(spark)
    profiles = materialize(
        segments.build_card_profiles(
            get_current_rows(Inputs(spark, data_dir).transactions())
        )
    )
    segments.fit_segments(warehouse, profiles, SEGMENT_COUNT)
    return segments.with_segment(warehouse, profiles)


def card_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each card and day."""
    warehouse = Warehouse.temporary(spark)
    daily_features = materialize(
        anomalies.build_card_day_features(
            get_current_rows(Inputs(spark, data_dir).transactions())
        )
    )
    anomalies.fit_anomaly_model(warehouse, daily_features)
    return anomalies.with_anomaly_score(warehouse, daily_features).drop(
        *anomalies.FEATURES
    )
