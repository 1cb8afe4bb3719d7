"""Logistic regression fraud classifier trained on analyst labels, using transaction and recent card history features."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from cardwatch.functions.clock import SECOND, date_in, interval
from cardwatch.operators.grouping import aggregate_by
from cardwatch.operators.timelines import LookBack, with_look_back_metrics
from cardwatch.plans.transactions import (
    DECLINED,
    DEPOSIT,
    WITHDRAWAL,
    SkewProfile,
    get_current_rows,
    get_labeled_current_rows,
    get_fraud_labels,
    with_listed_city,
)
from cardwatch.schemas import DOUBLE, LONG, TEXT, create_small_df, make_schema
from cardwatch.storage.scratch import materialize_and_count
from cardwatch.storage.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

MODEL = Table("fraud_model", make_schema(feature=TEXT, weight=DOUBLE))
MODEL_METRICS = Table(
    "fraud_model_quality", make_schema(frauds=LONG, genuine=LONG, area_under_roc=DOUBLE)
)

INTERCEPT = "intercept"
RECENT_ROWS = 8
CITY_LAGS = (1, 2, 4, RECENT_ROWS)
REGULARIZATION = 0.01
# Floating-point sums across partitions vary slightly between runs. Rounding the weights keeps scores reproducible.
WEIGHT_DECIMALS = 6
# Scores are binned to this many decimal places during evaluation, which bounds the size of the ROC curve.
ROC_DECIMALS = 4

_RECENT_WINDOW = f"{{window}} ROWS BETWEEN {RECENT_ROWS} PRECEDING AND 1 PRECEDING"
_HISTORY_FEATURES = LookBack(
    RECENT_ROWS,
    {
        "gap_seconds": f"(transaction_date - lag(transaction_date) OVER ({{window}})) div {interval(SECOND)}",
        "previous_city": "lag(city) OVER ({window})",
        "previous_declined": "lag(declined) OVER ({window})",
        "usual_size": f"avg(size) OVER ({_RECENT_WINDOW})",
        "recently_elsewhere": " + ".join(
            f"IF(lag(city, {offset}) OVER ({{window}}) != city, 1, 0)"
            for offset in CITY_LAGS
        ),
    },
)

# No feature uses future data, so a transaction can be scored on the day it arrives. Nulls are imputed as 0.
FEATURES = {
    "size": "size",
    "size_squared": "size * size",
    "above_usual": "greatest(size - usual_size, 0)",
    "below_usual": "greatest(usual_size - size, 0)",
    "whole_hundreds": "amount % 100 = 0",
    "withdrawal": WITHDRAWAL,
    "deposit": DEPOSIT,
    "declined": "declined",
    "previous_declined": "previous_declined",
    "hour_cosine": "cos(hour(transaction_date) * pi() / 12)",
    "hour_sine": "sin(hour(transaction_date) * pi() / 12)",
    "log_gap": "log1p(gap_seconds)",
    "minutes_after_previous": "gap_seconds BETWEEN 20 AND 600",
    "first_seen": "gap_seconds IS NULL",
    "changed_city": "city != previous_city",
    "changed_city_quickly": "city != previous_city AND gap_seconds <= 3600",
    "recently_elsewhere": f"recently_elsewhere / {len(CITY_LAGS)}",
    "unknown_city": "city IS NULL",
}


def build_transaction_features(
    transactions: DataFrame,
    terminal_snapshots: DataFrame,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Compute `FEATURES` for the latest version of each transaction.

    If `reviews` is provided, include the `is_fraud` label. No feature depends on the label.
    """
    skew_profile = SkewProfile.of(transactions)
    current_transactions = (
        get_current_rows(transactions)
        if reviews is None
        else get_labeled_current_rows(transactions, reviews)
    )
    with_city = with_listed_city(current_transactions, terminal_snapshots, skew_profile)
    base_features = with_city.selectExpr(
        "*", "log1p(abs(amount)) AS size", f"{DECLINED} AS declined"
    )
    with_history = with_look_back_metrics(
        base_features,
        skew_profile.timeline(ties=("transaction_id",)),
        [_HISTORY_FEATURES],
    )
    feature_exprs = (
        f"coalesce(CAST({sql} AS DOUBLE), 0) AS {name}"
        for name, sql in FEATURES.items()
    )
    return with_history.selectExpr(
        "transaction_id",
        "file_date",
        *feature_exprs,
        *([] if reviews is None else ["is_fraud"]),
    )


def fit_weights(training_data: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on features labeled with `is_fraud` and return its weights."""
    feature_arrays = training_data.selectExpr(
        f"array({', '.join(FEATURES)}) AS features", "double(is_fraud) AS label"
    )
    feature_vectors = feature_arrays.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(feature_vectors)
    weights = zip(
        [INTERCEPT, *FEATURES],
        [model.intercept, *model.coefficients.toArray().tolist()],
    )
    return {name: round(weight, WEIGHT_DECIMALS) for name, weight in weights}


def with_fraud_score(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Add a `fraud_score` between 0 and 1 using the saved model. The score is 0.5 if there was no training data."""
    weights = dict(warehouse.read(MODEL).collect())
    logit_terms = [
        f"double('{weights.get(INTERCEPT, 0)}')",
        *(f"double('{weights.get(name, 0)}') * {name}" for name in FEATURES),
    ]
    return features.selectExpr(
        "*", f"1 / (1 + exp(-({' + '.join(logit_terms)}))) AS fraud_score"
    )


def evaluate_model(predictions: DataFrame) -> tuple[int, int, float | None]:
    """Return the counts of positive (fraud) and negative (genuine) rows, and the ROC AUC."""
    score_bins = aggregate_by(
        predictions.filter("is_fraud IS NOT NULL"),
        [f"floor(fraud_score * {10**ROC_DECIMALS})"],
        "count_if(is_fraud)",
        "count_if(NOT is_fraud)",
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(score_bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        positives,
        negatives,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
    )


def train_and_score(
    warehouse: Warehouse,
    features: DataFrame,
    reviews: DataFrame | None,
    held_out: Collection[date],
) -> DataFrame:
    """Train on labeled rows outside the `held_out` dates, then score those dates with the saved model.

    If `features` already includes labels, pass `reviews=None` to avoid another shuffle.
    """
    spark = warehouse.spark
    is_held_out = date_in("file_date", held_out)
    if reviews is not None:
        features = features.drop("is_fraud").join(
            get_fraud_labels(reviews), "transaction_id", "left"
        )
    dataset = features.filter(f"{is_held_out} OR is_fraud IS NOT NULL")
    dataset, training_count = materialize_and_count(dataset, f"NOT {is_held_out}")
    weights = (
        fit_weights(dataset.filter(f"NOT {is_held_out}")) if training_count else {}
    )
    with warehouse.load() as load:
        load.replace(MODEL, create_small_df(spark, MODEL.schema, weights.items()))

    predictions = with_fraud_score(warehouse, dataset.filter(is_held_out))
    metrics = evaluate_model(predictions)
    logger.info(
        "held out: %d frauds, %d genuine, area under the ROC curve %s", *metrics
    )
    with warehouse.load(held_out) as load:
        load.replace(
            MODEL_METRICS, create_small_df(spark, MODEL_METRICS.schema, [metrics])
        )
    return predictions.selectExpr("transaction_id", "file_date", "fraud_score")
