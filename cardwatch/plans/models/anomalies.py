"""Anomaly scoring of daily card activity by squared Mahalanobis distance from the mean of all card-days."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from cardwatch.operators.grouping import aggregate_by
from cardwatch.plans.transactions import DECLINED, EVENT_DATE
from cardwatch.schemas import DOUBLE, make_schema
from cardwatch.storage.warehouse import Table, Warehouse

# The mean vector of `FEATURES` and their population covariance matrix in row-major order.
ANOMALY_MODEL = Table(
    "card_day_model", make_schema(mean=ArrayType(DOUBLE), covariance=ArrayType(DOUBLE))
)

FEATURES = {
    "log_operations": "log1p(count(*))",
    "log_volume": "log1p(coalesce(sum(abs(amount)), 0))",
    "log_terminals": "log1p(count(DISTINCT terminal))",
    "decline_share": f"count_if({DECLINED}) / count(*)",
}
# Variances and correlation matrix eigenvalues below these thresholds are floating-point noise and treated as zero.
_MIN_VARIANCE = 1e-24
_MIN_EIGENVALUE = 1e-11


def build_card_day_features(current_transactions: DataFrame) -> DataFrame:
    """Aggregate features per card and calendar day."""
    return aggregate_by(
        current_transactions.filter("card_num IS NOT NULL"),
        ["card_num", f"{EVENT_DATE} AS event_date"],
        "count(*) AS operation_count",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def fit_anomaly_model(warehouse: Warehouse, daily_features: DataFrame) -> None:
    """Compute and save the mean vector and covariance matrix of the features."""
    means_sql = ", ".join(f"avg({name})" for name in FEATURES)
    covariances_sql = ", ".join(
        f"covar_pop({x}, {y})" for x, y in product(FEATURES, repeat=2)
    )
    with warehouse.load() as load:
        load.replace(
            ANOMALY_MODEL,
            daily_features.selectExpr(
                f"array({means_sql}) AS mean", f"array({covariances_sql}) AS covariance"
            ),
        )


def with_anomaly_score(warehouse: Warehouse, daily_features: DataFrame) -> DataFrame:
    """Add `anomaly_score` using the saved model. The score is null if the covariance matrix is singular."""
    means, covariance = warehouse.read(ANOMALY_MODEL).first()
    whitening_matrix = _compute_whitening_matrix(
        np.array(covariance, float).reshape(len(FEATURES), -1)
    )
    if whitening_matrix is None:
        return daily_features.selectExpr("*", "CAST(NULL AS DOUBLE) AS anomaly_score")
    whitened_exprs = (
        " + ".join(
            f"({weight!r}D) * ({name} - ({mean!r}D))"
            for weight, name, mean in zip(weights, FEATURES, means)
        )
        for weights in whitening_matrix.tolist()
    )
    return daily_features.selectExpr(
        "*",
        " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs) + " AS anomaly_score",
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix, which reduces the distance to a sum of squares so it cannot be negative."""
    variances = np.diag(covariance)
    if not (variances > _MIN_VARIANCE).all():
        return None
    stddevs = np.sqrt(variances)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _MIN_EIGENVALUE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
