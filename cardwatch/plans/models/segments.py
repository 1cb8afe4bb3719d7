"""Behavioral card segmentation using k-means on four standardized features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from cardwatch.operators.grouping import aggregate_by
from cardwatch.plans.transactions import DEPOSIT, WITHDRAWAL
from cardwatch.schemas import DOUBLE, INT, create_small_df, make_schema
from cardwatch.storage.warehouse import Table, Warehouse

# Each segment's centroid and the feature scale factors, both in `FEATURES` order.
SEGMENT_MODEL = Table(
    "card_segments",
    make_schema(segment=INT, centre=ArrayType(DOUBLE), scaling=ArrayType(DOUBLE)),
)

FEATURES = {
    "log_amount": "avg(ln(amount))",
    "withdraw_share": f"count_if({WITHDRAWAL}) / count(*)",
    "deposit_share": f"count_if({DEPOSIT}) / count(*)",
    "night_share": "count_if(hour(transaction_date) NOT BETWEEN 6 AND 20) / count(*)",
}
MIN_OPERATIONS = 5
# A standard deviation below this threshold is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_card_profiles(current_transactions: DataFrame) -> DataFrame:
    """Aggregate features for each card with at least `MIN_OPERATIONS` positive-amount transactions."""
    profiles = aggregate_by(
        current_transactions.filter("card_num IS NOT NULL AND amount > 0"),
        ["card_num"],
        "count(*) AS operations",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )
    return profiles.filter(f"operations >= {MIN_OPERATIONS}").drop("operations")


def fit_segments(warehouse: Warehouse, profiles: DataFrame, k: int) -> None:
    """Fit and save up to `k` segments, numbered by ascending `log_amount`. Constant features are ignored."""
    card_count, *stddevs = profiles.selectExpr(
        "count(*)", *(f"stddev_pop({name})" for name in FEATURES)
    ).first()
    segments = []
    if card_count:
        scale_factors = [
            1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs
        ]
        scaled_features_sql = ", ".join(
            f"{name} * {factor!r}D" for name, factor in zip(FEATURES, scale_factors)
        )
        feature_vectors = profiles.selectExpr(
            f"array({scaled_features_sql}) AS features"
        ).select(array_to_vector("features").alias("features"))
        centroids = (
            KMeans(k=k, seed=0, maxIter=100, tol=0.01)
            .fit(feature_vectors)
            .clusterCenters()
        )
        segments = [
            (segment_id, centroid, scale_factors)
            for segment_id, centroid in enumerate(sorted(c.tolist() for c in centroids))
        ]
    with warehouse.load() as load:
        load.replace(
            SEGMENT_MODEL,
            create_small_df(warehouse.spark, SEGMENT_MODEL.schema, segments),
        )


def with_segment(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Assign each card to the `segment` with the nearest centroid in the saved model."""
    candidate_exprs = []
    for segment_id, centroid, scale_factors in warehouse.read(SEGMENT_MODEL).collect():
        squared_diffs = (
            f"pow({name} * {factor!r}D - ({coord!r}D), 2)"
            for name, factor, coord in zip(FEATURES, scale_factors, centroid)
        )
        candidate_exprs.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {segment_id} AS segment)"
        )
    nearest_segment_expr = (
        f"array_min(array({', '.join(candidate_exprs)})).segment"
        if candidate_exprs
        else "CAST(NULL AS INT)"
    )
    return profiles.selectExpr("*", f"{nearest_segment_expr} AS segment")
