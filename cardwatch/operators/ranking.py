"""Global ranking that avoids the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardwatch.operators.grouping import aggregate_by
from cardwatch.storage.scratch import materialize


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], output_col: str, weight: str = "1"
) -> DataFrame:
    """Add a rank column equal to one plus the total `weight` of all preceding rows. The ordering must have no ties.

    The default weight gives a global row number. With one row per group of ties, weighted by the group's size, it
    gives the SQL rank. Only one total per partition is collected to the driver.
    """
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    ranged_df = materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"{weight} AS _weight"
        )
    )
    totals = dict(aggregate_by(ranged_df, ["_range"], "sum(_weight)").collect())
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
        initial=1,
    )
    range_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    global_rank = range_offset + F.sum("_weight").over(running_window) - col("_weight")
    partitioned_df = ranged_df.repartitionById(max(totals, default=0) + 1, "_range")
    return partitioned_df.withColumn(output_col, global_rank).drop("_range", "_weight")
