"""Scratch space on shared storage, so intermediate data survives executor loss."""

import tempfile
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cardwatch.storage.files import Folder, make_compressed_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return _get_shared_folder(spark).new_temporary_child(f"cardwatch-{purpose}")


def temporary_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a scratch directory that is deleted on context exit, so long-running streams do not accumulate files."""
    return _get_shared_folder(spark).passing_child("cardwatch-step")


def _get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory. Only local mode, where all tasks share a disk, may fall back to the temp dir."""
    shared_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_path = f"file://{tempfile.gettempdir()}"
    return Folder(spark, shared_path)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to its own scratch directory and read it back to truncate lineage and get size statistics."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'table')}/rows"
    make_compressed_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, aggregate: str, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"{aggregate} AS measure")), folder
    )
    return materialized_df, observation.get["measure"]


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching `condition` in the same pass."""
    return materialize_measuring(rows, f"count_if({condition})")
