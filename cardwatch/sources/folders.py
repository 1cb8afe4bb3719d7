"""Recursive listing of a folder's files as deliveries. An overwritten file counts as a new delivery."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.grouping import union_all
from cardwatch.schemas import TEXT, create_small_df, make_schema

# Distinguishes deliveries of the same path by modification time. Works with any Spark file source.
ORIGIN_EXPR = "string(unix_millis(_metadata.file_modification_time)) AS origin"


def list_files(spark: SparkSession, folder: str, glob_pattern: str = "*") -> DataFrame:
    """Return the `file_path`, `origin`, `arrived_at` and `content` of the files whose names match `glob_pattern`."""
    non_empty_files = _scan_binary_files(spark, folder, glob_pattern).selectExpr(
        "_metadata.file_path",
        ORIGIN_EXPR,
        "_metadata.file_modification_time AS arrived_at",
        "content",
    )
    return union_all([non_empty_files, list_empty_files(spark, folder, glob_pattern)])


def list_empty_files(
    spark: SparkSession, folder: str, glob_pattern: str = "*"
) -> DataFrame:
    """Return the `file_path` and `origin` of zero-byte files, which Spark lists but never scans."""
    scan_df = _scan_binary_files(spark, folder, glob_pattern)
    listed_files = create_small_df(
        spark, make_schema(uri=TEXT), zip(scan_df.inputFiles())
    )
    normalized_paths = listed_files.selectExpr(
        r"regexp_replace(uri, r'^(\w+):///', '$1:/') AS file_path"
    )
    empty_files = normalized_paths.join(
        scan_df.selectExpr("_metadata.file_path"), "file_path", "left_anti"
    )
    return empty_files.selectExpr("file_path", "'empty' AS origin")


def _scan_binary_files(
    spark: SparkSession, folder: str, glob_pattern: str
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob_pattern, recursiveFileLookup=True)
        .load(folder)
    )
