"""Landing zone that streaming jobs read from, and replay of stored tables through it."""

from collections.abc import Mapping
from itertools import batched
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwatch.functions.clock import date_in
from cardwatch.operators.grouping import union_all
from cardwatch.schemas import (
    BLACKLIST_ENTRY,
    DATE,
    TERMINAL,
    TEXT,
    TRANSACTION,
    conform_to_schema,
    create_empty_df,
    make_schema,
)
from cardwatch.sources import feed_names
from cardwatch.sources.feeds import collect_distinct_dates
from cardwatch.storage.files import Folder, make_compressed_writer
from cardwatch.storage.scratch import create_scratch_folder
from cardwatch.streaming.jobs import StreamJob

_PAYLOAD_SCHEMAS = {
    feed_names.BLACKLIST: BLACKLIST_ENTRY,
    feed_names.TERMINALS: TERMINAL,
    feed_names.TRANSACTIONS: TRANSACTION,
}

# Related feeds share one stream. Separate streams could deliver a day's transactions before its snapshots.
COMBINED_FEED = make_schema(*_PAYLOAD_SCHEMAS.values(), feed=TEXT, file_date=DATE)


def union_feeds(spark: SparkSession, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds into one DataFrame with the `COMBINED_FEED` schema, tagging each row with its feed name."""
    tagged_dfs = (
        df.selectExpr("*", f"'{feed_name}' AS feed") for feed_name, df in feeds.items()
    )
    return union_all([create_empty_df(spark, COMBINED_FEED), *tagged_dfs])


def select_feed(combined_df: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's rows from a DataFrame with the `COMBINED_FEED` schema."""
    return combined_df.filter(f"feed = '{feed_name}'").selectExpr(
        *_PAYLOAD_SCHEMAS[feed_name].names, "file_date"
    )


class LandingZone:
    """A directory of Parquet batches. Each is committed by a single rename, so the stream never reads a partial one."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._parcels = Folder(spark, f"{self.path}/parcels")
        self._parcels.create()

    def new_draft(self) -> str:
        """Return a unique staging path for a batch. The path is not visible to the stream."""
        return f"{self.path}/drafts/{uuid4().hex}"

    def admit(self, staging_path: str) -> None:
        """Commit a staged batch by moving it into the stream's source directory."""
        Folder(self.spark, f"{self._parcels.path}/{uuid4().hex}").move_from(
            staging_path
        )

    def publish(self, df: DataFrame) -> None:
        """Stage and commit `df` as the next batch."""
        staging_path = self.new_draft()
        make_compressed_writer(conform_to_schema(df, self.schema)).parquet(staging_path)
        self.admit(staging_path)

    def stream(self) -> DataFrame:
        # By default Spark skips files that are a week older than the newest it has seen.
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return reader.parquet(self._parcels.path)


def replay(
    job: StreamJob, df: DataFrame, steps: int, day: str = "file_date"
) -> DataFrame:
    """Replay stored rows through a streaming job, ordered by the date `day`, and return the job's result.

    The dates are split into at most `steps` batches. The stream stops after each and resumes from its checkpoint.
    """
    spark = df.sparkSession
    dates = collect_distinct_dates(df, day)
    if dates:
        landing = LandingZone(
            spark, create_scratch_folder(spark, "landing"), job.schema
        )
        for batch_dates in batched(dates, ceil(len(dates) / steps)):
            # A single write partitioned by batch would make every task sort all of its rows.
            landing.publish(df.filter(date_in(day, batch_dates)))
            job.drain(landing.stream())
    return job.result()
