"""Base classes and shared helpers for streaming jobs.

A job commits each micro-batch as one atomic warehouse load containing its results, its side outputs and the state for
the next batch. A batch replayed after a failure is either fully committed or not committed at all, so every row is
written exactly once.

State is kept in tables rather than in Spark's state store. A stateful operator sends all rows for a key to one task,
which a hot key such as a pooled card would overload, and a watermark would delay the last results until more data
arrived. Micro-batches are not cached between uses because rescanning their Parquet files is faster.
"""

from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwatch.functions.clock import date_in
from cardwatch.plans.transactions import EVENT_DATE
from cardwatch.schemas import STAGED_TRANSACTION, TEXT, make_schema
from cardwatch.sources.feeds import Feed
from cardwatch.storage.warehouse import Table, Warehouse

QUARANTINED_ROW = make_schema(STAGED_TRANSACTION, reason=TEXT)


def split_valid_and_quarantined(
    transactions_df: DataFrame, key: str, max_days_late: int
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into on-time rows with a non-null `key` and quarantined rows with a `reason`."""
    days_late = f"datediff(file_date, {EVENT_DATE})"
    is_valid = f"({key} IS NOT NULL AND {days_late} BETWEEN 0 AND {max_days_late})"
    reason = f"""CASE
        WHEN {key} IS NULL THEN 'missing_{key}'
        WHEN {days_late} < 0 THEN 'dated_ahead'
        WHEN {days_late} > 0 THEN 'late'
        ELSE 'missing_time'
    END AS reason"""
    return transactions_df.filter(is_valid), transactions_df.filter(
        f"{is_valid} IS NOT TRUE"
    ).selectExpr("*", reason)


class StreamJob(ABC):
    """Consumes a stream with the declared `schema` and writes its results to the `output` table."""

    schema: ClassVar[StructType]
    output: Table

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def step(self, batch_df: DataFrame, batch_key: str) -> None:
        """Process one micro-batch. Must be idempotent when replayed with the same `batch_key`."""

    @property
    def overdue(self) -> Table:
        """The quarantine table for rows that arrived too late to process, with a `reason` column."""
        return Table(
            f"{self.output.name}_overdue", make_schema(self.schema, reason=TEXT)
        )

    def set_overdue_aside(self, late_df: DataFrame | None, batch_key: str) -> None:
        """Quarantine any late rows. Call before the batch's other writes, or a retry would see its own rows as late."""
        if batch_key in self.warehouse.marks(self.overdue):
            return
        with self.warehouse.load(marks=[batch_key]) as load:
            if late_df is None:
                load.append_nothing(self.overdue)
            else:
                reason = "IF(file_date IS NULL, 'missing_file_date', 'date_passed') AS reason"
                load.append(self.overdue, late_df.selectExpr("*", reason))

    def result(self) -> DataFrame:
        """Return the results for all data processed so far."""
        return self.warehouse.read(self.output)

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.step(batch_df, f"stream batch {batch_id}")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.warehouse.root}/_streams/{self.output.name}"
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class DatedStreamJob(StreamJob):
    """A job that requires complete `file_date`s in ascending order, one or more per micro-batch.

    Results for a date are final. Rows for dates up to and including the last processed date go to the `overdue` table.
    """

    @abstractmethod
    def advance(self, feed: Feed) -> None:
        """Process a feed whose dates follow all previously processed dates, and commit the results to `output`."""

    def step(self, batch_df: DataFrame, batch_key: str) -> None:
        [batch_dates] = batch_df.selectExpr(
            "collect_set(struct(file_date)).file_date"
        ).first()
        last_processed_date = max(self.warehouse.dates(self.output), default=date.min)
        new_dates = tuple(
            sorted(day for day in batch_dates if day and day > last_processed_date)
        )
        is_new = date_in("file_date", new_dates)
        self.set_overdue_aside(
            (
                batch_df.filter(f"({is_new}) IS NOT TRUE")
                if len(new_dates) < len(batch_dates)
                else None
            ),
            batch_key,
        )
        if new_dates:
            self.advance(Feed(batch_df.filter(is_new), new_dates))
