"""A directory of Parquet tables with a commit log that makes multi-table loads atomic.

Each load writes its own `load_id=...` partition in every target table, then commits by adding one small JSON file to
`load_log/`. Readers scan only the partitions listed in the log, so partial loads are invisible, retries start from
scratch, and stored files are never modified or deleted. Only one application may write at a time.
"""

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from threading import RLock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cardwatch.functions.clock import date_in
from cardwatch.schemas import (
    BYTES,
    TEXT,
    conform_to_schema,
    create_empty_df,
    make_schema,
)
from cardwatch.session import run_in_parallel
from cardwatch.storage.files import Folder, make_compressed_writer
from cardwatch.storage.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

_LOG_SCHEMA = "sequence LONG, place INT, table STRING, load_id STRING, replaces BOOLEAN, dates ARRAY<DATE>, marks ARRAY<STRING>"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The table reads as empty until its first load.

    Attributes:
        once_per_date: Whether a single load contains all rows for a business date, so a second would duplicate them.
        partitioned_by: The column to partition by within each load, enabling partition pruning.
    """

    name: str
    schema: StructType
    once_per_date: bool = True
    partitioned_by: str | None = None


@dataclass(frozen=True)
class LogEntry:
    """A load's write to one table, with the business dates it covers and its idempotency keys (`marks`)."""

    table: str
    load_id: str
    replaces: bool
    dates: tuple[date, ...]
    marks: tuple[str, ...]


class Warehouse:
    """Manages the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_folder = Folder(spark, f"{self.root}/load_log")
        self._summaries = Folder(spark, f"{self.root}/load_log_summaries")
        self._lock = RLock()
        self._commits = 0
        self._entries: list[LogEntry] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def load(self, dates: Collection[date] = (), marks: Collection[str] = ()) -> "Load":
        """Begin a load for the given business dates. When used as a context manager, it commits on success.

        `marks` are idempotency keys: a table accepts each only once, so jobs can distinguish retries from new work.
        """
        return Load(self, tuple(sorted(dates)), tuple(marks))

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Return a table's committed rows, optionally filtered to those whose `file_date` is in `dates`."""
        loads = self.loads(table)
        if dates is None:
            return self.read_loads(table, loads)
        requested_dates = set(dates)
        matching_loads = [
            entry for entry in loads if requested_dates.intersection(entry.dates)
        ]
        return self.read_loads(table, matching_loads).filter(
            date_in("file_date", sorted(requested_dates))
        )

    def read_loads(self, table: Table, loads: Collection[LogEntry]) -> DataFrame:
        """Return the rows written to a table by the given loads."""
        if not loads:
            return create_empty_df(self.spark, table.schema)
        paths = [self.folder(table, entry.load_id) for entry in loads]
        if not table.partitioned_by:
            return self.spark.read.schema(table.schema).parquet(*paths)
        reader = self.spark.read.schema(make_schema(table.schema, load_id=TEXT))
        return (
            reader.option("basePath", f"{self.root}/{table.name}")
            .parquet(*paths)
            .selectExpr(*table.schema.names)
        )

    def marks(self, table: Table) -> set[str]:
        """Return all idempotency keys committed to a table, including those from superseded loads."""
        return {
            mark
            for entry in self._log()
            if entry.table == table.name
            for mark in entry.marks
        }

    def dates(self, table: Table) -> list[date]:
        """Return a table's loaded business dates in ascending order, including dates with no rows."""
        return sorted({day for entry in self.loads(table) for day in entry.dates})

    def loads(self, table: Table) -> list[LogEntry]:
        """Return a table's active loads: the latest overwrite, if any, and all subsequent appends."""
        entries = [entry for entry in self._log() if entry.table == table.name]
        start_index = max(
            (index for index, entry in enumerate(entries) if entry.replaces), default=0
        )
        return entries[start_index:]

    def compact(self, table: Table) -> None:
        """Compact a table's loads into one with the same rows and dates, so readers open fewer, larger files."""
        if len(self.loads(table)) > 1:
            with self.load(self.dates(table)) as load:
                load.replace(table, self.read(table).hint("rebalance"))

    def folder(self, table: Table, load_id: str) -> str:
        return f"{self.root}/{table.name}/load_id={load_id}"

    def unused_folders(self, table: Table) -> list[str]:
        """List directories orphaned by failed, split or superseded loads. Purge them only while no job is running."""
        table_dir = Folder(self.spark, f"{self.root}/{table.name}")
        active_paths = {
            self.folder(table, entry.load_id) for entry in self.loads(table)
        }
        return [
            path
            for name in table_dir.names()
            if (path := f"{table_dir.path}/{name}") not in active_paths
        ]

    def summarize_log(self) -> None:
        """Checkpoint the log to one summary file, so new readers open only that file and later commits."""
        with self._lock:
            entries = self._log()
            if entries and not self._summaries.contains(
                name := _format_log_name(self._commits - 1)
            ):
                self._summaries.publish_text(
                    _serialize_log_entries(entries, self._commits - 1), name
                )

    def _log(self) -> list[LogEntry]:
        """Return all log entries, reading only the commits this instance has not cached yet."""
        with self._lock:
            if self._log_folder.contains(_format_log_name(self._commits)):
                latest_summary = (
                    [] if self._commits else self._summaries.names("*.json")[-1:]
                )
                start_after = max(
                    [*latest_summary, _format_log_name(self._commits - 1)]
                )
                paths = [f"{self._summaries.path}/{name}" for name in latest_summary]
                paths += [
                    f"{self._log_folder.path}/{name}"
                    for name in self._log_folder.names("*.json")
                    if name > start_after
                ]
                log_rows = sorted(
                    self.spark.read.schema(_LOG_SCHEMA)
                    .json(paths, mode="FAILFAST")
                    .collect()
                )
                self._entries = self._entries + [
                    LogEntry(
                        row.table,
                        row.load_id,
                        row.replaces,
                        tuple(row.dates),
                        tuple(row.marks),
                    )
                    for row in log_rows
                ]
                self._commits = log_rows[-1].sequence + 1
            return self._entries

    def _commit(self, entries_by_table: Mapping[Table, LogEntry]) -> None:
        new_entries = list(entries_by_table.values())
        with self._lock:
            committed_entries = self._log()
            for table, entry in entries_by_table.items():
                conflicts = self.marks(table).intersection(entry.marks)
                if table.once_per_date and not entry.replaces:
                    conflicts.update(
                        map(str, set(self.dates(table)).intersection(entry.dates))
                    )
                if conflicts:
                    raise RuntimeError(
                        f"another run has loaded {min(conflicts)} into {entry.table} in the meantime"
                    )
            self._log_folder.publish_text(
                _serialize_log_entries(new_entries, self._commits),
                _format_log_name(self._commits),
            )
            self._entries = committed_entries + new_entries
            self._commits += 1
        for entry in new_entries:
            logger.info(
                "%s: committed load %s for %d dates",
                entry.table,
                entry.load_id,
                len(entry.dates),
            )


class Load:
    """An atomic write to one or more tables. Each table is written at most once."""

    def __init__(
        self, warehouse: Warehouse, dates: tuple[date, ...], marks: tuple[str, ...]
    ):
        self.id = uuid4().hex
        self.dates = dates
        self.marks = marks
        self._warehouse = warehouse
        self._entries: dict[Table, LogEntry] = {}

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, replaces=False)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, replaces=True)

    def write_all(
        self,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Write multiple tables in parallel."""
        appends = [
            partial(self.append, table, df) for table, df in (append or {}).items()
        ]
        replacements = [
            partial(self.replace, table, df) for table, df in (replace or {}).items()
        ]
        run_in_parallel(self._warehouse.spark, *appends, *replacements)

    def route(
        self, df: DataFrame, conditions: Mapping[Table, str], replaces: bool = False
    ) -> None:
        """Write each row to the first table whose condition it matches, evaluating the DataFrame only once.

        Use this to split valid and invalid rows after an expensive parse. Columns sharing a name must share a type.
        """
        spark = self._warehouse.spark
        fields = {field.name: field for table in conditions for field in table.schema}
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{table.name}'"
            for table, condition in conditions.items()
        )
        routed_df = df.selectExpr("*", f"CASE {when_clauses} END AS destination")
        staging_dir = Folder(
            spark,
            f"{self._warehouse.root}/{next(iter(conditions)).name}/_split-{self.id}",
        )
        schema = make_schema(StructType(list(fields.values())), destination=TEXT)
        _make_writer(routed_df, schema).parquet(
            staging_dir.path, partitionBy="destination"
        )
        for table in conditions:
            partition = f"destination={table.name}"
            target_dir = Folder(spark, self._warehouse.folder(table, self.id))
            if staging_dir.contains(partition):
                target_dir.move_from(f"{staging_dir.path}/{partition}")
            else:
                target_dir.create()
            self._enter(table, replaces)

    def append_nothing(self, table: Table) -> None:
        """Record an empty append with this load's dates and idempotency keys, without running a Spark job."""
        Folder(self._warehouse.spark, self._warehouse.folder(table, self.id)).create()
        self._enter(table, replaces=False)

    def cover(
        self, table: Table, dates: Collection[date], marks: Collection[str] = ()
    ) -> None:
        """Set a written table's dates and extra idempotency keys when they were unknown at the start of the load."""
        self._entries[table] = replace(
            self._entries[table],
            dates=tuple(sorted(dates)),
            marks=(*self.marks, *marks),
        )

    def written(self, table: Table) -> DataFrame:
        """Read back the rows this load wrote to a table, so they can be reused without recomputation."""
        return self._warehouse.read_loads(table, [self._entries[table]])

    def commit(self) -> None:
        if self._entries:
            self._warehouse._commit(self._entries)
            self._entries = {}

    def _write(self, table: Table, df: DataFrame, replaces: bool) -> None:
        _make_writer(df, table.schema).parquet(
            self._warehouse.folder(table, self.id), partitionBy=table.partitioned_by
        )
        self._enter(table, replaces)

    def _enter(self, table: Table, replaces: bool) -> None:
        self._entries[table] = LogEntry(
            table.name, self.id, replaces, self.dates, self.marks
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()


def _format_log_name(sequence: int) -> str:
    return f"{sequence:09d}.json"


def _serialize_log_entries(entries: list[LogEntry], sequence: int) -> str:
    records = (
        {"sequence": sequence, "place": index} | asdict(entry)
        for index, entry in enumerate(entries)
    )
    return "\n".join(json.dumps(record, default=str) for record in records)


def _make_writer(df: DataFrame, schema: StructType) -> DataFrameWriter:
    writer = make_compressed_writer(conform_to_schema(df, schema))
    if any(field.dataType == BYTES for field in schema):
        # By default Parquet checks its buffer size only every 100 rows, which is too late when rows hold whole files.
        writer = writer.option("parquet.page.size.row.check.min", 1).option(
            "parquet.page.size.row.check.max", 1
        )
    return writer
