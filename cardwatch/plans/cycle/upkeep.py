"""Warehouse maintenance: progress monitoring and small-file compaction."""

from functools import partial

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_array, date_in
from cardwatch.operators.grouping import aggregate_by
from cardwatch.plans.cycle.daily import REPORT, REPORTED_DATE
from cardwatch.plans.cycle.intake import REJECTED_FILES
from cardwatch.plans.history.dimensions import BLACKLIST, TERMINALS, StoredHistory
from cardwatch.plans.history.facts import SUPERSEDED_VERSIONS, LOAD_COUNTS, VERSIONS
from cardwatch.plans.history.runs import run_marks, runs_of
from cardwatch.session import run_in_parallel
from cardwatch.storage.warehouse import Warehouse


def get_progress_by_date(warehouse: Warehouse) -> DataFrame:
    """Return the completed steps, row counts and alert count per business date, without scanning transactions."""
    step_tables = {
        "blacklist_merged": StoredHistory(warehouse, BLACKLIST).table,
        "terminals_merged": StoredHistory(warehouse, TERMINALS).table,
        "transactions_loaded": VERSIONS,
        "scored": REPORT,
    }
    completed_dates = {
        step: warehouse.dates(table) for step, table in step_tables.items()
    }
    unscored_runs = set(run_marks(runs_of(warehouse, VERSIONS))).difference(
        warehouse.marks(REPORT)
    )
    pending_dates = {
        day
        for entry in warehouse.loads(VERSIONS)
        if unscored_runs.intersection(entry.marks)
        for day in entry.dates
    }
    completed_dates["scored"] = [
        day for day in completed_dates["scored"] if day not in pending_dates
    ]
    dates = warehouse.spark.sql(
        f"SELECT explode({date_array(sorted(set().union(*completed_dates.values())))}) AS file_date"
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in ("rows_received", "rows_loaded"))
    load_counts = aggregate_by(warehouse.read(LOAD_COUNTS), ["file_date"], *sum_exprs)
    alert_counts = aggregate_by(
        warehouse.read(REPORT),
        [f"{REPORTED_DATE} AS file_date"],
        "count(*) AS alert_count",
    )
    return (
        dates.selectExpr(
            "file_date",
            *(
                f"{date_in('file_date', days)} AS {step}"
                for step, days in completed_dates.items()
            ),
        )
        .join(load_counts, "file_date", "left")
        .join(alert_counts, "file_date", "left")
        .fillna(0)
    )


def compact_small_tables(warehouse: Warehouse) -> None:
    """Compact the load log and the tables that accumulate small files every night and are always read in full."""
    history_tables = (
        StoredHistory(warehouse, dimension).table
        for dimension in (BLACKLIST, TERMINALS)
    )
    tables = (*history_tables, SUPERSEDED_VERSIONS, LOAD_COUNTS, REJECTED_FILES)
    run_in_parallel(
        warehouse.spark, *(partial(warehouse.compact, table) for table in tables)
    )
    warehouse.summarize_log()
