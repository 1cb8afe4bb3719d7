"""End-to-end pipeline from delivered files to the fraud report. `intake` selects the files and assigns their runs."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_literal
from cardwatch.plans.cycle import intake
from cardwatch.plans.cycle.daily import DailyCycle
from cardwatch.plans.fraud.rules import DAILY_RULES, RuleSet
from cardwatch.plans.history import dimensions
from cardwatch.plans.history.facts import append_batches
from cardwatch.plans.ingestion.inbox import ARRIVAL_DATE
from cardwatch.plans.ingestion.masters import read_masters, store_masters
from cardwatch.session import run_in_parallel
from cardwatch.sources.feed_names import BLACKLIST, TERMINALS, with_feed_and_date
from cardwatch.sources.feeds import Masters, collect_distinct_dates
from cardwatch.storage.warehouse import Warehouse

DIMENSIONS = {TERMINALS: dimensions.TERMINALS, BLACKLIST: dimensions.BLACKLIST}
# A file is due on its arrival date. If that is also its business date, it is due the next day, once that date has ended.
_DUE_DATE_EXPR = (
    f"IF(file_date = {ARRIVAL_DATE}, date_add(file_date, 1), {ARRIVAL_DATE})"
)


def run_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    masters: Masters,
    rules: RuleSet = DAILY_RULES,
) -> DailyCycle:
    """Store the master data, ingest newly delivered ZIP archives, and run the cycle for their files."""
    return _run(
        warehouse, partial(intake.stage_archives, warehouse, archives), masters, rules
    )


def run_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    masters: Masters,
    rules: RuleSet = DAILY_RULES,
) -> DailyCycle:
    """Store the master data, ingest the new rows of an inbox table, and run the cycle for each of their dates."""
    return _run(
        warehouse,
        partial(intake.stage_deliveries, warehouse, deliveries),
        masters,
        rules,
    )


def run_folder(
    warehouse: Warehouse, folder: str, masters: Masters, rules: RuleSet = DAILY_RULES
) -> DailyCycle:
    """Store the master data, recursively ingest new feed files from a folder, and run the cycle for their dates."""
    return _run(
        warehouse, partial(intake.stage_folder, warehouse, folder), masters, rules
    )


def run_nightly_batch(
    cycle: DailyCycle, deliveries: DataFrame, batch_date: date
) -> None:
    """Run one incremental batch against stored state, on the unprocessed inbox rows that are due by `batch_date`.

    Workbooks are merged into the snapshots for their business dates. Transactions of all dates are loaded and scored
    in a single run.
    """
    stage_nightly_batch(cycle.warehouse, deliveries, batch_date)
    _process_staged_loads(cycle)


def stage_nightly_batch(
    warehouse: Warehouse, deliveries: DataFrame, batch_date: date
) -> None:
    """Stage the rows of an inbox table that are due by `batch_date`."""
    due_files = with_feed_and_date(deliveries, "file_path").filter(
        f"{_DUE_DATE_EXPR} <= {date_literal(batch_date)}"
    )
    intake.stage_deliveries(warehouse, due_files, batch_date)


def get_batch_dates(deliveries: DataFrame) -> list[date]:
    """Return the distinct due dates of the feed files in an inbox table."""
    return collect_distinct_dates(
        with_feed_and_date(deliveries, "file_path").filter("feed IS NOT NULL"),
        _DUE_DATE_EXPR,
    )


def merge_workbooks(warehouse: Warehouse) -> None:
    """Merge the staged workbooks into the terminal and blacklist history tables."""
    histories = {
        feed: dimensions.StoredHistory(warehouse, dimension)
        for feed, dimension in DIMENSIONS.items()
    }
    run_in_parallel(
        warehouse.spark,
        *(
            partial(intake.merge_staged, history, feed)
            for feed, history in histories.items()
        ),
    )


def _run(
    warehouse: Warehouse,
    stage_files: Callable[[], None],
    masters: Masters,
    rules: RuleSet,
) -> DailyCycle:
    run_in_parallel(
        warehouse.spark, stage_files, partial(store_masters, warehouse, masters)
    )
    cycle = DailyCycle(warehouse, read_masters(warehouse), rules)
    _process_staged_loads(cycle)
    return cycle


def _process_staged_loads(cycle: DailyCycle) -> None:
    """Finish whatever has been staged, by this call or by one that stopped half way."""
    warehouse = cycle.warehouse
    pending_batches = intake.get_pending_staged_batches(cycle.warehouse)
    for batch in pending_batches[:-1]:
        append_batches(warehouse, batch)
    if pending_batches:
        cycle.run_parcels(pending_batches[-1], partial(merge_workbooks, warehouse))
    else:
        merge_workbooks(warehouse)
        cycle.write_report().commit()
