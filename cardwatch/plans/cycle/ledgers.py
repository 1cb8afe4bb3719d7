"""Audit ledgers of delivered files, built from the file statuses and rows stored in the warehouse."""

from pyspark.sql import DataFrame

from cardwatch.functions.expressions import sum_amount_if
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.plans.cycle.daily import DailyCycle
from cardwatch.plans.cycle.intake import (
    SOURCE_FILE,
    FUTURE_DATED,
    PARSED_TABLES,
    get_file_statuses,
)
from cardwatch.plans.ingestion.archives import (
    DAMAGED_ARCHIVES,
    MEMBER_CHUNKS,
    members_of,
)
from cardwatch.plans.ingestion.inbox import ARRIVAL_DATE
from cardwatch.schemas import MONEY_TOTAL
from cardwatch.sources.delimited import UNREADABLE_FILE
from cardwatch.sources.feed_names import TRANSACTIONS
from cardwatch.storage.warehouse import Warehouse


def build_transaction_file_ledger(cycle: DailyCycle) -> DataFrame:
    """Return the `status`, days late, scoring date and scored totals of each transaction file in an inbox table.

    `scored_with` is the latest business date scored as of the file's scoring date.
    """
    status_expr = f"""CASE verdict
        WHEN 'consumed' THEN 'scored'
        WHEN 'repeated_path' THEN 'passed_over'
        WHEN '{FUTURE_DATED}' THEN '{FUTURE_DATED}'
        WHEN '{UNREADABLE_FILE}' THEN 'unreadable'
        ELSE 'rejected'
    END AS status"""
    files = get_file_statuses(cycle.warehouse).filter(
        f"feed = '{TRANSACTIONS}' AND archive_name = ''"
    )
    files = files.selectExpr("*", status_expr, "CAST(create_dttm AS DATE) AS scored_on")
    # The unpartitioned window is safe because there is only one row per scoring date.
    watermarks = aggregate_by(
        files.filter("status = 'scored'"), ["scored_on"], "max(file_date) AS newest"
    ).selectExpr("scored_on", "max(newest) OVER (ORDER BY scored_on) AS scored_with")
    scored_rows = cycle.transactions().filter("fraud_processed")
    totals = aggregate_by(
        scored_rows,
        ["origin"],
        "count(*) AS rows",
        f"{sum_amount_if('amount')} AS amount",
    )
    return (
        files.join(watermarks, "scored_on", "left")
        .join(totals, "origin", "left")
        .selectExpr(
            "origin",
            "file_path",
            "file_date",
            "status",
            f"greatest(datediff({ARRIVAL_DATE}, file_date) - 1, 0) AS days_late",
            "scored_on",
            "scored_with",
            "coalesce(rows, 0) AS rows_scored",
            f"CAST(coalesce(amount, 0) AS {MONEY_TOTAL.simpleString()}) AS amount_scored",
        )
    )


def build_archive_member_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the `status` and `rows_loaded` of every delivered archive member, plus one row per damaged archive."""
    members = members_of(warehouse.read(MEMBER_CHUNKS)).selectExpr(
        "archive_name", "member_path AS file_path", "origin"
    )
    parsed_rows = union_all(
        warehouse.read(table).select(*SOURCE_FILE.names)
        for table in PARSED_TABLES.values()
    )
    status_expr = """CASE
        WHEN verdict IS NULL THEN 'ignored'
        WHEN repeated THEN 'repeat'
        WHEN verdict = 'consumed' THEN 'loaded'
        ELSE 'refused'
    END AS status"""
    member_statuses = (
        members.join(get_file_statuses(warehouse), SOURCE_FILE.names, "left")
        .join(
            aggregate_by(parsed_rows, SOURCE_FILE.names, "count(*) AS rows"),
            SOURCE_FILE.names,
            "left",
        )
        .selectExpr(
            "archive_name", "origin", "file_path AS member_path", status_expr, "rows"
        )
    )
    damaged_archives = warehouse.read(DAMAGED_ARCHIVES).selectExpr(
        "archive_name", "origin", "'damaged' AS status"
    )
    return union_all([member_statuses, damaged_archives]).selectExpr(
        "* EXCEPT (rows)", "IF(status = 'loaded', coalesce(rows, 0), 0) AS rows_loaded"
    )
