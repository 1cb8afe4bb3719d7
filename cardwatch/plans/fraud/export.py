"""Export the fraud report sorted by event time, newest first, then by event type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from cardwatch.operators.grouping import aggregate_by
from cardwatch.operators.ranking import with_global_rank
from cardwatch.schemas import ALERT, LONG, make_schema
from cardwatch.storage.scratch import materialize
from cardwatch.storage.warehouse import Table, Warehouse

EXPORT = Table("fraud_report_export", make_schema(ALERT, report_rank=LONG))


def get_report_sort_order() -> list[Column]:
    return [desc("event_dt"), asc("event_type")]


def with_report_rank(report: DataFrame) -> DataFrame:
    """Add `report_rank`: one plus the number of alerts that come strictly earlier in report order."""
    sort_keys = ["event_dt", "event_type"]
    ranks = with_global_rank(
        aggregate_by(report, sort_keys, "count(*) AS tied"),
        get_report_sort_order(),
        "report_rank",
        weight="tied",
    )
    return report.join(ranks.drop("tied"), sort_keys)


def export_report(warehouse: Warehouse, report: DataFrame) -> str:
    """Overwrite the export and return its folder. Reading the files in name order yields the alerts in rank order."""
    ranked = with_report_rank(materialize(report))
    with warehouse.load() as load:
        load.replace(EXPORT, ranked.orderBy("report_rank", "passport", "report_dt"))
    return warehouse.folder(EXPORT, load.id)
