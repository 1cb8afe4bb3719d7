"""Command-line interface for running warehouse jobs against persistent storage, or running a single query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardwatch.catalogue import all_queries
from cardwatch.plans.cycle.daily import REPORT, DailyCycle
from cardwatch.plans.cycle.from_files import run_archives, run_folder, run_nightly_batch
from cardwatch.plans.cycle.intake import REJECTED_FILES
from cardwatch.plans.cycle.upkeep import compact_small_tables, get_progress_by_date
from cardwatch.plans.fraud.export import export_report
from cardwatch.session import get_default_session
from cardwatch.sources.archives import read_archive_folder
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse
from cardwatch.streaming.activity import CardSessions, TerminalDeclines
from cardwatch.streaming.alerts import AmountProbingAlerts, CityChangeAlerts
from cardwatch.streaming.blacklist import BlacklistChanges, BlacklistScreening
from cardwatch.streaming.jobs import StreamJob
from cardwatch.streaming.landing import LandingZone
from cardwatch.streaming.loading import DailyCycleStream, FileIngest, TransactionDedup

STREAM_JOBS: dict[str, Callable[[Warehouse, Inputs], StreamJob]] = {
    "daily_cycle": lambda warehouse, inputs: DailyCycleStream(
        DailyCycle(warehouse, inputs.masters())
    ),
    "file_ingest": lambda warehouse, _: FileIngest(warehouse),
    "transaction_dedup": lambda warehouse, _: TransactionDedup(warehouse),
    "blacklist_changes": lambda warehouse, _: BlacklistChanges(warehouse),
    "blacklist_screening": lambda warehouse, inputs: BlacklistScreening(
        warehouse, inputs.masters()
    ),
    "city_change": lambda warehouse, inputs: CityChangeAlerts(
        warehouse, inputs.terminals
    ),
    "amount_probing": lambda warehouse, _: AmountProbingAlerts(warehouse),
    "terminal_declines": lambda warehouse, _: TerminalDeclines(warehouse),
    "card_sessions": lambda warehouse, _: CardSessions(warehouse),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwatch").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query_command, "data")
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    daily_parser = add_command("daily", _run_daily_command, "data", "warehouse")
    daily_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the business date; without it, all outstanding dates run",
    )
    add_command("archives", _run_archives_command, "archives", "data", "warehouse")
    add_command("files", _run_files_command, "inbox", "data", "warehouse")
    night_parser = add_command("night", _run_night_command, "data", "warehouse")
    night_parser.add_argument(
        "night",
        type=date.fromisoformat,
        metavar="DATE",
        help="the day that begins with this night",
    )
    add_command("export", _export_report, "warehouse")
    sql_parser = add_command("sql", _run_sql_command, "data", "warehouse")
    sql_parser.add_argument("statement", metavar="STATEMENT")
    sql_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="leave out the transactions of earlier files",
    )
    status_parser = add_command("status", _show_status, "warehouse")
    add_command("compact", _compact_tables, "warehouse")
    stream_parser = add_command(
        "stream", _run_stream_command, "landing", "data", "warehouse"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop once drained",
    )
    for command_parser in (query_parser, sql_parser, status_parser, stream_parser):
        command_parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the result; without it, the first rows are shown",
        )
    return parser


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query_command(arguments: argparse.Namespace) -> None:
    """Run one query over a folder of input tables."""
    _write_or_show(
        all_queries()[arguments.name](get_default_session(), arguments.data),
        arguments.output,
    )


def _run_daily_command(arguments: argparse.Namespace) -> None:
    """Run the daily cycle from staged tables."""
    spark = get_default_session()
    inputs = Inputs(spark, arguments.data)
    cycle = DailyCycle(Warehouse(spark, arguments.warehouse), inputs.masters())
    if arguments.date:
        cycle.run_day(inputs.feeds([arguments.date]), arguments.date)
    else:
        cycle.catch_up(inputs.feeds())
    _print_progress(cycle)


def _run_archives_command(arguments: argparse.Namespace) -> None:
    """Run the daily cycle from a folder of ZIP archives, using master data from the input tables."""
    spark = get_default_session()
    archives = read_archive_folder(spark, arguments.archives)
    masters = Inputs(spark, arguments.data).masters()
    _print_progress(
        run_archives(Warehouse(spark, arguments.warehouse), archives, masters)
    )


def _run_files_command(arguments: argparse.Namespace) -> None:
    """Run the daily cycle from a folder of individual feed files, using master data from the input tables."""
    spark = get_default_session()
    masters = Inputs(spark, arguments.data).masters()
    _print_progress(
        run_folder(Warehouse(spark, arguments.warehouse), arguments.inbox, masters)
    )


def _run_night_command(arguments: argparse.Namespace) -> None:
    """Run one nightly batch on the inbox table rows received by that night."""
    spark = get_default_session()
    inputs = Inputs(spark, arguments.data)
    cycle = DailyCycle(Warehouse(spark, arguments.warehouse), inputs.masters())
    run_nightly_batch(cycle, inputs.inbox(), arguments.night)
    _print_progress(cycle)


def _export_report(arguments: argparse.Namespace) -> None:
    """Export the stored report, newest first, and print the output path."""
    warehouse = Warehouse(get_default_session(), arguments.warehouse)
    print(export_report(warehouse, warehouse.read(REPORT)))


def _run_sql_command(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables and views and the master data from the input tables."""
    spark = get_default_session()
    cycle = DailyCycle(
        Warehouse(spark, arguments.warehouse), Inputs(spark, arguments.data).masters()
    )
    cycle.publish_views()
    cycle.publish_tables(arguments.since)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _show_status(arguments: argparse.Namespace) -> None:
    """Show what has been merged, loaded and scored for each business date, newest first."""
    progress_df = get_progress_by_date(
        Warehouse(get_default_session(), arguments.warehouse)
    )
    _write_or_show(progress_df.orderBy("file_date", ascending=False), arguments.output)


def _compact_tables(arguments: argparse.Namespace) -> None:
    """Compact small files in the history and control tables. No other job may write concurrently."""
    compact_small_tables(Warehouse(get_default_session(), arguments.warehouse))


def _run_stream_command(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job on a landing folder, reading any master or reference data from the input tables."""
    spark = get_default_session()
    job = STREAM_JOBS[arguments.job](
        Warehouse(spark, arguments.warehouse), Inputs(spark, arguments.data)
    )
    stream = LandingZone(spark, arguments.landing, job.schema).stream()
    if arguments.every:
        job.start(stream, processingTime=arguments.every).awaitTermination()
    else:
        job.drain(stream)
    _write_or_show(job.result(), arguments.output)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _print_progress(cycle: DailyCycle) -> None:
    print(
        f"{len(cycle.warehouse.dates(REPORT))} dates scored, {cycle.report().count()} alerts in the report"
    )
    print(f"{cycle.warehouse.read(REJECTED_FILES).count()} files refused")
