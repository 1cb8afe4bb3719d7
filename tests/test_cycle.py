"""Tests for the daily cycle against persisted state: incremental loads, failure recovery and the CLI."""

from cardwatch import cli
from cardwatch.schemas import TERMINAL
from tests.support.feed_files import build_transaction_file, workbook, build_zip
from tests.support.frames import (
    assert_matches_sql,
    at,
    day,
    make_transaction,
    to_tuples,
    write_tables,
)


def test_cli_loads_archives_and_exports_report(spark, tmp_path, capsys):
    transactions = [
        make_transaction("1", at(1), terminal="A"),
        make_transaction("2", at(1, 60), terminal="B"),
    ]
    terminals = workbook([TERMINAL.names, ["A", "POS", "Ayr"], ["B", "ATM", "Bath"]])
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips" / "day.zip").write_bytes(
        build_zip(
            [
                ("terminals_01032021.xlsx", terminals),
                ("transactions_01032021.txt", build_transaction_file(transactions)),
            ]
        )
    )
    data_dir = write_tables(tmp_path / "tables")
    warehouse_dir = str(tmp_path / "warehouse")
    cli.main(
        [
            "archives",
            "--archives",
            str(tmp_path / "zips"),
            "--data",
            data_dir,
            "--warehouse",
            warehouse_dir,
        ]
    )
    assert (
        capsys.readouterr().out
        == "1 dates scored, 1 alerts in the report\n0 files refused\n"
    )
    cli.main(["export", "--warehouse", warehouse_dir])
    assert to_tuples(
        spark.read.parquet(capsys.readouterr().out.strip()).select(
            "event_dt", "report_rank"
        )
    ) == [(at(1, 60), 1)]


def test_cli_lists_and_runs_queries(spark, messy_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "late_arrivals" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "late_arrivals",
            "--data",
            messy_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), messy_dir, "late_arrivals"
    )


def test_file_ingestion_is_idempotent_and_retries_corrected_files(
    spark, tmp_path, capsys
):
    def build_city_change_file(day_num: int) -> bytes:
        return build_transaction_file(
            [
                make_transaction("1", at(day_num), terminal="A"),
                make_transaction("2", at(day_num, 60), terminal="B"),
            ]
        )

    def run_cli() -> str:
        cli.main(
            [
                "files",
                "--inbox",
                str(inbox),
                "--data",
                data_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        return capsys.readouterr().out

    inbox = tmp_path / "in box"
    data_dir = write_tables(tmp_path / "tables")
    inbox.mkdir()
    (inbox / "terminals_01032021.xlsx").write_bytes(
        workbook([TERMINAL.names, ["A", "POS", "Ayr"], ["B", "ATM", "Bath"]])
    )
    (inbox / "transactions_01032021.txt").write_bytes(build_city_change_file(1))
    (inbox / "transactions_02032021.txt").write_bytes(
        build_city_change_file(2) + b"a bad line, made up for the test"
    )
    assert (
        run_cli()
        == run_cli()
        == "1 dates scored, 1 alerts in the report\n1 files refused\n"
    )
    (inbox / "transactions_02032021.txt").write_bytes(build_city_change_file(2))
    assert run_cli() == "2 dates scored, 2 alerts in the report\n1 files refused\n"
