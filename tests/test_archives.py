"""Tests for extracting archives and loading the warehouse from them. The corrupt archives are synthetic."""

import hashlib
import io
import tracemalloc
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pytest

from cardwatch.plans.cycle.from_files import run_archives
from cardwatch.plans.cycle.ledgers import build_archive_member_ledger
from cardwatch.plans.cycle.queries import archive_to_fraud_report
from cardwatch.schemas import ARCHIVE, create_small_df
from cardwatch.sources.delimited import parse_transaction_chunks
from cardwatch.sources.tables import Inputs
from tests.support.feed_files import (
    parse_filename_date,
    reference_parse_transactions,
    build_transaction_file,
    build_zip,
)
from tests.support.frames import (
    assert_matches_sql,
    at,
    to_multiset,
    day,
    read_table,
    make_transaction,
    to_tuples,
    write_tables,
)
from tests.support.sample_workbooks import reference_decode_workbook


def read_sample_members(sample_dir: str) -> list[tuple[str, str, bytes]]:
    members = []
    for name, content in read_table(sample_dir, "feed_archives"):
        try:
            archive = ZipFile(io.BytesIO(content))
            members += [
                (name, path, archive.read(path))
                for path in set(archive.namelist())
                if not path.endswith("/")
            ]
        except BadZipFile:
            continue
    return members


def test_report_from_sample_archives_matches_report_from_extracted_feeds(
    spark, sample_dir, tmp_path
):
    tables = {
        name: read_table(sample_dir, name)
        for name in ("cards", "accounts", "bank_clients")
    }
    for _, path, content in read_sample_members(sample_dir):
        if file_date := parse_filename_date(path, "transactions", "txt"):
            valid, malformed = reference_parse_transactions(content)
            tables.setdefault("card_transactions", []).extend(
                (*line[1:], file_date) for line in valid if not malformed
            )
        for feed, table in (
            ("terminals", "terminal_snapshots"),
            ("passport_blacklist", "blacklist_snapshots"),
        ):
            if file_date := parse_filename_date(path, feed, "xlsx"):
                tables.setdefault(table, []).extend(
                    (*row[1:], file_date)
                    for row in reference_decode_workbook(content, feed) or []
                )
    report = archive_to_fraud_report(spark, sample_dir)
    assert (
        assert_matches_sql(report, write_tables(tmp_path, **tables), "daily_report") > 0
    )


def test_reused_archive_name_loads_new_and_corrected_files(spark, warehouse, tmp_path):
    def ingest_archive(*members: tuple[str, bytes]) -> list[tuple]:
        cycle = run_archives(
            warehouse,
            create_small_df(spark, ARCHIVE, [("data.zip", build_zip(members))]),
            masters,
        )
        return sorted(
            to_tuples(
                cycle.transactions().filter("fraud_processed").select("transaction_id")
            )
        )

    masters = Inputs(spark, write_tables(tmp_path / "masters")).masters()
    a, b, c = (
        build_transaction_file([make_transaction(transaction_id, at(1))])
        for transaction_id in "abc"
    )
    first = "transactions_01032021.txt"
    corrected = "x/transactions_01032021.txt"
    second = "transactions_02032021.txt"
    assert ingest_archive((first, a), (corrected, b + b"bad"), ("notes", b"")) == [
        ("a",)
    ]
    assert ingest_archive((first, b"spoilt since"), (corrected, b), (second, c)) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert to_multiset(
        build_archive_member_ledger(warehouse).select(
            "member_path", "status", "rows_loaded"
        )
    ) == to_multiset(
        [(path, "loaded", 1) for path in (first, corrected, second)]
        + [(corrected, "refused", 0), ("notes", "ignored", 0), (first, "repeat", 0)]
    )
