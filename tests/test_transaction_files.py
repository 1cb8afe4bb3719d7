"""Test parsing and loading of delimited transaction files. The corrupt lines and files are synthetic."""

import random
from decimal import Decimal

import pytest

from cardwatch.plans.ingestion import feed_files, queries
from cardwatch.schemas import DELIVERY, TRANSACTION, create_small_df
from cardwatch.sources import delimited
from cardwatch.streaming.queries import stream_file_ingest
from tests.support.feed_files import (
    HEADER,
    parse_filename_date,
    reference_parse_transactions,
)
from tests.support.frames import (
    at,
    to_multiset,
    day,
    read_table,
    settings,
    to_tuples,
    write_tables,
)

VALID_LINE = "007;2021-03-01 10:00:00;1046,40;card;PAYMENT;SUCCESS;T1"
VALID_AMOUNTS = ["12,50", "12.5", "-0,01", "0", "9" * 16 + ",99"]
INVALID_AMOUNTS = ["9" * 17, "1,005", "1,", ",5", "+1", "1e3", " 1", "1 000", "١", ""]
VALID_TIMES = ["2020-02-29 23:59:59", "2021-03-14 02:30:00", "0001-01-01 00:00:00"]
OUT_OF_RANGE_TIMES = [
    "2021-02-29 10:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01 10:00:60",
    "0000-01-01 00:00:00",
]
MALFORMED_TIMES = ["2021-3-1 10:00:00", "2021-03-01T10:00:00", "2021-03-01", ""]
AMOUNTS = VALID_AMOUNTS + INVALID_AMOUNTS
TIMES = VALID_TIMES + OUT_OF_RANGE_TIMES + MALFORMED_TIMES


def build_edge_case_files() -> list[bytes]:
    rng = random.Random(5)
    field_values = [
        "plain",
        "",
        '""',
        '"a;b"',
        '"say ""hi"""',
        " padded ",
        'in"side',
        '"closed"after',
        '""a"b',
        "Ёж",
        '""""',
    ]
    random_lines = [
        ";".join(
            [
                "1",
                '"2021-03-01 10:00:00"',
                "5",
                *rng.choices(field_values, k=rng.choice([0, 3, 4, 4, 4, 5])),
            ]
        )
        for _ in range(200)
    ]
    reversed_column_lines = [
        ";".join(line.split(";")[::-1]) for line in (HEADER, VALID_LINE)
    ]
    readable = [
        "\n".join(
            [HEADER, *(VALID_LINE.replace("1046,40", amount) for amount in AMOUNTS)]
        ),
        "\n".join(
            [
                HEADER,
                *(
                    VALID_LINE.replace("2021-03-01 10:00:00", timestamp)
                    for timestamp in TIMES
                ),
            ]
        ),
        "\n".join([HEADER, *random_lines]),
        "\N{BYTE ORDER MARK}"
        + "\r\n".join([HEADER, VALID_LINE, "", " ", ";;;;;;", VALID_LINE, ""]),
        "\n".join(f"note;{line}" for line in reversed_column_lines),
        "\n".join(
            '"' + line.replace(";", '";"') + '"'
            for line in (HEADER, VALID_LINE, VALID_LINE)
        )[:-2],
        f'{HEADER}\n{VALID_LINE.replace("card", chr(34) + "long;" * 20_000 + chr(34))}',
        HEADER,
        HEADER + "\n",
    ]
    unreadable = [
        b"",
        f"{HEADER}\n{VALID_LINE}".encode("utf-16"),
        f"{HEADER}\n{VALID_LINE}".encode() + b"\xff",
        f"\n{HEADER}".encode(),
    ]
    return (
        [text.encode() for text in readable]
        + unreadable
        + [f"{HEADER.replace('amount', 'total')}\n{VALID_LINE}".encode()]
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    files = [
        (n, f"in/{n % 11}/transactions_01032021.txt", at(5 - n % 3), content)
        for n, content in enumerate(build_edge_case_files())
    ]
    nonstandard_filenames = [
        "transactions_30022021.txt",
        "TRANSACTIONS_01032021.TXT",
        "transactions_01032021.txt.backup",
        "old_transactions_01032021.txt",
    ]
    files += [
        (100 + n, name, at(2), f"{HEADER}\n{VALID_LINE}".encode())
        for n, name in enumerate(nonstandard_filenames)
    ]
    return write_tables(tmp_path_factory.mktemp("awkward"), inbox_files=files)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request, monkeypatch) -> str:
    monkeypatch.setattr(delimited, "LINES_PER_CHUNK", 7)
    return request.getfixturevalue(request.param)


def parse_deliveries(data_dir: str) -> list[tuple]:
    """Return (delivery ID, path, file date, valid lines, rejects) for each transaction file, in arrival order."""
    deliveries = sorted(
        read_table(data_dir, "inbox_files"),
        key=lambda delivery: (delivery[2], delivery[0]),
    )
    return [
        (delivery_id, path, file_date, *reference_parse_transactions(content))
        for delivery_id, path, _, content in deliveries
        if (file_date := parse_filename_date(path, "transactions", "txt"))
    ]


def test_parses_valid_lines(spark, data_dir):
    expected = [
        (delivery_id, line[0], file_date, *line[1:])
        for delivery_id, _, file_date, valid_lines, _ in parse_deliveries(data_dir)
        for line in valid_lines
    ]
    assert expected and to_multiset(
        queries.read_transaction_files(spark, data_dir)
    ) == to_multiset(expected)


def test_rejects_invalid_lines(spark, data_dir):
    expected = [
        (delivery_id, line[0], path, *line[1:])
        for delivery_id, path, _, _, rejects in parse_deliveries(data_dir)
        for line in rejects
    ]
    assert expected and to_multiset(
        queries.transaction_line_rejects(spark, data_dir)
    ) == to_multiset(expected)


def test_file_load_is_atomic(spark, data_dir):
    expected = []
    for delivery_id, path, file_date, valid_lines, rejects in parse_deliveries(
        data_dir
    ):
        if not rejects:
            expected.append(
                (
                    delivery_id,
                    path,
                    file_date,
                    "loaded",
                    0,
                    len(valid_lines),
                    sum(line[3] for line in valid_lines),
                )
            )
        elif rejects[0][0] == 0:
            expected.append((delivery_id, path, file_date, "unreadable", 0, 0, 0))
        else:
            expected.append(
                (delivery_id, path, file_date, "rejected", len(rejects), 0, 0)
            )
    assert to_multiset(queries.load_transaction_files(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("steps", [1, 5])
def test_stream_ingests_only_first_delivery_per_path(spark, data_dir, steps):
    first_deliveries = {
        path: (file_date, valid_lines)
        for _, path, file_date, valid_lines, _ in reversed(parse_deliveries(data_dir))
    }
    expected = [
        (path, line[0], file_date, *line[1:])
        for path, (file_date, valid_lines) in first_deliveries.items()
        for line in valid_lines
    ]
    assert to_multiset(stream_file_ingest(spark, data_dir, steps)) == to_multiset(
        expected
    )


def test_ingest_preserves_leading_zeros_and_parses_decimal_comma(spark, warehouse):
    deliveries_df = create_small_df(
        spark,
        DELIVERY,
        [
            (
                1,
                "transactions_01032021.txt",
                at(2),
                f"{HEADER}\n{VALID_LINE}\n;;".encode(),
            )
        ],
    )
    reader = feed_files.TRANSACTION_FILES
    for _ in range(2):
        reader.ingest(warehouse, deliveries_df)
        assert to_tuples(
            warehouse.read(reader.rows).select("file_date", "transaction_id", "amount")
        ) == [(day(1), "007", Decimal("1046.40"))]
        assert to_tuples(
            warehouse.read(reader.quarantine).select("line_no", "raw_line")
        ) == [(3, ";;")]


def test_rejected_file_is_not_consumed_until_corrected(spark, warehouse):
    def load_and_get_report(*bodies: str) -> list[tuple]:
        files = [
            (n, f"{n}/transactions_01032021.txt", at(2), f"{HEADER}\n{body}".encode())
            for n, body in enumerate(bodies)
        ]
        feed_files.load_files_atomically(
            warehouse, create_small_df(spark, DELIVERY, files)
        )
        return sorted(
            to_tuples(
                feed_files.build_file_load_report(warehouse).select(
                    "delivery_id", "status", "rows_loaded"
                )
            )
        )

    assert load_and_get_report(VALID_LINE, f"{VALID_LINE}\nbroken") == [
        (0, "loaded", 1),
        (1, "rejected", 0),
    ]
    assert load_and_get_report(VALID_LINE) == [(0, "loaded", 1), (1, "rejected", 0)]
    assert load_and_get_report(VALID_LINE, f"{VALID_LINE}\n{VALID_LINE}") == [
        (0, "loaded", 1),
        (1, "loaded", 2),
    ]


def test_directory_scan_with_file_splits_matches_table_parsing(spark, tmp_path):
    repeated_headers = "\n".join(
        [HEADER, HEADER, *[VALID_LINE] * 200, HEADER, VALID_LINE, HEADER + "\r"]
    ).encode()
    contents = [
        *(content or b"" for content in build_edge_case_files()),
        b"",
        b"\n" + repeated_headers,
        repeated_headers,
    ]
    expected_valid = []
    expected_rejects = []
    files = []
    for delivery_id, content in enumerate(contents):
        (tmp_path / str(delivery_id)).mkdir()
        for name in (
            "transactions_01032021.txt",
            "transactions_02032021.txt",
            "notes.txt",
        ):
            (tmp_path / str(delivery_id) / name).write_bytes(content)
        files.append(
            (delivery_id, f"{delivery_id}/transactions_01032021.txt", at(2), content)
        )
        valid_rows, rejects = reference_parse_transactions(content)
        expected_valid += [(str(delivery_id), day(1), *line[1:]) for line in valid_rows]
        expected_rejects += [(str(delivery_id), *line[1:]) for line in rejects]
    files_df = feed_files.TRANSACTION_FILES.files(
        create_small_df(spark, DELIVERY, files)
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        scanned_df = delimited.scan_transaction_files(spark, str(tmp_path), [day(1)])
        for parsed_df in (
            scanned_df,
            delimited.parse_transaction_files(files_df, "file_bytes"),
        ):
            lines_df = parsed_df.selectExpr(
                "*", "split_part(file_path, '/', -2) AS folder"
            )
            valid_rows = lines_df.filter("reason IS NULL").select(
                "folder", "file_date", *TRANSACTION.names
            )
            assert to_multiset(valid_rows) == to_multiset(expected_valid)
            assert to_multiset(
                lines_df.filter("reason IS NOT NULL").select(
                    "folder", "reason", "raw_line"
                )
            ) == to_multiset(expected_rejects)
