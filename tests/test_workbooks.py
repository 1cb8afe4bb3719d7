"""Test Excel workbook parsing. The passport numbers and corrupt files are synthetic."""

from datetime import date

import pytest

from cardwatch.plans.ingestion import queries
from cardwatch.schemas import BYTES, LONG, MONEY, TEXT, create_small_df, make_schema
from cardwatch.sources.workbooks import read_blacklists, read_workbooks
from tests.support.feed_files import workbook, build_workbook_from_xml, build_zip
from tests.support.frames import at, to_multiset, day, to_tuples, write_tables
from tests.support.sample_workbooks import reference_decode_inbox

FILE_SCHEMA = make_schema(number=LONG, content=BYTES)
TERMINALS = [
    ("T1", "ATM", " Ёж ", 'a "b"; <c> & d'),
    (None, "POS", None, None),
    ("T1", None, "и\N{COMBINING BREVE}", "x" * 1500),
    ("007", "POS", "two\nlines", " "),
]


def files(spark, *contents: bytes):
    return create_small_df(spark, FILE_SCHEMA, enumerate(contents))


def test_maps_columns_by_header_and_skips_blank_rows(spark, tmp_path):
    empty_cells = [None] * 30
    sheet = [
        [
            "terminal_address",
            "note",
            *empty_cells,
            "terminal_city",
            "terminal_id",
            "terminal_type",
        ],
        ["Main St", "ignored", *empty_cells, "Ayr", 12.0, ""],
        [],
        ["", "only a note"],
        [1.5, None, *empty_cells, None, 1e20],
    ]
    data_dir = write_tables(
        tmp_path,
        inbox_files=[(9, "in/terminals_01032021.xlsx", at(2), workbook(sheet))],
    )
    assert sorted(to_tuples(queries.read_terminal_workbooks(spark, data_dir))) == [
        (9, 2, day(1), "12", None, "Ayr", "Main St"),
        (9, 5, day(1), "1" + "0" * 20, None, None, "1.5"),
    ]


def test_parses_date_cells(spark):
    expected_by_cell = {
        day(1): day(1),
        44256.99: day(1),
        0: date(1899, 12, 30),
        "2021-03-01": day(1),
        "44256": None,
        "01.03.2021": None,
        "2021-02-29": None,
        1e300: None,
        None: None,
    }
    content = workbook(
        [["passport", "date"], *([1234567890, cell] for cell in expected_by_cell)]
    )
    df = read_blacklists(files(spark, content), "content").orderBy("row_no")
    assert to_tuples(df.select("passport", "entry_date")) == [
        ("1234567890", expected) for expected in expected_by_cell.values()
    ]


def test_handles_missing_cell_references_and_uncommon_cell_types(spark):
    content = build_workbook_from_xml(
        '<row><c t="str"><v>name</v></c><c/><c t="s"><v>0</v></c></row>'
        '<row><c t="b"><v>1</v></c><c/><c><f>1+1</f><v>2.5</v></c></row>'
        '<row><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c><c/><c t="e"><v>#N/A</v></c></row>',
        "<si><t>the price</t></si>",
    )
    df = read_workbooks(
        files(spark, content), "content", make_schema(name=TEXT, **{"the price": MONEY})
    )
    assert sorted(to_tuples(df.select("row_no", "name", "the price"))) == [
        (2, "TRUE", 2.5),
        (3, "a\rb_x0041_", None),
    ]


def test_unreadable_workbooks_return_reject_reason_and_no_data_rows(spark):
    valid_workbook = workbook([["date", "passport"], [day(1), "0000 000001"]])
    xml_prefix = '<row><c t="str"><v>date</v></c><c t="str"><v>passport</v></c></row><row><c><v>1</v></c></row>'
    corrupt_workbooks = [
        b"",
        valid_workbook[:-30],
        build_zip([("other.txt", "x")]),
        build_workbook_from_xml(xml_prefix + "<row>"),
        build_workbook_from_xml(xml_prefix + '<row><c t="s"><v>3</v></c></row>'),
        build_workbook_from_xml(
            xml_prefix + f'<row r="{10**30}"><c><v>1</v></c></row>'
        ),
    ]
    missing_column_workbooks = [
        workbook([["Date", "passport"], [day(1), "x"]]),
        workbook([[], ["date", "passport"], [day(1), "x"]]),
    ]
    df = read_blacklists(
        files(spark, *corrupt_workbooks, *missing_column_workbooks, valid_workbook),
        "content",
    ).orderBy("number")
    assert to_tuples(df.select("reason", "row_no")) == [
        ("damaged_workbook", None)
    ] * 6 + [("missing_column", None)] * 2 + [(None, 2)]


def test_sample_terminal_workbooks(spark, sample_dir):
    expected = reference_decode_inbox(sample_dir, "terminals")
    assert expected and to_multiset(
        queries.read_terminal_workbooks(spark, sample_dir)
    ) == to_multiset(expected)


def test_sample_blacklist_workbooks(spark, sample_dir):
    expected = reference_decode_inbox(sample_dir, "passport_blacklist")
    assert expected and to_multiset(
        queries.read_blacklist_workbooks(spark, sample_dir)
    ) == to_multiset(expected)
