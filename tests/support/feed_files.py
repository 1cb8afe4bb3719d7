"""Feed file builders and a naive reference parser for transaction files."""

import csv
import io
import re
import warnings
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from cardwatch.schemas import TRANSACTION

HEADER = ";".join(TRANSACTION.names)

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIP_NAMESPACE = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_RELATIONSHIP_TYPES = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip(
    members: Iterable[tuple[str, bytes | str]], compression: int = ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_transaction_file(rows: Iterable[tuple]) -> bytes:
    lines = (
        ";".join(
            "" if value is None else str(value).replace(".", ",") for value in row[:7]
        )
        for row in rows
    )
    return "\n".join([HEADER, *lines, ""]).encode()


def build_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored in sheet2.xml rather than sheet1.xml."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIP_TYPES}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships {_RELATIONSHIP_NAMESPACE}>{"".join(relationships)}</Relationships>'

    sheets_xml = '<sheet name="Data" sheetId="7" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("sharedStrings", "strings.xml"),
    ]
    return build_zip(
        [
            (
                "_rels/.rels",
                build_relationships_xml(("officeDocument", "xl/workbook.xml")),
            ),
            (
                "xl/workbook.xml",
                f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIP_TYPES}"><sheets>{sheets_xml}</sheets></workbook>',
            ),
            ("xl/_rels/workbook.xml.rels", build_relationships_xml(*parts)),
            (
                "xl/worksheets/sheet1.xml",
                f"<worksheet {_SHEET_NAMESPACE}><sheetData/></worksheet>",
            ),
            (
                "xl/worksheets/sheet2.xml",
                f"<worksheet {_SHEET_NAMESPACE}><sheetData>{rows_xml}</sheetData></worksheet>",
            ),
            ("xl/strings.xml", f"<sst {_SHEET_NAMESPACE}>{shared_strings_xml}</sst>"),
        ]
    )


def workbook(rows: Iterable[Sequence], string_mode: str = "shared") -> bytes:
    """Build an XLSX workbook from rows of strings, numbers and dates, omitting cells whose value is None.

    `string_mode` sets how strings are stored: "shared", "inline" or "formatted" (rich text).
    """
    shared_strings = []

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if string_mode == "inline":
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        if string_mode == "formatted":
            first, rest = escape(value[:1]), escape(value[1:])
            text = f"<r><t>{first}</t></r><r><rPr><b/></rPr><t>{rest}</t></r><rPh><t>hint</t></rPh>"
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def get_column_letters(index: int) -> str:
        return (get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    rows_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            build_cell_xml(f"{get_column_letters(index)}{row_number}", value)
            for index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )
    return build_workbook_from_xml(rows_xml, "".join(shared_strings))


def parse_filename_date(path: str, prefix: str, extension: str) -> date | None:
    match = re.fullmatch(
        rf"{prefix}_([0-9]{{2}})([0-9]{{2}})([0-9]{{4}})\.{extension}",
        path.rpartition("/")[2],
    )
    try:
        return date(*map(int, reversed(match.groups()))) if match else None
    except ValueError:
        return None


def reference_parse_transactions(content: bytes) -> tuple[list[tuple], list[tuple]]:
    """Return valid rows as (line_number, *values) and rejected rows as (line_number, reason, raw_line)."""
    try:
        lines = [
            line.removesuffix("\r") for line in content.decode("utf-8-sig").split("\n")
        ]
        header = next(csv.reader(lines[:1], delimiter=";"))
        positions = [header.index(name) for name in TRANSACTION.names]
    except ValueError:
        return [], [(0, "unreadable_file", None)]
    valid_rows, rejected_rows = [], []
    for line_number, line in enumerate(lines[1:], start=2):
        if not line:
            continue
        fields = next(csv.reader([line], delimiter=";"))
        values = [
            (fields[position] or None) if position < len(fields) else None
            for position in positions
        ]
        if len(fields) > len(header):
            rejected_rows.append((line_number, "too_many_fields", line))
        elif not re.fullmatch(r"-?[0-9]{1,16}([.,][0-9]{1,2})?", values[2] or ""):
            rejected_rows.append((line_number, "bad_amount", line))
        elif not (timestamp := _parse_strict_timestamp(values[1] or "")):
            rejected_rows.append((line_number, "bad_time", line))
        else:
            valid_rows.append(
                (
                    line_number,
                    values[0],
                    timestamp,
                    Decimal(values[2].replace(",", ".")),
                    *values[3:],
                )
            )
    return valid_rows, rejected_rows


def _parse_strict_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text else None
