"""A naive reference workbook reader that uses regexes instead of an XML parser. Supports only the sample files."""

import html
import io
import re
from datetime import date, timedelta
from zipfile import BadZipFile, ZipFile

from cardwatch.schemas import TERMINAL
from tests.support.feed_files import parse_filename_date
from tests.support.frames import read_table

HEADERS = {"terminals": TERMINAL.names, "passport_blacklist": ["passport", "date"]}


def reference_decode_inbox(data_dir: str, feed: str) -> list[tuple]:
    return [
        (delivery_id, row[0], file_date, *row[1:])
        for delivery_id, path, _, content in read_table(data_dir, "inbox_files")
        if (file_date := parse_filename_date(path, feed, "xlsx"))
        for row in reference_decode_workbook(content, feed) or []
    ]


def reference_decode_workbook(content: bytes, feed: str) -> list[tuple] | None:
    """Return each row's number and values, or None for an unreadable workbook."""
    try:
        package = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None
    parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        r"<si>.*?</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    rows: dict[int, dict] = {}
    for column, row_num, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet, re.DOTALL
    ):
        if 't="s"' in attributes:
            body = shared_strings[int(_extract_text(body))]
        rows.setdefault(int(row_num), {})[column] = (
            (_extract_text(body) or None)
            if "t=" in attributes
            else int(float(_extract_text(body)))
        )
    columns = {name: column for column, name in rows.pop(1, {}).items()}
    if not set(HEADERS[feed]) <= set(columns):
        return None
    records = {
        row_num: {name: cells.get(columns[name]) for name in HEADERS[feed]}
        for row_num, cells in rows.items()
    }
    return [
        (row_num, *(_parse_cell_value(name, value) for name, value in cells.items()))
        for row_num, cells in records.items()
        if any(value is not None for value in cells.values())
    ]


def _extract_text(xml: str) -> str:
    return html.unescape(re.sub(r"<[^>]*>", "", xml))


def _parse_cell_value(column_name: str, value: str | int | None) -> str | date | None:
    if value is None or column_name != "date":
        return None if value is None else str(value)
    if isinstance(value, int):
        return date(1899, 12, 30) + timedelta(days=value)
    try:
        return date.fromisoformat(value) if len(value) == 10 else None
    except ValueError:
        return None
