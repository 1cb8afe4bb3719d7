"""Parse a DataFrame of XLSX workbooks into a single typed DataFrame.

Spark has no built-in Excel source, so tasks extract cell text from each workbook's XML and Spark casts the values.
"""

import io
import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from functools import partial
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from cardwatch.functions.expressions import quote_identifier
from cardwatch.functions.parsing import parse_date
from cardwatch.schemas import (
    BLACKLIST_ENTRY,
    BOOLEAN,
    DATE,
    LONG,
    TERMINAL,
    TEXT,
    make_schema,
)
from cardwatch.session import pickle_module_by_value
from cardwatch.sources.archives import ZIP_ERRORS
from cardwatch.sources.decoding import UnreadableFile, decode_files

# Excel stores dates as the number of days since this epoch. The range covers years 1 to 9999.
_EXCEL_EPOCH = "DATE '1899-12-30'"
_SERIAL_DATE_RANGE = "-693593 AND 2958465"

_SHEET_ROW = make_schema(
    row_no=LONG, _texts=ArrayType(TEXT), _numeric=ArrayType(BOOLEAN)
)
_NUMBER_PATTERN = re.compile(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,3})?")
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# A parsed cell: (text, is_numeric).
Cell = tuple[str | None, bool]
_EMPTY_CELL: Cell = (None, False)


def read_workbooks(
    files: DataFrame,
    content: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the first sheet of each workbook, matching the columns of `schema` to the headers in row 1.

    `headers` maps column names to sheet headers where they differ. Each data row with a value in any selected column
    is returned with its `row_no`. A workbook that is corrupt or missing a column yields one row with a `reason`.
    """
    required_headers = [(headers or {}).get(name, name) for name in schema.names]
    raw_df = decode_files(
        files, content, partial(_extract_rows, required_headers), _SHEET_ROW
    )
    cast_exprs = (
        f"{_cast_cell(index, field.dataType)} AS {quote_identifier(field.name)}"
        for index, field in enumerate(schema)
    )
    return raw_df.selectExpr("*", *cast_exprs).drop("_texts", "_numeric")


def read_terminal_lists(files: DataFrame, content: str) -> DataFrame:
    """Read terminal workbooks, whose headers match the terminal schema's column names."""
    return read_workbooks(files, content, TERMINAL)


def read_blacklists(files: DataFrame, content: str) -> DataFrame:
    """Read blacklist workbooks with the headers `passport` and `date`."""
    return read_workbooks(
        files, content, BLACKLIST_ENTRY, headers={"entry_date": "date"}
    )


def _cast_cell(index: int, data_type: DataType) -> str:
    text = f"_texts[{index}]"
    if data_type != DATE:
        return f"try_cast({text} AS {data_type.simpleString()})"
    days = f"floor(try_cast({text} AS DOUBLE))"
    date_from_serial = f"IF({days} BETWEEN {_SERIAL_DATE_RANGE}, date_add({_EXCEL_EPOCH}, try_cast({days} AS INT)), NULL)"
    return f"IF(_numeric[{index}], {date_from_serial}, {parse_date(text)})"


def _extract_rows(wanted: Sequence[str], data: bytes) -> list[tuple]:
    """Extract the `wanted` columns eagerly, so corruption late in the sheet rejects the whole workbook."""
    try:
        rows = _iter_first_sheet_rows(ZipFile(io.BytesIO(data)))
        header_row_no, header_cells = next(rows, (1, {}))
        column_by_header = {
            text: column for column, (text, _) in reversed(header_cells.items())
        }
        if header_row_no != 1 or not column_by_header.keys() >= set(wanted):
            raise UnreadableFile("missing_column")
        columns = [column_by_header[name] for name in wanted]
        projected_rows = (
            (row_no, *zip(*[cells.get(column, _EMPTY_CELL) for column in columns]))
            for row_no, cells in rows
        )
        return [
            (row_no, texts, numeric_flags)
            for row_no, texts, numeric_flags in projected_rows
            if any(texts)
        ]
    except (*ZIP_ERRORS, ElementTree.ParseError, LookupError) as error:
        raise UnreadableFile("damaged_workbook") from error


def _iter_first_sheet_rows(package: ZipFile) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield (row number, cells keyed by column number) for each row of the first sheet in tab order."""
    workbook_path = _read_relationships(package, "")["officeDocument"]
    relationships = _read_relationships(package, workbook_path)
    workbook = ElementTree.fromstring(package.read(workbook_path))
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = workbook.findall(f"{namespace}sheets/{namespace}sheet")[0]
    relationship_id = {
        name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()
    }["id"]
    shared_strings = []
    if "sharedStrings" in relationships:
        shared_strings = [
            _parse_rich_text(item, namespace)
            for item in _iter_elements(
                package, relationships["sharedStrings"], f"{namespace}si"
            )
        ]

    # A row or cell without an `r` reference takes the position after the previous one.
    row_no = 0
    for row in _iter_elements(
        package, relationships[relationship_id], f"{namespace}row"
    ):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"no sheet has a row {row_no}")
        cells, column = {}, 0
        for cell in row:
            column = (
                _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                or column + 1
            )
            cells[column] = _parse_cell(cell, shared_strings, namespace)
        yield row_no, cells


def _read_relationships(package: ZipFile, part_path: str) -> dict[str, str]:
    """Return a package part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    relationships = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _iter_elements(
    package: ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with package.open(part_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate the runs of a rich text string, excluding phonetic hints."""
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell(
    cell: ElementTree.Element, shared_strings: Sequence[str], namespace: str
) -> Cell:
    cell_type = cell.get("t", "n")
    value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return (
            "".join(
                [
                    _parse_rich_text(item, namespace)
                    for item in cell.findall(f"{namespace}is")
                ]
            )
            or None,
            False,
        )
    if not value:
        return _EMPTY_CELL
    if cell_type == "s":
        return shared_strings[int(value)] or None, False
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE", False
    if cell_type == "n" and _NUMBER_PATTERN.fullmatch(value):
        number = Decimal(value)
        return str(int(number)) if number == int(number) else value, True
    return value, False


pickle_module_by_value(__name__)
