"""Parser for transaction files: semicolon-delimited UTF-8 text with a header, optional CSV quotes and decimal commas.

Spark's CSV reader assumes one column order for all files, reads `12,50` as 1250 and reports neither line numbers nor
why a line is malformed. Each file is therefore parsed with SQL expressions, using its own header.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from cardwatch.functions.parsing import parse_amount, parse_time
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.schemas import TRANSACTION
from cardwatch.session import get_parallelism
from cardwatch.sources.feed_names import (
    TRANSACTIONS,
    format_file_name,
    with_feed_and_date,
)
from cardwatch.sources.folders import ORIGIN_EXPR, list_empty_files
from cardwatch.storage.scratch import materialize

UNREADABLE_FILE = "unreadable_file"
LINES_PER_CHUNK = 10_000

_PARSERS = {"transaction_date": parse_time, "amount": parse_amount}
_BYTE_ORDER_MARK = r"\x{FEFF}"
# Matches one field and its leading semicolon. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = ';((?:"(?:[^"]++|"")*+"?)?[^;]*+)'
# Within a quoted field, matches an escaped (doubled) quote, or the closing quote and any trailing text.
_INNER_QUOTE_PATTERN = '(?s)"(?:(")|(.*))'


def parse_transaction_files(files: DataFrame, content: str) -> DataFrame:
    """Parse the file bytes in the column named by `content` into one row per non-empty line after the header.

    Each row has a `line_no` (the header is line 1), the typed transaction columns, and a `reason` that is null for
    valid lines. Invalid lines also keep their `raw_line`. A file that is not UTF-8 or is missing a column yields a
    single row with line number 0. Lines are distributed in chunks, so a large file is parsed in parallel.
    """
    passthrough_cols = [name for name in files.columns if name != content]
    decoded_files = files.selectExpr(
        *passthrough_cols, f"try_validate_utf8(CAST({content} AS STRING)) AS _text"
    )
    chunk_pattern = rf"r'(?:[^\n]*+\n|[^\n]++){{1,{LINES_PER_CHUNK}}}+'"
    chunks = decoded_files.selectExpr(
        "*", r"substring_index(_text, '\n', 1) AS header"
    ).selectExpr(
        *passthrough_cols,
        "header",
        f"posexplode_outer(regexp_extract_all(_text, {chunk_pattern}, 0)) AS (_chunk_no, chunk)",
    )
    first_line_no_expr = (
        f"coalesce(_chunk_no, 0) * {LINES_PER_CHUNK}L + 1 AS first_line_no"
    )
    return parse_transaction_chunks(
        chunks.selectExpr(*passthrough_cols, "header", "chunk", first_line_no_expr)
    )


def parse_transaction_chunks(chunks: DataFrame) -> DataFrame:
    """Parse pre-chunked files, where each row has a `chunk` of whole lines, the `header` and a `first_line_no`.

    The output matches `parse_transaction_files`. A chunk that is not UTF-8 also yields a row with line number 0,
    which marks the whole file as unreadable.
    """
    passthrough_cols = [
        name
        for name in chunks.columns
        if name not in ("chunk", "header", "first_line_no")
    ]
    repartitioned_df = chunks.repartition(
        get_parallelism(chunks.sparkSession), *passthrough_cols, "first_line_no"
    )
    header_expr = "IF(is_valid_utf8(string(chunk)), try_validate_utf8(string(header)), NULL) AS _header"
    chunks_with_layout = _with_layout(
        repartitioned_df.selectExpr("*", header_expr), "_header"
    )

    # Without a layout, a file's first chunk and any non-UTF-8 chunk emit one null line to report the error.
    should_report = "first_line_no = 1 OR NOT is_valid_utf8(string(chunk))"
    lines_expr = rf"CASE WHEN _positions IS NOT NULL THEN split(string(chunk), '\n') WHEN {should_report} THEN array(NULL) END"
    base_cols = [*passthrough_cols, "_positions", "_width"]
    numbered_lines = chunks_with_layout.selectExpr(
        *base_cols, "first_line_no", f"posexplode({lines_expr}) AS (_offset, _line)"
    ).selectExpr(
        *base_cols,
        "IF(_positions IS NULL, 0, first_line_no + _offset) AS line_no",
        "_line",
    )
    return _parse_lines(
        numbered_lines.filter("line_no != 1"), [*passthrough_cols, "line_no"]
    )


def scan_transaction_files(
    spark: SparkSession, folder: str, dates: Collection[date]
) -> DataFrame:
    """Recursively parse a folder's transaction files for `dates`, using input splits so no task reads a whole file.

    Rows have a `file_path`, an `origin` and a `file_date`. Otherwise the output matches `parse_transaction_files`,
    but without line numbers, which are not available within a split.
    """
    file_filter = substring_index("file_path", "/", -1).isin(
        [format_file_name(TRANSACTIONS, day) for day in dates]
    )
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = raw_df.selectExpr(
        "_metadata.file_path",
        ORIGIN_EXPR,
        "value AS _line",
        "_metadata.file_block_start AS _start",
    )
    lines = lines.filter(file_filter)
    headers = union_all(
        [_extract_headers(lines), list_empty_files(spark, folder).filter(file_filter)]
    )
    files = materialize(
        _with_layout(with_feed_and_date(headers, "file_path"), "_header")
    )

    # A split cannot identify the file's first line, so drop every line equal to the header, then add back all but one.
    readable_files = files.filter("_positions IS NOT NULL")
    data_lines = lines.join(readable_files, ["file_path", "origin"]).filter(
        "_line != _header"
    )
    duplicate_headers = readable_files.selectExpr(
        "*", "explode(array_repeat(_header, int(_header_copies) - 1)) AS _line"
    )
    all_lines = union_all(
        [data_lines, duplicate_headers, files.filter("_positions IS NULL")]
    )
    return _parse_lines(all_lines, ["file_path", "origin", "file_date"])


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Find each file's `_header`, which is null if any line is not UTF-8, and count its `_header_copies`."""
    is_header_like = f"""contains(replace(_line, '"'), '{TRANSACTION.names[0]}')"""
    relevant_lines = lines.filter(
        f"_start = 0 OR NOT is_valid_utf8(_line) OR {is_header_like}"
    ).selectExpr(
        "*", "IF(_start = 0, monotonically_increasing_id(), NULL) AS _read_order"
    )
    candidates = aggregate_by(
        relevant_lines,
        ["file_path", "origin", f"IF({is_header_like}, _line, NULL) AS _line"],
        "count(*) AS copies",
        "min(_read_order) AS _read_order",
        "bool_and(is_valid_utf8(_line)) AS valid",
    )
    return aggregate_by(
        candidates,
        ["file_path", "origin"],
        "IF(bool_and(valid), min_by(_line, _read_order), NULL) AS _header",
        "min_by(copies, _read_order) AS _header_copies",
    )


def find_invalid_files(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the files that must not be loaded, with a `status` of unreadable or rejected and a `bad_lines` count."""
    return aggregate_by(
        lines.filter("reason IS NOT NULL"),
        file_keys,
        f"IF(bool_or(reason = '{UNREADABLE_FILE}'), 'unreadable', 'rejected') AS status",
        f"count_if(reason != '{UNREADABLE_FILE}') AS bad_lines",
    )


def _strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _split_fields(line: str) -> str:
    """Split a line into fields, keeping their quotes. The slower regex runs only on lines that contain quotes."""
    return f"""IF(contains({line}, '"'), regexp_extract_all(concat(';', {line}), '{_FIELD_PATTERN}', 1), split({line}, ';'))"""


def _unquote_field(field: str) -> str:
    unquoted = f"regexp_replace(substr({field}, 2), '{_INNER_QUOTE_PATTERN}', '$1$2')"
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _with_layout(files: DataFrame, header_col: str) -> DataFrame:
    """Add the header's field count as `_width`, and the transaction columns' `_positions` (null if any is missing)."""
    header_expr = f"regexp_replace({_strip_carriage_return(header_col)}, r'^{_BYTE_ORDER_MARK}', '')"
    parsed_headers = files.selectExpr(
        "*",
        f"transform({_split_fields(header_expr)}, field -> {_unquote_field('field')}) AS _names",
    )
    positions = ", ".join(
        f"CAST(array_position(_names, '{name}') AS INT) - 1"
        for name in TRANSACTION.names
    )
    return parsed_headers.selectExpr(
        "*",
        f"IF(least({positions}) >= 0, array({positions}), NULL) AS _positions",
        "size(_names) AS _width",
    ).drop("_names")


def _parse_lines(lines: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    base_cols = [*passthrough_cols, "_positions", "_width"]
    tokenized_df = (
        lines.selectExpr(*base_cols, f"{_strip_carriage_return('_line')} AS _line")
        .filter("_positions IS NULL OR _line != ''")
        .selectExpr("*", f"{_split_fields('_line')} AS _fields")
    )
    unquoted_df = tokenized_df.selectExpr(
        "*",
        *(
            f"{_unquote_field(f'get(_fields, _positions[{i}])')} AS {name}"
            for i, name in enumerate(TRANSACTION.names)
        ),
    )
    typed_df = unquoted_df.selectExpr(
        *base_cols,
        "_line",
        "size(_fields) AS _field_count",
        *(
            f"{_PARSERS[name](name)} AS {name}" if name in _PARSERS else name
            for name in TRANSACTION.names
        ),
    )
    reason_expr = f"""CASE
        WHEN _positions IS NULL THEN '{UNREADABLE_FILE}'
        WHEN _field_count > _width THEN 'too_many_fields'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN transaction_date IS NULL THEN 'bad_time'
    END"""
    return typed_df.selectExpr(
        *passthrough_cols,
        *TRANSACTION.names,
        f"{reason_expr} AS reason",
        f"IF({reason_expr} IS NULL, NULL, _line) AS raw_line",
    )
