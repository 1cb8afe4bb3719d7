"""Formatting and parsing of feed file names."""

import re
from datetime import date

from pyspark.sql import DataFrame

from cardwatch.functions.parsing import parse_day_first_date

TRANSACTIONS = "transactions"
TERMINALS = "terminals"
BLACKLIST = "passport_blacklist"

# A feed file is named <feed>_DDMMYYYY<extension>.
EXTENSIONS = {TRANSACTIONS: ".txt", TERMINALS: ".xlsx", BLACKLIST: ".xlsx"}


def format_file_name(feed: str, file_date: date) -> str:
    return f"{feed}_{file_date.day:02}{file_date.month:02}{file_date.year:04}{EXTENSIONS[feed]}"


def compile_name_pattern(feed: str) -> re.Pattern:
    """Compile a regex that matches paths ending in the feed's file name format."""
    return re.compile(rf"(^|/){feed}_[0-9]{{8}}{re.escape(EXTENSIONS[feed])}\Z")


def with_feed_and_date(files: DataFrame, path_col: str) -> DataFrame:
    """Add `feed` and `file_date`, parsed from the file name in `path_col`.

    Both are null for unrecognized names, such as backups, lock files, or names with the wrong case or an invalid date.
    """
    when_clauses = " ".join(
        rf"WHEN {path_col} RLIKE r'(^|/){feed}_[0-9]{{8}}{re.escape(extension)}\z' THEN '{feed}'"
        for feed, extension in EXTENSIONS.items()
    )
    date_digits = f"left(substring_index({path_col}, '_', -1), 8)"
    parsed_df = files.selectExpr(
        "*",
        f"CASE {when_clauses} END AS _feed",
        f"{parse_day_first_date(date_digits)} AS _date",
    )
    return parsed_df.selectExpr(
        *files.columns,
        "IF(_date IS NULL, NULL, _feed) AS feed",
        "IF(_feed IS NULL, NULL, _date) AS file_date",
    )
