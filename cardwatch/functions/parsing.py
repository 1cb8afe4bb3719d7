r"""Strict parsing of feed strings into typed values. Malformed input returns null.

Spark's casts are too lenient for a feed: they trim whitespace, accept partial dates and drop extra decimals. Each
parser therefore validates the exact format first. The patterns end in `\z` because `$` would allow a trailing newline.
"""

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_AMOUNT_PATTERN = "-?[0-9]{1,16}([.,][0-9]{1,2})?"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return rf"IF({text} RLIKE r'^{pattern}\z', {value}, NULL)"


def parse_date(text: str) -> str:
    """Parse a valid date in yyyy-MM-dd format."""
    return _if_matches(text, _DATE_PATTERN, f"try_cast({text} AS DATE)")


def parse_day_first_date(digits: str) -> str:
    """Parse a valid date in eight-digit DDMMYYYY format."""
    return parse_date(
        f"concat(substr({digits}, 5), '-', substr({digits}, 3, 2), '-', substr({digits}, 1, 2))"
    )


def parse_time(text: str) -> str:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format."""
    return _if_matches(text, _TIMESTAMP_PATTERN, f"try_cast({text} AS TIMESTAMP_NTZ)")


def parse_amount(text: str) -> str:
    """Parse an amount with at most two decimal places after a comma or a dot, with no intermediate float."""
    return _if_matches(
        text, _AMOUNT_PATTERN, f"try_cast(replace({text}, ',', '.') AS DECIMAL(18, 2))"
    )
