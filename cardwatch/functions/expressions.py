"""General-purpose SQL expression helpers shared across jobs."""

import re
from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain spaces or be a keyword."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a SQL string literal. Opening braces are also escaped to prevent Spark's `${...}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"


def struct_of(columns: Iterable[str]) -> str:
    """Pack columns into a struct, which compares field by field, with nulls first and equal to each other."""
    return f"struct({', '.join(columns)})"


def window(partition_by: Iterable[str], order_by: Iterable[str]) -> str:
    """Build the window specification for an OVER clause. A frame may be appended."""
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


def sum_amount_if(amount: str, condition: str = "true") -> str:
    """Sum `amount` over the rows matching `condition`, returning zero if none match."""
    return f"CAST(coalesce(sum(IF({condition}, {amount}, NULL)), 0) AS DECIMAL(28, 2))"


def digest(columns: Iterable[str]) -> str:
    """Hash the columns into a deterministic surrogate key that is stable across reloads."""
    json_options = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"sha2(to_json({struct_of(columns)}, {json_options}), 256)"
