"""Helpers for building, writing and comparing small test tables."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardwatch.plain_sql import build_sql_statement
from cardwatch.sources.tables import INPUT_SCHEMAS


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2021-03-01."""
    return date(2021, 2, 28) + timedelta(days=number)


def at(day_number: int, seconds: float = 0) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time()) + timedelta(
        seconds=seconds
    )


def make_transaction(
    transaction_id: str | None,
    time: datetime | None,
    amount: int | str | None = 100,
    card: str | None = "card",
    kind: str | None = "PAYMENT",
    result: str | None = "SUCCESS",
    terminal: str | None = "terminal",
    filed: date | None = None,
) -> tuple:
    """Build a staged transaction row. `filed` is the source file date and defaults to the transaction date."""
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        transaction_id,
        time,
        decimal_amount,
        card,
        kind,
        result,
        terminal,
        filed or time.date(),
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return [
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in table.to_pylist()
    ]


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that the columns and rows match the reference SQL output, and return the row count."""
    actual = result.toArrow()
    assert_same_rows(actual, run_sql(data_dir, build_sql_statement(statement)))
    return actual.num_rows


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    assert to_multiset(actual.drop_columns(float_columns)) == to_multiset(
        expected.drop_columns(float_columns)
    )
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        assert actual.sort_by(sort_keys)[name].to_pylist() == pytest.approx(
            expected.sort_by(sort_keys)[name].to_pylist(), rel=1e-9
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
