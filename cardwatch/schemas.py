"""Explicit schemas for all warehouse inputs.

Business keys are strings to preserve leading zeros. Timestamps have no time zone because the feeds do not specify one.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cardwatch.functions.expressions import quote_identifier

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()


def make_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by the nullable `columns`."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_sql_type(data_type: DataType) -> str:
    """Return the SQL DDL string for a type. Spark's `simpleString` does not quote struct field names."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'{quote_identifier(field.name)} {to_sql_type(field.dataType)}' for field in data_type)}>"
    return data_type.simpleString()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(f.name)} AS {to_sql_type(f.dataType)}) AS {quote_identifier(f.name)}"
            for f in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {to_sql_type(f.dataType)}) AS {quote_identifier(f.name)}"
        for f in schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters, that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


CARD = make_schema(card_num=TEXT, account=TEXT, create_dt=DATE, update_dt=DATE)
ACCOUNT = make_schema(
    account=TEXT, valid_to=DATE, client=TEXT, create_dt=DATE, update_dt=DATE
)
CLIENT = make_schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=DATE,
    passport_num=TEXT,
    passport_valid_to=DATE,
    phone=TEXT,
    create_dt=DATE,
    update_dt=DATE,
)

TRANSACTION = make_schema(
    transaction_id=TEXT,
    transaction_date=TIME,
    amount=MONEY,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
)
TERMINAL = make_schema(
    terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
)
BLACKLIST_ENTRY = make_schema(passport=TEXT, entry_date=DATE)

STAGED_TRANSACTION = make_schema(TRANSACTION, file_date=DATE)
STAGED_TERMINAL = make_schema(TERMINAL, file_date=DATE)
STAGED_BLACKLIST_ENTRY = make_schema(BLACKLIST_ENTRY, file_date=DATE)

MASTER_INSERT = make_schema(
    statement_id=LONG,
    target_table=TEXT,
    column_names=ArrayType(TEXT),
    literals=ArrayType(TEXT),
)
ARCHIVE = make_schema(archive_name=TEXT, archive_bytes=BYTES)
DELIVERY = make_schema(
    delivery_id=LONG, file_path=TEXT, arrived_at=TIME, file_bytes=BYTES
)
CASE_REVIEW = make_schema(
    review_id=LONG, transaction_id=TEXT, reviewed_at=TIME, is_fraud=BOOLEAN
)

ALERT = make_schema(
    event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT, report_dt=TIME
)
