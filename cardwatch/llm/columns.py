"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII input uses `lower`, which is much faster than `translate`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def pack_other_columns(docs_df: DataFrame) -> Column:
    """Pack all columns except `text` into the `others` struct to avoid name collisions with intermediate columns."""
    quoted_names = (
        "`" + name.replace("`", "``") + "`"
        for name in docs_df.columns
        if name != "text"
    )
    return struct(*quoted_names).alias("others")


def unpack_other_columns(column_names: Sequence[str]) -> list[Column]:
    """Unpack the `others` struct, keeping `text` in its original position."""
    return [
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in column_names
    ]


def deduplicate_by_doc_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first row for each `doc_id`. This adds no extra shuffle when combined with a join on that key."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
