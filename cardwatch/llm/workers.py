"""Helpers for the steps that run in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardwatch.session import pickle_module_by_value

SLICE_BYTES = 8 << 20


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be of fixed size, like a vocabulary. Executors don't need the source file.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of `text` to bound downstream memory use."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        starts = np.unique(slice_ids, return_index=True)[1]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL string to an Arrow type. A schema becomes a struct type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def to_batches(
    rows: Iterable[tuple | dict], row_type: pa.DataType, batch_rows: int = 1000
) -> Iterator[pa.RecordBatch]:
    """Lazily convert rows to Arrow record batches."""
    return (
        pa.RecordBatch.from_struct_array(pa.array(batch, row_type))
        for batch in batched(rows, batch_rows)
    )


def make_scalar_udf(func: Callable[..., Any], ddl: str) -> Callable[..., Column]:
    """Wrap a scalar function as an Arrow UDF. Batches are converted to Python objects one row at a time."""
    result_type = arrow_type(ddl)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            result_type,
        )

    return arrow_udf(apply, ddl)


pickle_module_by_value(__name__)
