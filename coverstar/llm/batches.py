"""Helpers for processing text with NumPy inside Spark tasks, in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverstar.workers import distribute_package

# Small enough for a batch's arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 18


def text_as_binary(column: str = "text") -> Column:
    """Cast text to binary for tasks, treating null as empty. Unlike Arrow strings, binary allows invalid UTF-8."""
    return F.coalesce(column, F.lit("")).cast("binary")


def split_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Split an array into batches of whole texts, each exceeding `max_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, batch_starts = np.unique(
        (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
    )
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield texts[start:end]


def add_batch_columns(
    docs: DataFrame,
    batch_fn: Callable[..., Mapping[str, Any]],
    output_ddl: str,
    *extra_cols: str,
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `batch_fn` to each batch of texts and its `extra_cols` values.

    No other columns leave the JVM.
    """
    distribute_package(docs.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks, offset = [], 0
        for batch in split_by_bytes(texts):
            outputs = batch_fn(
                batch, *(array.slice(offset, len(batch)) for array in extra_arrays)
            )
            chunks.append(
                pa.RecordBatch.from_pydict(outputs, arrow_schema).to_struct_array()
            )
            offset += len(batch)
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    batch_udf = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    output_cols = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return (
        docs.withColumn(temp_col, batch_udf(text_as_binary(), *extra_cols))
        .withColumns(output_cols)
        .drop(temp_col)
    )
