"""Column and UDF helpers for adding results to text DataFrames, regardless of their other columns."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daymark.functions.columns import unique_column_name
from daymark.session import ship_package

# Bytes of text a worker converts to Python objects at a time, unless a single text is longer.
_SLICE_BYTES = 4 << 20


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def null_safe_key(name: str) -> Column:
    """Encode the column as a non-null string join key. Null sorts first and stays distinct from the empty string."""
    return coalesce(concat(lit("+"), col(name).cast("string")), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_result")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            name: col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def apply_batch_udf(
    function: Callable[..., Iterable],
    return_ddl: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply a Python function to lists of texts and the matching ``extra_cols`` values, producing one result per row.

    Spark sizes Arrow batches by row count, so each batch is split into slices of bounded byte size. Null text is
    passed as an empty string, and invalid UTF-8 bytes as replacement characters.
    """
    ship_package(SparkSession.active())
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for batch_slice in _batch_slices(columns[0]):
                raw_texts, *values = (
                    column[batch_slice].to_pylist() for column in columns
                )
                texts = [raw_text.decode(errors="replace") for raw_text in raw_texts]
                yield pa.array(list(function(texts, *values)), arrow_type)

    arguments = (coalesce(text, lit("")).cast("binary"), *extra_cols)
    return arrow_udf(apply, result_type)(
        F.struct(*(value.alias(f"_{i}") for i, value in enumerate(arguments)))
    )


def apply_row_udf(
    function: Callable[..., Any], return_ddl: str, text: Column, *extra_cols: Column
) -> Column:
    """Like ``apply_batch_udf``, but call the function once per row."""
    return apply_batch_udf(partial(map, function), return_ddl, text, *extra_cols)
