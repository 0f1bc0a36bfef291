"""Helpers for applying vectorized functions to columns in size-bounded slices of rows."""

from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

from playlake.llm.ragged import batch_by_size

# The vectorized functions need a few dozen bytes of working memory per input byte.
SLICE_BYTES = 2**20

# Fixed per-row overhead, so that a slice of empty strings is also bounded.
ROW_BYTES = 64


def sanitize_text(column: str) -> Column:
    """Cast a column to text, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `limit` bytes or list elements. An oversized value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return batch_by_size(lengths.fill_null(0).to_numpy() + ROW_BYTES, limit)


def apply_in_slices(
    func: Callable[..., pa.Array],
    result_type: DataType | str,
    *columns: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, sliced by the first column's size. Other columns stay in the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0], limit):
                yield func(*(array[row_slice] for array in arrays))

    # Mark as nondeterministic so the optimizer does not copy the UDF into each filter on its result and re-evaluate it.
    udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return udf(
        F.struct(
            *(column.alias(f"input_{index}") for index, column in enumerate(columns))
        )
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any existing columns with the same names."""
    temp_col = get_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
