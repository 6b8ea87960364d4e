"""Helpers for applying Arrow array functions to Spark columns."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.arrays import iter_chunk_ranges, unpack_binary_array

# Intermediate arrays are tens of times larger than the input text; this size keeps them in the CPU cache.
SLICE_BYTES = 1 << 18


def text_or_empty(text: str | Column) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def iter_slices(array: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `slice_bytes` bytes from a string or binary array, without splitting values."""
    for start, end in iter_chunk_ranges(unpack_binary_array(array)[1], slice_bytes):
        yield array[start:end]


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to slices of a string or binary column, so its memory use is independent of batch size."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk).cast(arrow_type) for chunk in iter_slices(batch)]
        )

    return F.arrow_udf(apply_to_slices, spark_type)(column)


def stream_slices(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like `map_slices`, but yield each result immediately. Suits large outputs, but needs a dedicated worker."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_bytes):
                yield func(chunk).cast(arrow_type)

    return F.arrow_udf(apply_to_slices, spark_type)(column)
