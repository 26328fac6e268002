"""Helpers to apply Python functions to a text column in size-bounded batches and add the results to a DataFrame."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays take roughly a dozen times the memory of their input texts, so batches are sized in bytes.
BATCH_BYTES = 1 << 19


def to_utf8_bytes(text_col: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(text_col, lit(""))).cast("binary")


def slice_by_byte_size(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split an array of texts into slices of at most ``batch_bytes`` bytes, not counting each slice's last text."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // batch_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_text_batches(
    function: Callable[..., Sequence],
    schema_ddl: str,
    text_col: Column | str,
    *extra_cols: Column,
) -> Column:
    """Build a ``schema_ddl`` struct column with a function that maps a list of UTF-8 texts to a list of tuples.

    The values of ``extra_cols`` are passed to the function as additional lists.
    """
    schema = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(column[batch].to_pylist() for column in columns))
            for batch in slice_by_byte_size(columns[0])
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it in a filter.
    return arrow_udf(apply, schema).asNondeterministic()(
        to_utf8_bytes(text_col), *extra_cols
    )


def map_texts(
    function: Callable[[bytes], tuple], schema_ddl: str, text_col: Column | str
) -> Column:
    """Build a ``schema_ddl`` struct column with a function that maps one UTF-8 text to a tuple."""
    return map_text_batches(
        lambda texts: [function(text) for text in texts], schema_ddl, text_col
    )


def work_name(label: str) -> str:
    """Return a unique temporary column name that won't collide with an input column."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = work_name("result")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def hash_sample(
    df: DataFrame, sample_size: int, key: Column | str, row_count: int | None = None
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` rows with distinct keys, by hashing the key.

    Rows are filtered before the shuffle, so only about twice that many are ever shuffled.
    Pass ``row_count`` if it is already known, to avoid counting the input.
    """
    fraction = (2 * sample_size + 64) / max(
        df.count() if row_count is None else row_count, 1
    )
    hash_col = work_name("draw")
    candidates = df.withColumn(hash_col, uniform_hash(key, lit("sample"))).filter(
        col(hash_col) < fraction
    )
    return (
        candidates.dropDuplicates([hash_col])
        .orderBy(hash_col)
        .limit(sample_size)
        .drop(hash_col)
    )


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
