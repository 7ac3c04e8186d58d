"""Column helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    when,
)

from loanloom.functions.expressions import ColumnOrName, as_column
from loanloom.llm.ragged import run_start_mask, slice_by_size

# Vectorized code uses tens of bytes of memory per byte of text, so batches are split into chunks of about this size.
_CHUNK_SIZE = 1024 * 1024


def to_valid_utf8(column: ColumnOrName) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def iter_chunks(batch: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array at row boundaries into chunks of about a million bytes or items."""
    sizes = (
        pc.list_value_length(batch)
        if pa.types.is_list(batch.type)
        else pc.binary_length(batch)
    )
    return (
        batch[chunk]
        for chunk in slice_by_size(sizes.fill_null(0).to_numpy(), _CHUNK_SIZE)
    )


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each chunk from `iter_chunks` and yields each result immediately."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))
        # Release unused memory, since the worker may stay idle during other stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. In a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. a cumulative sum) in O(log n) passes. `combine` must be associative."""

    def exponents(items: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(values, lambda items: aggregate(exponents(items), items, scan_step))


def rebatch_by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer `key` so that no group spans batches. Group sizes must be bounded."""
    pending = None
    for batch in batches:
        table = pa.table(batch)
        if pending:
            last_group_start = np.flatnonzero(run_start_mask(pending[key].to_numpy()))[
                -1
            ]
            table = pa.concat_tables((pending[last_group_start:], table))
            if last_group_start:
                yield pending[:last_group_start]
        pending = table
    if pending:
        yield pending


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct("doc_id", F.hash(to_valid_utf8("text")).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    tmp_col = unique_column_name(df, "record")
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
