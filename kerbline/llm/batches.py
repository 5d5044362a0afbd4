"""Helpers for running NumPy code over Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import kerbline
from kerbline.llm.columns import unique_column_name

# Intermediate arrays are many times larger than their input, so batches are processed in slices of about this size.
SLICE_BYTES = 4 * 2**20

BatchFunction = Callable[..., Sequence]


def register_pickle_by_value() -> None:
    """Serialise this package's code with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(kerbline)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_columns(rows: Sequence[tuple], num_columns: int) -> list[Sequence]:
    """Transpose ``rows`` into columns, returning ``num_columns`` empty columns if there are no rows."""
    return list(zip(*rows, strict=True)) or [[]] * num_columns


def rows_to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    """Convert ``rows`` to an Arrow table."""
    return pa.table(
        dict(zip(schema.names, rows_to_columns(rows, len(schema)), strict=True)), schema
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.add.accumulate(offsets, out=offsets)


def values_of(column: pa.Array) -> list:
    """Convert ``column`` to a Python list in bulk. Structs become tuples and null lists become empty lists."""
    if pa.types.is_list(column.type):
        values = values_of(column.flatten())
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return [values[start:end] for start, end in pairwise(offsets.tolist())]
    if pa.types.is_struct(column.type):
        return list(zip(*map(values_of, column.flatten())))
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def gather_runs(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated runs of ``values`` selected by ``indices``, and their new offsets."""
    runs = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return runs.values.to_numpy(), runs.offsets.to_numpy()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty slices of about `SLICE_BYTES`."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    make_batch_fn: Callable[[], BatchFunction],
    schema: str,
) -> DataFrame:
    """Append the columns in ``schema`` to ``df``, dropping any existing columns with the same names.

    ``make_batch_fn`` is called once per task. The function it returns takes one Arrow array per input
    and returns one array or list per new column. This does not trigger a shuffle.
    """
    register_pickle_by_value()
    added_schema = StructType.fromDDL(schema)
    arrow_types = arrow_schema(schema).types
    input_struct = struct(
        *[column.alias(f"input{i}") for i, column in enumerate(inputs)]
    )
    input_df = df.select(
        "*", input_struct.alias(unique_column_name(df, "inputs"))
    ).drop(*added_schema.names)
    fields = [*input_df.schema.fields[:-1], *added_schema.fields]
    # Use positional column names, since the originals may be duplicated or contain dots.
    positional_names = [f"column{i}" for i in range(len(fields))]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in slices(batches):
            batch_fn = batch_fn or make_batch_fn()
            *passthrough_columns, input_values = batch.columns
            results = [
                pa.array(result, arrow_type)
                for result, arrow_type in zip(
                    batch_fn(*input_values.flatten()), arrow_types, strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [*passthrough_columns, *results], positional_names
            )

    positional_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(positional_names, fields, strict=True)
        ]
    )
    result_df = input_df.toDF(*positional_names[: len(input_df.columns)]).mapInArrow(
        process_partition, positional_schema.toNullable()
    )
    return result_df.toDF(*[field.name for field in fields])
