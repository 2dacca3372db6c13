"""Runs a function over a text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# bytes of text that a function gets at once; a longer single text comes alone
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds at most ``limit`` bytes of ``column``, or one row.

    Elements of a list column count as four bytes each.
    """
    if batch.num_rows == 0:
        return
    values = batch.column(column)
    lengths = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Step(NamedTuple):
    """New columns computed from one column.

    ``fn()`` is called once in each task and returns the function that turns a list of
    values (null as None) into one Arrow array for each field; a column of lists comes as
    an Arrow array.
    """

    column: str
    fields: list[T.StructField]
    fn: Callable[[], Callable[[list | pa.ListArray], list[pa.Array]]]


def append_steps(df: DataFrame, steps: list[Step], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns of all steps; a step may read those of the steps before it.

    The steps of a task share one worker process, so what they keep in memory is there once.
    Columns of ``df`` that carry the name of a new field give way to it.
    """
    fields = [f for step in steps for f in step.fields]
    names = {f.name.lower() for f in fields}
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = [step.fn() for step in steps]
        for batch in batches:
            for part in slices(batch, steps[0].column, slice_bytes):
                for step, fn in zip(steps, made):
                    values = part.column(step.column)
                    arrays = fn(values if pa.types.is_list(values.type) else values.to_pylist())
                    part = pa.RecordBatch.from_arrays([*part.columns, *arrays],
                                                      names=[*part.schema.names, *[f.name for f in step.fields]])
                yield part

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))


def append_columns(df: DataFrame, column: str, fields: list[T.StructField],
                   fn: Callable[[], Callable[[list | pa.ListArray], list[pa.Array]]],
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns of a single step."""
    return append_steps(df, [Step(column, fields, fn)], slice_bytes)
