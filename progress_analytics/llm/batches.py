"""Run a Python function over every row of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handled at a time inside a task, so that a batch of long texts never
#: exists as Python objects all at once.
SLICE_ROWS = 512


def free_name(name: str, columns: list[str]) -> str:
    """``name``, lengthened until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def _sliced(batch: pa.RecordBatch, text: str, max_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """Slices of ``SLICE_ROWS`` rows, or those whose texts have ``max_bytes`` or little more."""
    if max_bytes is None:
        yield from (batch.slice(start, SLICE_ROWS) for start in range(0, batch.num_rows, SLICE_ROWS))
        return
    start, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column(text)).to_pylist(), 1):
        held += size or 0
        if held >= max_bytes or row == batch.num_rows:
            yield batch.slice(start, row - start)
            start, held = row, 0


def with_computed(
    frame: DataFrame,
    inputs: list[str],
    outputs: T.StructType,
    compute: Callable[..., dict[str, list]],
    keep: list[str] | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Columns ``keep`` (all by default) plus those that ``compute`` derives.

    ``compute`` gets one list per input column and returns one list per output
    field, row by row in the same order.  An output replaces an input column of
    the same name.  Rows stay in their partition; nothing is shuffled.  With
    ``max_bytes`` the first input, a text, decides how many rows go together.
    """
    keep = [c for c in (frame.columns if keep is None else keep) if c not in outputs.names]
    read = list(dict.fromkeys([*keep, *inputs]))
    source = frame.select(*(f"`{c}`" for c in read))
    schema = T.StructType([source.schema[c] for c in keep] + outputs.fields)
    arrow = to_arrow_schema(outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _sliced(batch, inputs[0], max_bytes):
                made = compute(*(part.column(c).to_pylist() for c in inputs))
                columns = [part.column(c) for c in keep]
                columns += [pa.array(made[f.name], f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)
