"""Exact statistics of many groups in one pass over sorted rows.

Spark's built-in median keeps a table of values for every group at once and
sorts its input twice when there are more than a few groups.  Logs have
millions of short groups, such as the weeks of each log.  Here the rows arrive
sorted by group, so a task holds one batch of them, or its longest group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MILLION = np.longdouble(1_000_000)
STATS = ("median", "mean", "max", "min", "n")


def group_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Places at which a group begins."""
    begins = np.zeros(len(rows), bool)
    begins[:1] = True
    for key in keys:
        codes = rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        begins[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(begins)


def summary(cells: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Statistics of the cells from each start to the next; NaN stands for an empty cell.

    ``lower_median`` is the lower one of two middle values.
    """
    groups = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(cells)))
    cells = cells[np.lexsort((cells, groups))]  # empty cells come last in their group
    filled = ~np.isnan(cells)
    n = np.add.reduceat(filled.astype(np.int64), starts)
    last = starts + np.maximum(n - 1, 0)
    # Values with up to six decimals are added as whole millionths, so that their means are exact.
    # Being sorted, others don't depend on the order in which rows arrived either.
    millionths = np.where(filled, cells, 0).astype(np.longdouble) * MILLION
    whole = np.rint(millionths)
    total = np.add.reduceat(np.where((whole / MILLION).astype(float) == cells, whole, millionths), starts)
    lower, upper = cells[starts + np.maximum(n - 1, 0) // 2], cells[np.minimum(starts + n // 2, last)]
    mean = np.where(n > 0, total / (np.maximum(n, 1) * MILLION), np.nan).astype(float)
    found = {"median": lower * 0.5 + upper * 0.5, "lower_median": lower, "mean": mean}
    return found | {"max": cells[last], "min": cells[starts], "n": n}


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, cut only between groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cut = int(group_starts(pa.Table.from_batches([batch]), keys)[-1])
        if held and not cut:
            ends = pa.Table.from_batches([held[-1].slice(len(held[-1]) - 1), batch.slice(0, 1)])
            if len(group_starts(ends, keys)) == 1:
                held.append(batch)
                continue
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def sorted_group_stats(rows: DataFrame, keys: list[str], metrics: list[str], stats: tuple[str, ...] = STATS) -> DataFrame:
    """The named statistics of each metric per group, a struct for each metric; n counts its values.

    All rows of a group must be in one partition already.  ``profiles`` combines
    the bits of a group's rows.  A group without a value has null statistics and n 0.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            starts = group_starts(table, keys)
            found = table.select(keys).take(pa.array(starts))
            profiles = np.bitwise_or.reduceat(table["profiles"].to_numpy(), starts)
            found = found.append_column("profiles", pa.array(profiles))
            for metric in metrics:
                values = summary(table[metric].to_numpy().astype(float), starts)
                cells = [pa.array(values[stat], from_pandas=True) for stat in stats]  # NaN becomes null
                found = found.append_column(metric, pa.StructArray.from_arrays(cells, list(stats)))
            yield from found.combine_chunks().to_batches()

    types = [f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in [*keys, "profiles"]]
    kinds = ", ".join(f"{stat}: {'bigint' if stat == 'n' else 'double'}" for stat in stats)
    schema = ", ".join([*types, *(f"`{metric}` struct<{kinds}>" for metric in metrics)])
    return rows.select(*keys, "profiles", *metrics).sortWithinPartitions(*keys).mapInArrow(summarise, schema)
