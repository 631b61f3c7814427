"""How quality filters interact: what each one removes in every order of applying them.

A document is known by its mask, one bit per filter that it fails.  For every
mask a large integer is prepared whose 64-bit fields hold a 1 for each order and
step at which such a document is removed; one more field counts the document.
Adding these integers up counts all outcomes at once, and no count of documents
can flow over into the next field.  Everything else follows from these fields: a
filter applied first removes all that fail it, one applied last only those that
no other filter removes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELD_BYTES = 8


def failure_counts(
    docs: DataFrame,
    rules: Sequence[Column],
    part: Column,
    flags: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(part, mask, one column per flag, n): documents alike in all of these.

    Bit i of the mask is set if ``rules[i]`` is true; the bit after the last rule
    is set for a text that a row with a smaller id has as well.  ``flags`` has a
    ``doc_id`` and true-or-false columns; a document counts as flagged if any of
    its rows there says so.  A null text is empty; a null id is larger than all
    others; rows that share the smallest id of a text are all first.  Copies of
    a text are counted before they meet, so a text that most rows share is no
    burden to one task.
    """
    names = [c for c in flags.columns if c != "doc_id"]
    alike = ["part", "mask", *names]
    rows = docs.select(
        F.coalesce(F.col(doc_id), F.lit((1 << 63) - 1)).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        part.alias("part"),
        sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0)).alias("mask"),
    )
    marks = flags.groupBy(F.col("doc_id").alias("id")).agg(*(F.max(name).alias(name) for name in names))
    by_id = rows.join(marks, "id", "left").fillna(False, names).groupBy("id", "digest", *alike).agg(F.count("*").alias("n"))
    copies = by_id.groupBy("digest", *alike).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first")
    )
    # Few rows for a text now, however many copies it has.
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    copies = copies.withColumn("original", F.when(is_first, F.col("n_first")).otherwise(0))
    states = F.array(
        F.struct("mask", F.col("original").alias("n")),
        F.struct((F.col("mask") + (1 << len(rules))).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
    )
    split = copies.select("part", *names, F.inline(states))
    return split.groupBy(*alike).agg(F.sum("n").alias("n"))


def packed_outcomes(n_filters: int) -> list[int]:
    """For each mask the integer with a field per order and step, and a last one that is always 1."""
    orders = list(permutations(range(n_filters)))
    packed = []
    for mask in range(1 << n_filters):
        fields = np.zeros(len(orders) * n_filters + 1, "<u8")
        fields[-1] = 1
        for i, order in enumerate(orders if mask else []):
            fields[i * n_filters + next(step for step, f in enumerate(order) if mask >> f & 1)] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def order_effects(counts: DataFrame, names: str, flags: Sequence[str]) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``counts`` comes from :func:`failure_counts`; ``names`` has one letter per
    filter.  Returns part, filter_order, step (from 1) and numbers of documents:
    kept after the step, removed by it, redundant (failing it, removed earlier),
    unique_fails (failing this filter alone), ``<flag>_lost`` (removed here with
    the flag set), and shapley, all that the filter removes over all orders.
    """
    k = len(names)
    n_orders = factorial(k)
    measures = ["kept", "removed", "redundant", "unique_fails", *(f"{flag}_lost" for flag in flags), "shapley"]

    def unpack(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes((n_orders * k + 1) * FIELD_BYTES, "little"), "<u8").astype(np.int64)

    def effects(rows: pd.DataFrame) -> pd.DataFrame:
        packed = packed_outcomes(k)

        def removed_when(wanted: pd.Series) -> tuple[np.ndarray, int]:
            chosen = rows[wanted]
            fields = unpack(sum(int(n) * packed[m] for m, n in zip(chosen["mask"], chosen["n"], strict=True)))
            return fields[:-1].reshape(n_orders, k), int(fields[-1])

        orders = np.array(list(permutations(range(k))))
        removed, total = removed_when(rows["n"] > 0)
        of_filter = [removed[orders == f].reshape(n_orders) for f in range(k)]
        step_of = [np.nonzero(orders == f)[1] for f in range(k)]
        failing = np.array([r[s == 0][0] for r, s in zip(of_filter, step_of, strict=True)])
        alone = np.array([r[s == k - 1][0] for r, s in zip(of_filter, step_of, strict=True)])
        shapley = np.array([r.sum() for r in of_filter])
        table = {
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], k),
            "step": np.tile(np.arange(1, k + 1), n_orders),
            "kept": (total - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "shapley": shapley[orders].ravel(),
        }
        table |= {f"{flag}_lost": removed_when(rows[flag])[0].ravel() for flag in flags}
        return pd.DataFrame(table)[["part", "filter_order", "step", *measures]]

    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures)
    # A part has one row per mask and combination of flags, whatever its size.
    return counts.groupBy("part").applyInPandas(effects, schema)
