"""Token counts per field or section of a document.

A document is encoded once as a whole, since ids change where texts are cut.
Each token is then joined to the sections by its character span.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import with_computed
from progress_analytics.llm.tokenizing import word_encoder

RULES = ("majority", "first", "split")


def attribute(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str = "majority") -> np.ndarray:
    """Tokens of each section, given token spans and rising sections that don't overlap.

    A token that crosses a boundary counts for the section holding most of its
    characters, the earlier one if equal (``majority``), for the section where
    it starts (``first``), or for each by its share of characters (``split``).
    Tokens outside all sections count nowhere.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    totals = np.zeros(len(starts))
    if not len(starts) or not len(spans):
        return totals
    first = np.searchsorted(ends, spans[:, 0], "right")
    last = np.searchsorted(starts, spans[:, 1], "left") - 1
    whole = (first == last) & (starts[np.minimum(first, len(starts) - 1)] <= spans[:, 0]) & (spans[:, 1] <= ends[last])
    np.add.at(totals, first[whole], 1.0)
    for (a, b), i, j in zip(spans[~whole], first[~whole], last[~whole], strict=True):
        shares = np.maximum(0, np.minimum(ends[i : j + 1], b) - np.maximum(starts[i : j + 1], a))
        if not shares.sum():
            continue
        if rule == "split":
            totals[i : j + 1] += shares / (b - a)
        elif rule == "majority":
            totals[i + int(shares.argmax())] += 1
        elif starts[i] <= a:
            totals[i] += 1
    return totals


def render_fields(docs: DataFrame, fields: list[str], keep: list[str], separator: str = "\n") -> DataFrame:
    """``keep`` columns, the fields joined into ``rendered``, and their places in ``sections``.

    A section takes the separator behind it.  A null field is empty.
    """
    texts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    texts = [F.concat(t, F.lit(separator)) for t in texts[:-1]] + texts[-1:]
    sections, start = [], F.lit(0).cast("long")
    for name, text in zip(fields, texts, strict=True):
        end = start + F.length(text)
        sections.append(F.struct(F.lit(name).alias("section"), start.alias("start"), end.alias("end")))
        start = end
    return docs.select(*keep, F.concat(*texts).alias("rendered"), F.array(*sections).alias("sections"))


def count_by_section(
    docs: DataFrame,
    tokenizer: str,
    keep: list[str],
    text: str = "rendered",
    sections: str = "sections",
    rule: str = "majority",
) -> DataFrame:
    """One row per document and section: ``keep`` columns, ``section`` and ``n_tokens``.

    ``sections`` is an array of (section, start, end) in characters, end
    excluded, in any order but without overlap.  A null text has no tokens; a
    null or empty array gives no rows.  Empty sections count 0.
    """
    schema = T.StructType([T.StructField("counts", T.ArrayType(T.DoubleType()))])

    def count(texts: list[str | None], places: list[list[dict] | None]) -> dict[str, list]:
        rows = []
        for spans, found in zip(word_encoder(tokenizer, spans=True).spans([t or "" for t in texts]), places, strict=True):
            bounds = np.array([(s["start"], s["end"]) for s in found or ()], np.int64).reshape(-1, 2)
            order = np.flatnonzero(bounds[:, 1] > bounds[:, 0])
            order = order[np.argsort(bounds[order, 0])]
            totals = np.zeros(len(bounds))
            totals[order] = attribute(spans, bounds[order, 0], bounds[order, 1], rule)
            rows.append(totals.tolist())
        return {"counts": rows}

    counted = with_computed(docs, [text, sections], schema, count, [*keep, sections])
    pairs = F.arrays_zip(F.col(f"{sections}.section").alias("section"), F.col("counts").alias("n_tokens"))
    return counted.select(*keep, F.inline(pairs)).toDF(*keep, "section", "n_tokens")
