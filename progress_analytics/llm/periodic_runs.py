"""Finds stretches of text that repeat with a period, through a dictionary of basic factors.

Basic factors are stretches of 1, 2, 4, 8, ... words.  Each gets a number per
text, equal for equal stretches, from the numbers of its two halves.  If a
stretch of words repeats with period q, some factor of at least half that length
occurs once in each period, so its occurrences lie q apart.  So for each length,
successive occurrences more than this length and at most twice as far apart (for
single words, at most two) are looked up; three in arithmetic progression
propose a period.  A proposal is extended as far as the period holds, and all
those that fall into a run already found are dropped.  Factors that occur only
once are left out of longer ones, so ordinary text is done after a few lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import with_computed

#: A run has this many words at least, and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
SLICE_BYTES = 4_000_000
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def _proposals(words: np.ndarray, longest: int):
    """(period, place) pairs, each a (n, 2) array, sorted, one array per factor length."""
    at, keys, size = np.arange(len(words)), words, 1
    while len(at) and (size == 1 or size < longest // MIN_PERIODS):
        order = np.argsort(keys, kind="stable")
        sorted_keys, places = keys[order], at[order]
        same = np.append(sorted_keys[1:] == sorted_keys[:-1], False)
        steps = np.append(np.diff(places), 0)
        near = same & (steps <= 2 * size) & ((steps > size) | (size == 1))
        three = near[:-1] & near[1:] & (steps[:-1] == steps[1:])
        first = three & ~np.append(False, three[:-1] & (steps[:-2] == steps[1:-1]))
        found = np.flatnonzero(first)
        pairs = np.stack([steps[found], places[found]], axis=1)
        yield pairs[np.lexsort(pairs.T[::-1])]
        again = same | np.append(False, same[:-1])
        numbers = np.full(len(words) + size, -1)
        numbers[places[again]] = (np.cumsum(~same) - ~same)[again]
        at = at[(numbers[at] >= 0) & (numbers[at + size] >= 0)]
        keys = numbers[at] * len(words) + numbers[at + size]
        size *= 2


def _agreeing(words: np.ndarray, place: int, period: int) -> int:
    """How many words from ``place`` on equal those a period later."""
    begin, size = place, 64
    while True:
        later = words[place + period : place + period + size]
        differ = np.flatnonzero(words[place : place + len(later)] != later)
        if len(differ):
            return place + int(differ[0]) - begin
        place += len(later)
        if len(later) < size:
            return place - begin
        size *= 2


def _runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of all runs.  Equal numbers in ``words`` are equal words of one text."""
    backwards, runs = words[::-1], []
    for proposals in _proposals(words, longest):
        last, end = 0, 0
        for period, place in proposals.tolist():
            if period == last and place < end:
                continue
            last, end = period, place + _agreeing(words, place, period)
            start = place - _agreeing(backwards, len(words) - place - period, period)
            length = end - start + period
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.append((start, period, length))
    return sorted(runs)


def find_runs(texts: list[str | None]) -> dict[str, list]:
    """Runs of each text in order of start and period, and the text without its repeats."""
    rows = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(row) for row in rows], np.int64)
    ends = np.cumsum(sizes)
    words = [word for row in rows for word in row]
    coded = pa.array(words, pa.binary()).dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False) + np.repeat(np.arange(len(rows)), sizes) * len(coded.dictionary)
    runs = [[] for _ in rows]
    dropped = np.zeros(len(words), bool)
    for start, period, length in _runs(numbers.astype(np.int64), int(sizes.max(initial=0))):
        text = int(np.searchsorted(ends, start, "right"))
        runs[text].append({"start": start - int(ends[text] - sizes[text]), "length": length, "period": period})
        dropped[start + period : start + length] = True
    for text, row in enumerate(rows):
        if runs[text]:
            gone = dropped[ends[text] - sizes[text] : ends[text]]
            rows[text] = [word for word, out in zip(row, gone.tolist(), strict=True) if not out]
    return {"runs": runs, "collapsed": [b" ".join(row).decode() for row in rows]}


def with_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period), and ``collapsed``.

    Numbers count words, the first one being 0.  A run has at least
    ``MIN_PERIODS`` periods and ``MIN_WORDS`` words and can't be extended.
    ``collapsed`` holds the words outside of all repeats, joined by a space: of
    each run the first period stays.  A null or empty text has no runs and an
    empty ``collapsed``.  New columns replace those of the same name.
    """
    return with_computed(docs, [text], FOUND, find_runs, keep, max_bytes=SLICE_BYTES)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, its longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one of shorter period.
    ``exponent_milli`` is a thousand times the number of periods in it.
    """
    found = with_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), keep=["doc_id"])
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = found.withColumn("best", best)
    length, start, period = F.col("best.length"), -F.col("best.col2"), -F.col("best.col3")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
