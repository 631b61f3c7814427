"""Entry-order operators: newest rows, recent statistics, ranks and moving windows.

Entry order is the sheet row number ``seq``, never the date: learners type
entries in late and date them back.  One log can be very long (a shared kiosk
holds a tenth of all keystroke rows), so nothing here sorts a whole series in
one task:

* the newest rows of a series come from a ``WindowGroupLimit`` top-k, which
  keeps only k rows per map partition before the shuffle;
* ranks count strictly greater values by fixed-size chunks of a series, to
  which its newest values are sent;
* trailing windows and running maxima work on fixed-size chunks of a series,
  with the previous chunk's last rows replicated as context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progress_analytics.functions.metrics import rank_label
from progress_analytics.operators.group_stats import sorted_group_stats
from progress_analytics.operators.logs import long_metrics
from progress_analytics.operators.periods import STAT_COLUMNS, by_metric, long_logs, metric_cells, profile_bit
from progress_analytics.operators.selection import LONG_GROUP, long_summary

#: Rows per chunk when a series is split for ordered scans.
DEFAULT_CHUNK_ROWS = 1 << 16

RECENT_SIZES = (7, 14, 30, 60)


def last_n(log: DataFrame, n: int = 60) -> DataFrame:
    """Each series' n rows with the largest seq, numbered by ``recency`` from 1 (newest)."""
    w = Window.partitionBy("series").orderBy(F.desc("seq"))
    return (
        log.withColumn("recency", F.row_number().over(w).cast("long"))
        .filter(F.col("recency") <= n)
    )


def recent_stats(log: DataFrame, sizes: tuple[int, ...] = RECENT_SIZES) -> DataFrame:
    """Median, mean, max, min and n of each metric over the last k rows, k in ``sizes``."""
    newest, cells = last_n(log, max(sizes)), metric_cells(log)
    reached = F.filter(F.array(*[F.lit(k).cast("long") for k in sizes]), lambda k: F.col("recency") <= k)
    values = newest.select(
        "series", F.explode(reached).alias("rows_back"), profile_bit().alias("profiles"), *[v.alias(m) for m, v in cells.items()]
    )
    # Numbering the newest rows has brought those of each log together.
    return by_metric(sorted_group_stats(values, ["series", "rows_back"], list(cells)), "series", "rows_back").select(
        "series", "rows_back", "metric", *STAT_COLUMNS, "n"
    )


def overall_stats(log: DataFrame, long_log: int = LONG_GROUP) -> DataFrame:
    """Whole-history median, mean, max, min and n of each metric, undated rows included.

    A log row is sent once, with all its metrics, to the other rows of its log.
    Logs of more than ``long_log`` rows are too long for that and are summarised
    in parts.  ``log`` is read several times, so it should be a stored table.
    """
    long = long_logs(log, long_log)
    short = log if long is None else log.join(long, "series", "left_anti")
    cells = metric_cells(log)
    values = short.select("series", profile_bit().alias("profiles"), *[v.alias(m) for m, v in cells.items()])
    found = by_metric(sorted_group_stats(values.repartition("series"), ["series"], list(cells)), "series")
    if long is None:
        return found
    return found.unionByName(long_summary(long_metrics(log.join(long, "series", "left_semi")), ["series", "metric"]))


def latest_rank(log: DataFrame, newest: int = 2, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rank of each series' newest rows against its whole history, per metric.

    rank = 1 + the number of rows with a strictly greater value (ties share a
    rank, a null value ranks 1); total = the series' row count.
    """
    newest_rows = last_n(log, newest)
    latest = long_metrics(newest_rows, keep=["recency"]).select("series", "recency", "seq", "metric", "value")
    return latest.join(_greater_values(log, newest_rows, newest, chunk_rows), ["series", "recency", "metric"]).select(
        "series",
        "recency",
        "seq",
        "metric",
        "value",
        (F.col("greater") + 1).alias("rank"),
        "total",
        rank_label(F.col("greater") + 1, "total").alias("text"),
    )


def _greater_values(log: DataFrame, newest_rows: DataFrame, newest: int, chunk_rows: int) -> DataFrame:
    """(series, recency, metric, greater, total): how many rows of a series exceed each of its newest rows.

    Every log row is sent once, with all its metrics, to the newest values of its
    series; these are repeated for each chunk of a long series.
    """
    cells = metric_cells(log)
    chunk = F.coalesce(F.floor(F.col("seq") / chunk_rows), F.lit(0))
    places = range(1, newest + 1)
    marks = newest_rows.groupBy("series").agg(
        F.max(chunk).alias("_last"),
        *[F.max(F.when(F.col("recency") == r, v)).alias(f"_{m}_{r}") for m, v in cells.items() for r in places],
    )
    marks = marks.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), "_last")))
    values = log.select("series", chunk.alias("_chunk"), *[v.alias(m) for m, v in cells.items()])
    counts = values.join(marks, ["series", "_chunk"]).groupBy("series").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(m) > F.col(f"_{m}_{r}")).alias(f"{m}_{r}") for m in cells for r in places],
    )
    each = [
        F.struct(F.lit(r).cast("long").alias("recency"), F.lit(m).alias("metric"), F.col(f"{m}_{r}").alias("greater"))
        for m in cells
        for r in places
    ]
    return counts.select("series", "total", F.inline(F.array(*each)))


def entry_positions(log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``pos``, the zero-based entry position in seq order, and ``rows`` per series.

    A series is cut into seq ranges of ``chunk_rows``; positions are the row
    number within a chunk plus the rows of earlier chunks, found on a small
    table of chunk counts.  No task ever orders more than one chunk.
    """
    chunked = log.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk_rows)))
    counts = chunked.groupBy("series", "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    series_w = Window.partitionBy("series")
    offsets = counts.select(
        "series",
        "_chunk",
        F.coalesce(
            F.sum("_cnt").over(series_w.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_cnt").over(series_w).alias("rows"),
    )
    within = Window.partitionBy("series", "_chunk").orderBy("seq")
    return (
        chunked.join(offsets, ["series", "_chunk"])
        .withColumn("pos", (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_chunk", "_offset")
    )


def moving_average(
    log: DataFrame,
    col: str = "score",
    windows: tuple[int, ...] = (7, 30),
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Trailing mean of ``col`` over the last k rows, for each k in ``windows``.

    Null unless the frame holds k rows with k non-null values, so a blank row
    breaks every window that holds it.  Output: series, seq, col, ma_<k>...
    """
    span = max(windows) - 1
    if chunk_rows <= span:
        raise ValueError("chunk_rows must exceed the longest window")
    pos = entry_positions(log.select("series", "seq", F.col(col).cast("double").alias(col)), chunk_rows)
    own = pos.select("*", F.floor(F.col("pos") / chunk_rows).alias("_chunk"), F.lit(False).alias("_context"))
    # The last rows of each chunk also open the next one, as context only.
    context = pos.filter(F.col("pos") % chunk_rows >= chunk_rows - span).select(
        "*", (F.floor(F.col("pos") / chunk_rows) + 1).alias("_chunk"), F.lit(True).alias("_context")
    )
    ordered = Window.partitionBy("series", "_chunk").orderBy("pos")
    ma_cols = []
    for k in windows:
        w = ordered.rowsBetween(1 - k, 0)
        ma_cols.append(F.when(F.count(col).over(w) == k, F.avg(col).over(w)).alias(f"ma_{k}"))
    return (
        own.unionByName(context)
        .select("series", "seq", col, "_context", *ma_cols)
        .filter(~F.col("_context"))
        .drop("_context")
    )


def timeline_anchors(log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """First, middle and last dates of each series, with 'yyyy/MM/dd' labels.

    The middle anchor is the date of the row at position floor(rows / 2) in
    entry order, null when that row is undated.
    """
    pos = entry_positions(log.select("series", "seq", "ts"), chunk_rows)
    middle = pos.filter(F.col("pos") == F.floor(F.col("rows") / 2)).select(
        "series", F.col("ts").alias("middle_ts")
    )
    ends = log.groupBy("series").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    fmt = "yyyy/MM/dd"
    return ends.join(middle, "series", "left").select(
        "series",
        "rows",
        "first_ts",
        "middle_ts",
        "last_ts",
        F.date_format("first_ts", fmt).alias("first_text"),
        F.date_format("middle_ts", fmt).alias("middle_text"),
        F.date_format("last_ts", fmt).alias("last_text"),
    )


def backdated_rows(log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows dated earlier than the latest date among the series' earlier entries.

    The running maximum is taken within seq chunks and combined with the
    maxima of all earlier chunks, found on a small per-chunk table.
    """
    dated = log.filter(F.col("ts").isNotNull()).select(
        "series", "seq", "ts", F.floor(F.col("seq") / F.lit(chunk_rows)).alias("_chunk")
    )
    chunk_max = dated.groupBy("series", "_chunk").agg(F.max("ts").alias("_chunk_max"))
    earlier = chunk_max.select(
        "series",
        "_chunk",
        F.max("_chunk_max")
        .over(Window.partitionBy("series").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier_max"),
    )
    within = Window.partitionBy("series", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dated.withColumn("_within_max", F.max("ts").over(within))
        .join(earlier, ["series", "_chunk"])
        .withColumn("prior_max_ts", F.greatest("_within_max", "_earlier_max"))
        .filter(F.col("ts") < F.col("prior_max_ts"))
        .select("series", "seq", "ts", "prior_max_ts")
    )
