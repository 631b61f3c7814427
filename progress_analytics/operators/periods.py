"""Calendar-period statistics of the logs.

Weeks run Monday 00:00 through all of Sunday and are labelled by their Sunday;
months by their last day; years by 31 December.  Every period between a
series' first and last dated row is reported, empty ones included, as a chart
of progress should show the gaps.

Rows are grouped by series and period, so a very long log spreads over as many
groups as it has periods.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progress_analytics.operators.group_stats import STATS, sorted_group_stats
from progress_analytics.operators.logs import PROFILE_METRICS, has_any
from progress_analytics.plans.checkpoints import write_through

GRAINS = ("week", "month", "year")

STAT_COLUMNS = ["median", "mean", "max", "min"]

#: Logs with more rows than this are summarised in parts.
LONG_LOG = 1_000_000

#: The profiles that have each metric.
METRIC_PROFILES = {m: [p for p, ms in PROFILE_METRICS.items() if m in ms] for ms in PROFILE_METRICS.values() for m in ms}


def period_end(ts: Column | str, grain: str) -> Column:
    """The label of the period holding ``ts``."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    if grain == "week":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if grain == "month":
        return F.last_day(d)
    if grain == "year":
        return F.make_date(F.year(d), F.lit(12), F.lit(31))
    raise ValueError(f"unknown grain {grain!r}")


def _period_list(first_end: Column, last_end: Column, grain: str) -> Column:
    """All period labels from ``first_end`` to ``last_end``."""
    if grain == "week":
        return F.sequence(first_end, last_end, F.expr("INTERVAL 7 DAYS"))
    if grain == "month":
        starts = F.sequence(F.trunc(first_end, "month"), F.trunc(last_end, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(starts, lambda d: F.last_day(d))
    if grain == "year":
        return F.transform(F.sequence(F.year(first_end), F.year(last_end)), lambda y: F.make_date(y, F.lit(12), F.lit(31)))
    raise ValueError(f"unknown grain {grain!r}")


def exact_mean(v: Column) -> Column:
    """Mean summed in exact decimal arithmetic, so it does not depend on the
    order in which partitions arrive (a double sum does, in its last bits)."""
    return F.avg(v.cast("decimal(38,18)")).cast("double")


def summary_aggs(value: str = "value") -> list[Column]:
    """Exact median, mean, max, min and the non-null count, ignoring nulls."""
    v = F.col(value)
    return [
        F.median(v).alias("median"),
        exact_mean(v).alias("mean"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.count(v).alias("n"),
    ]


def profile_bit() -> Column:
    """A number per profile; those of several profiles can be combined."""
    return F.coalesce(*[F.when(F.col("profile") == p, 1 << i) for i, p in enumerate(PROFILE_METRICS)], F.lit(0))


def metric_cells(log: DataFrame) -> dict[str, Column]:
    """Every metric as a number, null in rows of profiles that don't have it."""
    return {
        m: F.when(F.col("profile").isin(ps), (F.col(m) if m in log.columns else F.lit(None)).cast("double"))
        for m, ps in METRIC_PROFILES.items()
    }


def by_metric(wide: DataFrame, *keys: str) -> DataFrame:
    """A row per metric from rows that hold each metric's statistics as a struct.

    ``profiles`` combines the :func:`profile_bit` of the rows summarised; only
    their metrics get a row.
    """
    places = {p: 1 << i for i, p in enumerate(PROFILE_METRICS)}
    rows = [
        F.when(F.col("profiles").bitwiseAND(sum(places[p] for p in ps)) > 0, F.struct(F.lit(m).alias("metric"), F.col(m).alias("stats")))
        for m, ps in METRIC_PROFILES.items()
        if m in wide.columns
    ]
    present = F.filter(F.array(*rows), lambda row: row.isNotNull())
    return wide.select(*keys, F.inline(present)).select(keys[0], "metric", *keys[1:], "stats.*")


def _spanned_periods(dated: DataFrame, grains: tuple[str, ...]) -> DataFrame:
    """(series, profiles, grain, period_end) of all periods inside each series' dated span."""
    spans = dated.groupBy("series", "profile").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))

    def labelled(grain: str) -> Column:
        ends = _period_list(period_end("_first", grain), period_end("_last", grain), grain)
        return F.transform(ends, lambda end: F.struct(F.lit(grain).alias("grain"), end.alias("period_end")))

    return spans.select("series", profile_bit().alias("profiles"), F.inline(F.concat(*map(labelled, grains))))


def long_logs(log: DataFrame, rows: int = LONG_LOG) -> DataFrame | None:
    """``series`` of the few logs with more than ``rows`` rows; None if there are none.  Reads ``log`` once."""
    long = write_through(log.groupBy("series").count().where(F.col("count") > rows).select("series"))
    return None if long.isEmpty() else F.broadcast(long)


def _summarised(
    log: DataFrame, grains: tuple[str, ...], aggs: Callable[[str], list[Column]], stats: tuple[str, ...], fill: bool, long_log: int
) -> DataFrame:
    """``stats`` of every metric per series, metric, grain and period.

    A log row stays one row with all its metrics, which become rows of their own
    only once they are summarised.  Periods of logs longer than ``long_log`` may
    be too long for one task; they are combined before the shuffle by ``aggs``,
    which give the same statistics.
    """
    dated = log.filter(F.col("ts").isNotNull())
    ends = [F.struct(F.lit(g).alias("grain"), period_end("ts", g).alias("period_end")) for g in grains]
    cells = {m: value for m, value in metric_cells(log).items() if m in log.columns}
    values = dated.select(
        "series", profile_bit().alias("profiles"), F.inline(F.array(*ends)), *[v.alias(m) for m, v in cells.items()]
    )
    if fill:
        values = values.unionByName(_spanned_periods(dated, grains), allowMissingColumns=True)
    keys, long = ["series", "grain", "period_end"], long_logs(log, long_log)
    short = values if long is None else values.join(long, "series", "left_anti")
    # A log's neighbouring periods stay together, which makes them small to send.
    short = short.repartition("series", "grain", F.trunc("period_end", "quarter"))
    found = by_metric(sorted_group_stats(short, keys, list(cells), stats), *keys)
    if long is None:
        return found
    wide = values.join(long, "series", "left_semi").groupBy(*keys).agg(
        F.bit_or("profiles").alias("profiles"), *[F.struct(*aggs(m)).alias(m) for m in cells]
    )
    return found.unionByName(by_metric(wide, *keys))


def stats_by_grain(log: DataFrame, grains: tuple[str, ...], fill: bool = True, long_log: int = LONG_LOG) -> DataFrame:
    """Median, mean, max, min and n of every metric per series, grain and period.

    All grains are one aggregation over the log.  With ``fill`` empty periods
    inside a series' span appear with null statistics and n 0: they enter the
    aggregation as a row without a value, so nothing is joined.  Undated rows
    fall in no period.  ``log`` is read several times, so it should be a stored table.
    """
    return _summarised(log, grains, summary_aggs, STATS, fill, long_log)


def period_stats(log: DataFrame, grain: str, fill: bool = True, long_log: int = LONG_LOG) -> DataFrame:
    """:func:`stats_by_grain` for one grain."""
    return stats_by_grain(log, (grain,), fill, long_log).drop("grain")


def weekly_stats(log: DataFrame, fill: bool = True, long_log: int = LONG_LOG) -> DataFrame:
    return period_stats(log, "week", fill, long_log)


def monthly_stats(log: DataFrame, fill: bool = True, long_log: int = LONG_LOG) -> DataFrame:
    return period_stats(log, "month", fill, long_log)


def yearly_stats(log: DataFrame, fill: bool = True, long_log: int = LONG_LOG) -> DataFrame:
    return period_stats(log, "year", fill, long_log)


def empty_periods(log: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Weeks and months inside each series' dated span in which nothing was recorded."""
    metric_cols = sorted({m for ms in PROFILE_METRICS.values() for m in ms})
    dated = log.filter(F.col("ts").isNotNull())
    out = None
    for grain in grains:
        spans = dated.groupBy("series").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        periods = spans.select(
            "series",
            F.explode(_period_list(period_end("_first", grain), period_end("_last", grain), grain)).alias("period_end"),
        )
        active = (
            dated.filter(has_any(metric_cols))
            .select("series", period_end("ts", grain).alias("period_end"))
            .distinct()
        )
        part = periods.join(active, ["series", "period_end"], "left_anti").select(
            "series", F.lit(grain).alias("grain"), "period_end"
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_weekly_median(log: DataFrame, accuracy: int = 10_000, long_log: int = LONG_LOG) -> DataFrame:
    """Weekly medians, those of the longest logs from a mergeable quantile sketch; n stays exact.

    The sketch's memory per group is bounded by ``accuracy`` rather than by the
    group's distinct values.  The short weeks of other logs need no sketch: their
    lower middle value is what it would return.
    """

    def aggs(metric: str) -> list[Column]:
        return [F.percentile_approx(metric, 0.5, accuracy).alias("lower_median"), F.count(metric).alias("n")]

    weekly = _summarised(log, ("week",), aggs, ("lower_median", "n"), False, long_log)
    return weekly.where("n > 0").drop("grain").withColumnRenamed("lower_median", "approx_median")


def _entries(log: DataFrame) -> DataFrame:
    metric_cols = sorted({m for ms in PROFILE_METRICS.values() for m in ms})
    return log.filter(F.col("ts").isNotNull() & has_any(metric_cols))


def weekly_active_learners(log: DataFrame) -> DataFrame:
    """Distinct learners and entries per course and week (weeks with entries only)."""
    return (
        _entries(log)
        .withColumn("period_end", period_end("ts", "week"))
        .groupBy("course", "period_end")
        .agg(F.count_distinct("learner_id").alias("learners"), F.count(F.lit(1)).alias("entries"))
    )


def approx_active_learners(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct learners per course and month from HLL sketches.

    The sketch keeps exact coupons while a group is small and stays a few
    kilobytes when it is large; sketches of months can be merged later.
    """
    return (
        _entries(log)
        .withColumn("period_end", period_end("ts", "month"))
        .groupBy("course", "period_end")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("learner_id", lg_config_k)).alias("approx_learners"),
            F.count(F.lit(1)).alias("entries"),
        )
    )
