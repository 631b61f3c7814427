"""Statistics of many groups: right across batches, and without a table of values per group."""

from __future__ import annotations

import datetime
import random
import statistics

import numpy as np
import pytest

from progress_analytics.operators import periods, recency, relations
from progress_analytics.operators.group_stats import summary

LOG = "series string, profile string, seq bigint, ts timestamp_ntz, duration double, volume bigint, score double, accuracy double, speed double"


@pytest.fixture(scope="module")
def log(spark):
    """Made-up logs of 1 to 90 entries, some without a score, with a slip in every long one."""
    draw, rows = random.Random(3), []
    for owner in range(12):
        for seq in range(1 + owner * 8):
            day = datetime.datetime(2024, 1, 1) + datetime.timedelta(days=5 * seq)
            score = None if draw.random() < 0.2 else 9000.0 if seq == 30 else float(draw.randint(80, 120))
            rows.append((f"{owner}/drill", "keystroke", seq, day, None, seq, score, 97.5, None))
    return spark.createDataFrame(rows, LOG).localCheckpoint()


@pytest.fixture
def small_batches(spark):
    """Groups span several of the batches that tasks get."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


def scores(log, latest=None):
    found = {}
    for row in log.orderBy("series", "seq").collect():
        found.setdefault(row.series, []).append(row.score)
    return {series: [s for s in (all_[-latest:] if latest else all_) if s is not None] for series, all_ in found.items()}


def expected(values):
    if not values:
        return (None, None, None, None, 0)
    return (statistics.median(values), pytest.approx(statistics.fmean(values)), max(values), min(values), len(values))


def test_recent_stats_of_groups_across_batches(log, small_batches):
    stats = recency.recent_stats(log, (7, 60))
    assert "ObjectHashAggregate" not in stats._jdf.queryExecution().executedPlan().toString()
    for size in (7, 60):
        rows = stats.where(f"metric = 'score' and rows_back = {size}").collect()
        assert {r.series: tuple(r)[3:] for r in rows} == {s: expected(v) for s, v in scores(log, size).items()}


def test_overall_stats_of_groups_across_batches(log, small_batches):
    stats = recency.overall_stats(log)
    assert "ObjectHashAggregate" not in stats._jdf.queryExecution().executedPlan().toString()
    rows = stats.where("metric = 'score'").collect()
    assert {r.series: tuple(r)[2:] for r in rows} == {s: expected(v) for s, v in scores(log).items()}


@pytest.mark.parametrize("stats", [periods.weekly_stats, periods.monthly_stats, periods.yearly_stats, periods.approx_weekly_median])
def test_periods_of_long_logs_equal_those_in_one_task(log, small_batches, stats):
    whole, parts = stats(log), stats(log, long_log=20)
    assert "ObjectHashAggregate" not in whole._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in parts._jdf.queryExecution().executedPlan().toString()
    assert whole.columns == parts.columns
    found = [sorted(map(tuple, df.collect()), key=lambda row: row[:3]) for df in (whole, parts)]
    assert len(found[0]) == len(found[1]) > 100 or stats is periods.yearly_stats
    for one, other in zip(*found, strict=True):
        assert one == tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in other)


def test_means_of_decimal_numbers_are_exact():
    cells = np.array([97.5] * 7 + [97.6] * 8 + [97.9, 0.1, 0.2, np.nan])
    assert summary(cells, np.array([0, 16]))["mean"].tolist() == [97.575, 0.15]


def test_histogram_sends_log_rows_not_single_values(log):
    bins = relations.histogram_bins(log)
    plan = bins._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan.split("Join")[1]  # metrics become rows only after counting
    found = bins.where("series = '11/drill' and metric = 'volume'").orderBy("bin").collect()
    assert [(row.bin_lo, row.bin_hi, row["count"]) for row in found] == [
        (pytest.approx(17.6 * i), pytest.approx(17.6 * (i + 1)), n) for i, n in enumerate([18, 18, 17, 18, 18])
    ]
