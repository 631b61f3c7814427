"""Golden cases of the canonical logs and the period and entry-order operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import tables
from progress_analytics.functions.dates import parse_text_date, serial_to_timestamp
from progress_analytics.operators import logs, periods, recency

D = dt.date
T = dt.datetime
NAN = float("nan")

# A study log: dates as serials (two-day shift), an interior blank and a trailing date-only row.
STUDY = [
    (1, "7/study_hours", 2, 45321.0, None, 2.0),
    (1, "7/study_hours", 3, 45322.0, None, 4.0),
    (1, "7/study_hours", 4, 45323.0, None, None),
    (1, "7/study_hours", 5, 45328.0, None, 1.0),
    (1, "7/study_hours", 6, 45329.0, None, 5.0),
    (1, "7/study_hours", 7, 45343.0, None, 4.0),
    (1, "7/study_hours", 8, 45344.0, None, None),
]


@pytest.fixture(scope="module")
def study(spark):
    return logs.study_log(tables(spark, study=STUDY)).cache()


def test_study_log_trims_trailing_date_only_rows(study):
    rows = {r.seq: r for r in study.collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    assert rows[2].ts == T(2024, 1, 28)
    assert rows[4].duration is None
    assert rows[7].ts == T(2024, 2, 19)


def test_weekly_stats_fill_empty_weeks(study):
    got = {r.period_end: r for r in periods.weekly_stats(study).collect()}
    assert sorted(got) == [D(2024, 1, 28), D(2024, 2, 4), D(2024, 2, 11), D(2024, 2, 18), D(2024, 2, 25)]
    assert (got[D(2024, 2, 4)].median, got[D(2024, 2, 4)].mean, got[D(2024, 2, 4)].max, got[D(2024, 2, 4)].min) == (2.5, 2.5, 4.0, 1.0)
    assert got[D(2024, 2, 18)].n == 0 and got[D(2024, 2, 18)].median is None


def test_monthly_and_yearly_stats(study):
    months = {r.period_end: r for r in periods.monthly_stats(study).collect()}
    assert months[D(2024, 1, 31)].median == 3.0
    assert months[D(2024, 2, 29)].mean == pytest.approx(10 / 3)
    year = periods.yearly_stats(study).collect()
    assert [(r.period_end, r.median, r.mean, r.max, r.min) for r in year] == [(D(2024, 12, 31), 4.0, 3.2, 5.0, 1.0)]


def test_latest_rank_and_recent(study):
    rank = recency.latest_rank(study, newest=1).collect()
    assert [(r.rank, r.total, r.text) for r in rank] == [(2, 6, "2 位 / 6 位")]
    recent = {r.rows_back: r for r in recency.recent_stats(study, (7, 30)).collect()}
    assert (recent[7].median, recent[7].mean) == (4.0, 3.2)
    assert (recent[30].median, recent[30].mean) == (4.0, 3.2)


def test_two_row_moving_average(study):
    ma = recency.moving_average(study, col="duration", windows=(2,), chunk_rows=4)
    got = [r.ma_2 for r in ma.orderBy("seq").collect()]
    assert got == [None, 3.0, None, None, 3.0, 4.5]


def test_timeline_anchors(study):
    (a,) = recency.timeline_anchors(study).collect()
    assert (a.first_ts, a.middle_ts, a.last_ts) == (T(2024, 1, 28), T(2024, 2, 4), T(2024, 2, 19))
    assert a.middle_text == "2024/02/04"


def test_week_boundary(spark):
    df = spark.createDataFrame([(T(2024, 1, 7, 23, 59),), (T(2024, 1, 8, 0, 0),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(periods.period_end("ts", "week")).collect()]
    assert got == [D(2024, 1, 7), D(2024, 1, 14)]


# A keystroke log; seq 3 is the rounding tie 81.25 -> 81.2.
KEYS = [(300, 20), (325, 75), (360, 10), (400, 0), (380, 15), (360, 40)]


def keystroke_rows(course, series="9/short_drill"):
    return [(1, series, course, i + 2, 45400.0 + i, None, c, m, c + m) for i, (c, m) in enumerate(KEYS)]


def test_keystroke_accuracy_and_score(spark):
    log = logs.keystroke_log(tables(spark, keystroke=keystroke_rows("short_drill")))
    got = [(r.accuracy, r.score) for r in log.orderBy("seq").collect()]
    assert got == [(93.8, 3111), (81.2, 2778), (97.3, 3889), (100.0, 4444), (96.2, 4056), (90.0, 3556)]
    log120 = logs.keystroke_log(tables(spark, keystroke=keystroke_rows("long_drill", "9/long_drill")))
    assert [r.score for r in log120.orderBy("seq").collect()] == [2333, 2083, 2917, 3333, 3042, 2667]
    log_open = logs.keystroke_log(tables(spark, keystroke=keystroke_rows("open_drill", "9/open_drill")))
    assert [r.score for r in log_open.orderBy("seq").collect()] == [2333, 2083, 2917, 3333, 3042, 2667]


def test_keystroke_edge_counts(spark):
    rows = [
        (1, "5/short_drill", "short_drill", 2, 45400.0, None, 0, 0, 0),
        (1, "5/short_drill", "short_drill", 3, 45401.0, None, 10, 19, 29),
    ]
    got = [(r.accuracy, r.score) for r in logs.keystroke_log(tables(spark, keystroke=rows)).orderBy("seq").collect()]
    assert got == [(None, 0), (34.5, -100)]


def test_keystroke_ranks(spark):
    log = logs.keystroke_log(tables(spark, keystroke=keystroke_rows("short_drill")))
    got = {(r.recency, r.metric): r.rank for r in recency.latest_rank(log).collect()}
    assert [got[(2, m)] for m in ("volume", "score", "accuracy")] == [2, 2, 3]
    assert [got[(1, m)] for m in ("volume", "score", "accuracy")] == [3, 4, 5]


def test_speed_log_mixed_dates(spark):
    speed = [
        (1, "3/speed_game", "speed_game", 2, 45292.0, None, 4.1, 3900.0, 0.975),
        (1, "3/speed_game", "speed_game", 3, None, "2024-01-05", 4.4, 4200.0, 0.98),
        (1, "3/speed_game", "speed_game", 4, None, " 2024/1/5 ", 4.6, 4600.0, 1.0),
        (1, "3/speed_game", "speed_game", 5, None, "n/a", 4.0, 3000.0, 0.75),
        (1, "3/speed_game", "speed_game", 6, 45292.5, None, 3.9, 2000.0, 0.5),
    ]
    log = logs.speed_log(tables(spark, speed=speed))
    got = [(r.ts, r.accuracy) for r in log.orderBy("seq").collect()]
    assert got == [
        (T(2023, 12, 30), 97.5), (T(2024, 1, 5), 98.0), (T(2024, 1, 5), 100.0), (None, 75.0), (T(2023, 12, 30, 12), 50.0)
    ]
    (newest,) = recency.last_n(log, 1).collect()
    assert newest.seq == 6


def test_text_dates(spark):
    texts = ["2024-01-05", "2024/1/5", "45292", "05/03/2024", "2023-02-30", "2024.07.01", "", None, "2024-1/5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_date("t")).collect()]
    assert got == [T(2024, 1, 5), T(2024, 1, 5), None, None, None, None, None, None, None]


def test_serials_with_and_without_shift(spark):
    df = spark.createDataFrame([(45292.5,), (NAN,), (None,)], "s double")
    got = df.select(serial_to_timestamp("s").alias("a"), serial_to_timestamp("s", -2).alias("b")).collect()
    assert (got[0].a, got[0].b) == (T(2024, 1, 1, 12), T(2023, 12, 30, 12))
    assert got[1].a is None and got[2].a is None


def test_latest_upload_wins_and_blank_logs_vanish(spark):
    rows = [
        (1, "4/short_drill", "short_drill", 2, 45400.0, None, 100, 5, 105),
        (2, "4/short_drill", "short_drill", 2, 45400.0, None, 110, 5, 115),
        (2, "4/short_drill", "short_drill", 3, 45401.0, None, None, None, None),
        (1, "8/short_drill", "short_drill", 2, 45400.0, None, None, None, None),
    ]
    wbs = [(1, 4, "a.xlsx", "2024-05-01 00:00:00", None), (2, 4, "b.xlsx", "2024-06-01 00:00:00", None)]
    log = logs.keystroke_log(tables(spark, keystroke=rows, workbooks=wbs)).collect()
    assert [(r.series, r.seq, r.volume) for r in log] == [("4/short_drill", 2, 110)]


def test_nan_is_null(spark):
    study = [(1, "2/study_hours", 2, 45400.0, None, 1.0), (1, "2/study_hours", 3, 45401.0, None, NAN),
             (1, "2/study_hours", 4, 45402.0, None, 3.0)]
    log = logs.study_log(tables(spark, study=study))
    (s,) = recency.overall_stats(log).collect()
    assert (s.mean, s.max, s.n) == (2.0, 3.0, 2)


def test_one_row_series_has_one_rank(spark):
    log = logs.study_log(tables(spark, study=[(1, "6/study_hours", 2, 45400.0, None, 1.5)]))
    got = recency.latest_rank(log).collect()
    assert [(r.recency, r.rank, r.total) for r in got] == [(1, 1, 1)]


def test_null_newest_value_ranks_first(spark):
    rows = [(1, "5/speed_game", "speed_game", 2, 45400.0, None, 4.0, 100.0, 0.9),
            (1, "5/speed_game", "speed_game", 3, 45401.0, None, 5.0, None, 0.8)]
    log = logs.speed_log(tables(spark, speed=rows))
    got = {r.metric: (r.value, r.rank) for r in recency.latest_rank(log).filter("recency = 1").collect()}
    assert got["score"] == (None, 1)


def test_impossible_serials_are_no_dates(spark):
    values = [1e12, -1e12, float("inf"), float("nan"), None, 2958466.0]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    assert [r.a for r in df.select(serial_to_timestamp("s", 0).alias("a")).collect()] == [None] * len(values)


def test_any_white_space_around_a_date_is_ignored(spark):
    df = spark.createDataFrame([("\t2024-01-05\n",), ("\u30002024/1/5\u00a0",)], "t string")
    assert [str(r.a) for r in df.select(parse_text_date("t").alias("a")).collect()] == ["2024-01-05 00:00:00"] * 2
