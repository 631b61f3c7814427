"""Independent SQL statements of what the named queries return.

They are written in plain ANSI-style SQL (DuckDB dialect) over the input
tables registered as views under their own names, and serve as a second,
engine-independent statement of each query's rules: the test suite runs them
on an embedded DuckDB and compares with the Spark results.  They state the
rules row by row, without any of the partitioning the Spark plans use.
"""

from __future__ import annotations

# Date cell of a sheet row: a serial shifted two days back, else year-first text.
_TEXT_DATE = """
CASE WHEN regexp_matches(trim({t}), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
       OR regexp_matches(trim({t}), '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$')
     THEN try_strptime(
            split_part(replace(trim({t}), '/', '-'), '-', 1) || '-' ||
            lpad(split_part(replace(trim({t}), '/', '-'), '-', 2), 2, '0') || '-' ||
            lpad(split_part(replace(trim({t}), '/', '-'), '-', 3), 2, '0'), '%Y-%m-%d')
END"""


def _serial(num: str, offset: int) -> str:
    return (
        f"CASE WHEN {num} IS NOT NULL AND NOT isnan({num}) THEN TIMESTAMP '1899-12-30' + "
        f"to_microseconds(round_even(({num} + ({offset})) * 86400000000.0, 0)::BIGINT) END"
    )


def _sheet_date(num: str = "date_num", text: str = "date_text") -> str:
    return f"coalesce({_serial(num, -2)}, {_TEXT_DATE.format(t=text)})"


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _current(table: str) -> str:
    return f"""
SELECT r.* EXCLUDE (uploaded_at, rn) FROM (
  SELECT r.*, w.uploaded_at,
         row_number() OVER (PARTITION BY r.series, r.seq ORDER BY w.uploaded_at DESC, r.workbook_id DESC) AS rn
  FROM {table} r LEFT JOIN workbooks w USING (workbook_id)
) r WHERE rn = 1"""


def _trimmed(table: str, metrics: list[str]) -> str:
    has = " OR ".join(f"{_nn(m)} IS NOT NULL" for m in metrics)
    return f"""
SELECT c.*, ({has}) AS has_data FROM ({_current(table)}) c
JOIN (SELECT series, max(CASE WHEN {has} THEN seq END) AS last_seq FROM ({_current(table)}) x
      GROUP BY series) l USING (series)
WHERE c.seq <= l.last_seq"""


LATEST_KEYSTROKE_ROWS_SQL = (
    "SELECT workbook_id, series, course, seq, date_num, date_text, correct, misses, typed_total FROM ("
    + _current("keystroke_rows")
    + ")"
)

PARSE_SHEET_DATES_SQL = f"""
SELECT DISTINCT workbook_id, series, seq, {_sheet_date()} AS ts FROM keystroke_rows"""

SERIAL_TO_TIMESTAMP_SQL = f"""
SELECT date_num, {_serial('date_num', 0)} AS ts_plain, {_serial('date_num', -2)} AS ts_shifted FROM (
  SELECT DISTINCT date_num FROM (
    SELECT date_num FROM study_rows UNION ALL SELECT date_num FROM speed_rows
    UNION ALL SELECT date_num FROM keystroke_rows)
  WHERE date_num IS NOT NULL AND NOT isnan(date_num))"""

TRIM_TRAILING_BLANKS_SQL = (
    "SELECT series, seq, has_data FROM (" + _trimmed("keystroke_rows", ["correct", "misses", "typed_total"]) + ")"
)

KEYSTROKE_LOG_SQL = f"""
SELECT series, CAST(split_part(series, '/', 1) AS BIGINT) AS learner_id, k.course, coalesce(pc.profile, 'keystroke') AS profile,
       seq, {_sheet_date()} AS ts, correct AS volume,
       CAST(round_even(CAST(correct - misses AS DOUBLE) / CAST(coalesce(pc.seconds, 120) AS DOUBLE) * 1000.0, 0) AS BIGINT) AS score,
       round_even(CASE WHEN correct + misses <> 0 THEN CAST(correct AS DOUBLE) / CAST(correct + misses AS DOUBLE) END * 100.0 * 10, 0) / 10 AS accuracy
FROM ({_trimmed('keystroke_rows', ['correct', 'misses', 'typed_total'])}) k
LEFT JOIN practice_courses pc ON pc.course = k.course"""

SPEED_LOG_SQL = f"""
SELECT series, CAST(split_part(series, '/', 1) AS BIGINT) AS learner_id, s.course, coalesce(pc.profile, 'speed') AS profile,
       seq, {_sheet_date()} AS ts, {_nn('speed')} AS speed, {_nn('score')} AS score,
       {_nn('accuracy_ratio')} * 100.0 AS accuracy
FROM ({_trimmed('speed_rows', ['speed', 'score', 'accuracy_ratio'])}) s
LEFT JOIN practice_courses pc ON pc.course = s.course"""

STUDY_LOG_SQL = f"""
SELECT series, CAST(split_part(series, '/', 1) AS BIGINT) AS learner_id, 'study_hours' AS course,
       coalesce((SELECT profile FROM practice_courses WHERE course = 'study_hours'), 'duration') AS profile,
       seq, {_sheet_date()} AS ts, {_nn('duration')} AS duration
FROM ({_trimmed('study_rows', ['duration'])}) s"""

CANONICAL_LOG_SQL = f"""
SELECT series, learner_id, course, profile, seq, ts, duration, CAST(NULL AS BIGINT) AS volume, CAST(NULL AS DOUBLE) AS speed,
       CAST(NULL AS DOUBLE) AS score, CAST(NULL AS DOUBLE) AS accuracy FROM ({STUDY_LOG_SQL})
UNION ALL
SELECT series, learner_id, course, profile, seq, ts, NULL, volume, NULL, CAST(score AS DOUBLE), accuracy FROM ({KEYSTROKE_LOG_SQL})
UNION ALL
SELECT series, learner_id, course, profile, seq, ts, NULL, NULL, speed, score, accuracy FROM ({SPEED_LOG_SQL})"""

COMBINE_SOURCES_SQL = f"""
SELECT series, learner_id, course, profile, seq, ts, volume, speed, score, accuracy
FROM ({CANONICAL_LOG_SQL}) WHERE profile IN ('keystroke', 'speed')"""

SELECT_FEATURES_SQL = """
SELECT course, CASE profile WHEN 'keystroke' THEN 'volume' ELSE 'speed' END AS feature_1,
       'accuracy' AS feature_2, 'score' AS target
FROM practice_courses WHERE profile IN ('keystroke', 'speed')"""

REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, workbook_id, series, seq, count(*) - 1 AS copies
        FROM {t} GROUP BY workbook_id, series, seq HAVING count(*) > 1"""
    for t in ("study_rows", "speed_rows", "keystroke_rows")
)

QUARANTINE_BAD_DATES_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, workbook_id, series, seq, date_text FROM {t}
        WHERE (date_num IS NULL OR isnan(date_num)) AND length(trim(date_text)) > 0
          AND ({_TEXT_DATE.format(t='date_text')}) IS NULL"""
    for t in ("study_rows", "speed_rows", "keystroke_rows")
)

CORRECTED_ROWS_SQL = """
SELECT series, seq, old_workbook_id, workbook_id AS new_workbook_id,
       list_filter([CASE WHEN old_correct IS DISTINCT FROM correct THEN 'correct' END,
                    CASE WHEN old_misses IS DISTINCT FROM misses THEN 'misses' END,
                    CASE WHEN old_typed_total IS DISTINCT FROM typed_total THEN 'typed_total' END,
                    CASE WHEN old_date_num IS DISTINCT FROM date_num THEN 'date_num' END,
                    CASE WHEN old_date_text IS DISTINCT FROM date_text THEN 'date_text' END], lambda x: x IS NOT NULL) AS changed,
       old_correct, correct AS new_correct, old_misses, misses AS new_misses
FROM (
  SELECT v.*,
         lag(workbook_id) OVER w AS old_workbook_id, lag(correct) OVER w AS old_correct, lag(misses) OVER w AS old_misses,
         lag(typed_total) OVER w AS old_typed_total, lag(date_num) OVER w AS old_date_num, lag(date_text) OVER w AS old_date_text,
         row_number() OVER w AS pos
  FROM (SELECT DISTINCT r.*, wb.uploaded_at FROM keystroke_rows r LEFT JOIN workbooks wb USING (workbook_id)) v
  WINDOW w AS (PARTITION BY series, seq ORDER BY uploaded_at, workbook_id)
) WHERE pos > 1 AND len(changed) > 0"""

# Metrics of every log row, one row per (row, metric of its profile).
_LONG = f"""
SELECT series, seq, ts, course, profile, learner_id, metric, value FROM (
  SELECT l.*, m.metric, m.pos,
         CASE m.metric WHEN 'duration' THEN duration WHEN 'volume' THEN CAST(volume AS DOUBLE)
                       WHEN 'speed' THEN speed WHEN 'score' THEN score ELSE accuracy END AS value
  FROM ({CANONICAL_LOG_SQL}) l
  JOIN (VALUES ('duration', 'duration', 1), ('keystroke', 'volume', 1), ('keystroke', 'score', 2),
               ('keystroke', 'accuracy', 3), ('speed', 'speed', 1), ('speed', 'score', 2), ('speed', 'accuracy', 3))
       m(profile, metric, pos) USING (profile))"""

_WEEK = "CAST(date_trunc('week', ts) AS DATE) + 6"
_MONTH = "last_day(CAST(ts AS DATE))"
_YEAR = "make_date(year(ts), 12, 31)"


def _period_stats(period: str, periods: str) -> str:
    return f"""
WITH vals AS (SELECT series, metric, {period} AS period_end, value FROM ({_LONG}) WHERE ts IS NOT NULL),
spans AS (SELECT series, metric, min(period_end) AS first_end, max(period_end) AS last_end FROM vals GROUP BY series, metric),
periods AS (SELECT series, metric, {periods} AS period_end FROM spans),
stats AS (
  SELECT series, metric, period_end, median(value) AS median, avg(value) AS mean, max(value) AS max, min(value) AS min,
         count(value) AS n
  FROM vals GROUP BY series, metric, period_end)
SELECT p.series, p.metric, p.period_end, s.median, s.mean, s.max, s.min, coalesce(s.n, 0) AS n
FROM periods p LEFT JOIN stats s USING (series, metric, period_end)"""


WEEKLY_STATS_SQL = _period_stats(
    _WEEK,
    "CAST(unnest(generate_series(CAST(first_end AS TIMESTAMP), CAST(last_end AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE)",
)
MONTHLY_STATS_SQL = _period_stats(
    _MONTH,
    "last_day(CAST(unnest(generate_series(CAST(date_trunc('month', first_end) AS TIMESTAMP), "
    "CAST(date_trunc('month', last_end) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE))",
)
YEARLY_STATS_SQL = _period_stats(
    _YEAR, "make_date(CAST(unnest(range(year(first_end), year(last_end) + 1)) AS INTEGER), 12, 31)"
)

EMPTY_PERIODS_SQL = f"""
SELECT series, 'week' AS grain, period_end FROM ({WEEKLY_STATS_SQL}) GROUP BY series, period_end HAVING max(n) = 0
UNION ALL
SELECT series, 'month' AS grain, period_end FROM ({MONTHLY_STATS_SQL}) GROUP BY series, period_end HAVING max(n) = 0"""

OVERALL_STATS_SQL = f"""
SELECT series, metric, median(value) AS median, avg(value) AS mean, max(value) AS max, min(value) AS min,
       count(value) AS n
FROM ({_LONG}) GROUP BY series, metric"""

_RECENCY = f"""
SELECT *, row_number() OVER (PARTITION BY series ORDER BY seq DESC) AS recency FROM ({CANONICAL_LOG_SQL})"""

LAST_N_ROWS_SQL = f"SELECT * FROM ({_RECENCY}) WHERE recency <= 60"

RECENT_STATS_SQL = f"""
SELECT l.series, k.rows_back, l.metric, median(l.value) AS median, avg(l.value) AS mean, max(l.value) AS max,
       min(l.value) AS min, count(l.value) AS n
FROM ({_LONG}) l
JOIN (SELECT series, seq, recency FROM ({_RECENCY})) r USING (series, seq)
JOIN (VALUES (7), (14), (30), (60)) k(rows_back) ON r.recency <= k.rows_back
GROUP BY l.series, k.rows_back, l.metric"""

LATEST_RANK_SQL = f"""
WITH lg AS ({_LONG}),
rec AS (SELECT series, seq, recency FROM ({_RECENCY}) WHERE recency <= 2),
tot AS (SELECT series, count(*) AS total FROM ({CANONICAL_LOG_SQL}) GROUP BY series)
SELECT r.series, r.recency, r.seq, l.metric, l.value,
       1 + (SELECT count(*) FROM lg h WHERE h.series = l.series AND h.metric = l.metric AND h.value > l.value) AS rank,
       t.total,
       printf('%d 位 / %d 位', 1 + (SELECT count(*) FROM lg h WHERE h.series = l.series AND h.metric = l.metric
                                    AND h.value > l.value), t.total) AS text
FROM rec r JOIN lg l USING (series, seq) JOIN tot t USING (series)"""

MOVING_AVERAGE_SQL = f"""
SELECT series, seq, score,
       CASE WHEN count(score) OVER w7 = 7 THEN avg(score) OVER w7 END AS ma_7,
       CASE WHEN count(score) OVER w30 = 30 THEN avg(score) OVER w30 END AS ma_30
FROM ({CANONICAL_LOG_SQL}) WHERE profile IN ('keystroke', 'speed')
WINDOW w7 AS (PARTITION BY series ORDER BY seq ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY series ORDER BY seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

TIMELINE_ANCHORS_SQL = f"""
WITH p AS (SELECT series, ts, row_number() OVER (PARTITION BY series ORDER BY seq) - 1 AS pos,
                  count(*) OVER (PARTITION BY series) AS rows FROM ({CANONICAL_LOG_SQL}))
SELECT series, max(rows) AS rows, min(ts) AS first_ts, max(CASE WHEN pos = rows // 2 THEN ts END) AS middle_ts,
       max(ts) AS last_ts, strftime(min(ts), '%Y/%m/%d') AS first_text,
       strftime(max(CASE WHEN pos = rows // 2 THEN ts END), '%Y/%m/%d') AS middle_text,
       strftime(max(ts), '%Y/%m/%d') AS last_text
FROM p GROUP BY series"""

BACKDATED_ROWS_SQL = f"""
SELECT series, seq, ts, prior_max_ts FROM (
  SELECT series, seq, ts,
         max(ts) OVER (PARTITION BY series ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM ({CANONICAL_LOG_SQL}) WHERE ts IS NOT NULL)
WHERE ts < prior_max_ts"""


def _summary_items(source: str, scope: str, order: list[tuple[int, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT series, metric, {o} AS ordinal, '{scope}' AS scope, '{s}' AS stat, {s} AS value, "
        f"CAST(NULL AS VARCHAR) AS text FROM ({source})"
        for o, s in order
    )


DURATION_SUMMARY_SQL = f"""
SELECT series, ordinal, scope, stat, value, text FROM (
  {_summary_items(f"SELECT * FROM ({OVERALL_STATS_SQL}) WHERE metric = 'duration'", 'all', [(1, 'median'), (2, 'mean')])}
  UNION ALL
  SELECT series, metric, 3, 'latest', 'rank', CAST(rank AS DOUBLE), text FROM ({LATEST_RANK_SQL})
  WHERE recency = 1 AND metric = 'duration'
  UNION ALL
  {_summary_items(f"SELECT * FROM ({RECENT_STATS_SQL}) WHERE rows_back = 7 AND metric = 'duration'", 'last_7', [(4, 'median'), (5, 'mean')])}
  UNION ALL
  {_summary_items(f"SELECT * FROM ({RECENT_STATS_SQL}) WHERE rows_back = 30 AND metric = 'duration'", 'last_30', [(6, 'median'), (7, 'mean')])}
)"""

_TYPING_METRICS = "metric IN ('volume', 'speed', 'score', 'accuracy')"
_FOUR = ["median", "mean", "min", "max"]

METRIC_SUMMARY_SQL = f"""
SELECT series, metric, ordinal, scope, stat, value, text FROM (
  {_summary_items(f"SELECT * FROM ({OVERALL_STATS_SQL}) WHERE {_TYPING_METRICS}", 'all', [(i + 1, s) for i, s in enumerate(_FOUR)])}
  UNION ALL
  {_summary_items(f"SELECT * FROM ({RECENT_STATS_SQL}) WHERE rows_back = 14 AND {_TYPING_METRICS}", 'last_14', [(i + 5, s) for i, s in enumerate(_FOUR)])}
  UNION ALL
  {_summary_items(f"SELECT * FROM ({RECENT_STATS_SQL}) WHERE rows_back = 60 AND {_TYPING_METRICS}", 'last_60', [(i + 9, s) for i, s in enumerate(_FOUR)])}
  UNION ALL
  SELECT series, metric, CASE recency WHEN 2 THEN 13 ELSE 14 END, 'latest', 'rank', CAST(rank AS DOUBLE), text
  FROM ({LATEST_RANK_SQL}) WHERE {_TYPING_METRICS}
)"""

POPULATION_STDDEV_SQL = f"""
SELECT series, metric, stddev_pop(value) AS stddev, count(value) AS n
FROM ({_LONG}) WHERE profile IN ('keystroke', 'speed') GROUP BY series, metric"""

HISTOGRAM_BINS_SQL = f"""
WITH v AS (SELECT series, metric, value FROM ({_LONG}) WHERE profile IN ('keystroke', 'speed') AND value IS NOT NULL),
r AS (SELECT series, metric,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY series, metric),
b AS (SELECT r.*, i AS bin, lo + (i - 1) * ((hi - lo) / 5.0) AS bin_lo, lo + i * ((hi - lo) / 5.0) AS bin_hi
      FROM r, generate_series(1, 5) g(i))
SELECT b.series, b.metric, b.bin, b.bin_lo, b.bin_hi,
       (SELECT count(*) FROM v WHERE v.series = b.series AND v.metric = b.metric
          AND 1 + (CASE WHEN v.value >= b.lo + 1 * ((b.hi - b.lo) / 5.0) THEN 1 ELSE 0 END)
                + (CASE WHEN v.value >= b.lo + 2 * ((b.hi - b.lo) / 5.0) THEN 1 ELSE 0 END)
                + (CASE WHEN v.value >= b.lo + 3 * ((b.hi - b.lo) / 5.0) THEN 1 ELSE 0 END)
                + (CASE WHEN v.value >= b.lo + 4 * ((b.hi - b.lo) / 5.0) THEN 1 ELSE 0 END) = b.bin) AS count
FROM b"""

COURSE_LEADERBOARD_SQL = f"""
SELECT course, position, series, CAST(split_part(series, '/', 1) AS BIGINT) AS learner_id, median AS median_score FROM (
  SELECT split_part(series, '/', 2) AS course, series, median,
         rank() OVER (PARTITION BY split_part(series, '/', 2) ORDER BY median DESC) AS position
  FROM ({RECENT_STATS_SQL}) WHERE rows_back = 14 AND metric = 'score' AND median IS NOT NULL)
WHERE position <= 10"""

_ENTRIES = f"""
SELECT * FROM ({CANONICAL_LOG_SQL})
WHERE ts IS NOT NULL AND (duration IS NOT NULL OR volume IS NOT NULL OR speed IS NOT NULL OR score IS NOT NULL
                          OR accuracy IS NOT NULL)"""

WEEKLY_ACTIVE_LEARNERS_SQL = f"""
SELECT course, {_WEEK} AS period_end, count(DISTINCT learner_id) AS learners, count(*) AS entries
FROM ({_ENTRIES}) GROUP BY course, period_end"""

UPLOAD_AUDIT_SQL = """
WITH v AS (
  SELECT workbook_id,
         CASE WHEN lag(workbook_id) OVER w IS NULL THEN 'new'
              WHEN lag(cells) OVER w IS NOT DISTINCT FROM cells THEN 'repeated' ELSE 'corrected' END AS status
  FROM (
    SELECT DISTINCT r.workbook_id, r.series, r.seq, wb.uploaded_at,
           [CAST(date_num AS VARCHAR), date_text, CAST(duration AS VARCHAR)] AS cells
    FROM study_rows r LEFT JOIN workbooks wb USING (workbook_id)
    UNION ALL
    SELECT DISTINCT r.workbook_id, r.series, r.seq, wb.uploaded_at,
           [CAST(date_num AS VARCHAR), date_text, CAST(speed AS VARCHAR), CAST(score AS VARCHAR),
            CAST(accuracy_ratio AS VARCHAR)]
    FROM speed_rows r LEFT JOIN workbooks wb USING (workbook_id)
    UNION ALL
    SELECT DISTINCT r.workbook_id, r.series, r.seq, wb.uploaded_at,
           [CAST(date_num AS VARCHAR), date_text, CAST(correct AS VARCHAR), CAST(misses AS VARCHAR),
            CAST(typed_total AS VARCHAR)]
    FROM keystroke_rows r LEFT JOIN workbooks wb USING (workbook_id)
  ) WINDOW w AS (PARTITION BY series, seq ORDER BY uploaded_at, workbook_id))
SELECT wb.workbook_id, wb.learner_id, wb.uploaded_at,
       count(v.status) AS rows,
       count(*) FILTER (WHERE v.status = 'new') AS new_rows,
       count(*) FILTER (WHERE v.status = 'repeated') AS repeated_rows,
       count(*) FILTER (WHERE v.status = 'corrected') AS corrected_rows
FROM workbooks wb LEFT JOIN v USING (workbook_id)
GROUP BY wb.workbook_id, wb.learner_id, wb.uploaded_at"""

LOG_CATALOG_SQL = f"""
SELECT l.series, l.learner_id, l.course, l.profile, l.rows, l.data_rows, l.dated_rows, l.first_seq, l.last_seq,
       coalesce(u.uploads, 0) AS uploads
FROM (
  SELECT series, any_value(learner_id) AS learner_id, any_value(course) AS course, any_value(profile) AS profile,
         count(*) AS rows,
         count(*) FILTER (WHERE duration IS NOT NULL OR volume IS NOT NULL OR speed IS NOT NULL OR score IS NOT NULL
                                OR accuracy IS NOT NULL) AS data_rows,
         count(ts) AS dated_rows, min(seq) AS first_seq, max(seq) AS last_seq
  FROM ({CANONICAL_LOG_SQL}) GROUP BY series) l
LEFT JOIN (
  SELECT series, count(DISTINCT workbook_id) AS uploads FROM (
    SELECT series, workbook_id FROM study_rows UNION ALL SELECT series, workbook_id FROM speed_rows
    UNION ALL SELECT series, workbook_id FROM keystroke_rows) GROUP BY series) u USING (series)"""

CROSS_COURSE_COMPARISON_SQL = f"""
SELECT p.learner_id, ln.handle, p.course, p.rows, p.median_accuracy, p.mean_accuracy, p.median_score, p.mean_score,
       count(*) OVER (PARTITION BY p.learner_id) AS courses
FROM (
  SELECT learner_id, course, count(*) AS rows, median(accuracy) AS median_accuracy, avg(accuracy) AS mean_accuracy,
         median(score) AS median_score, avg(score) AS mean_score
  FROM ({CANONICAL_LOG_SQL}) WHERE profile IN ('keystroke', 'speed') GROUP BY learner_id, course) p
LEFT JOIN learners ln USING (learner_id)"""

TREND_SERIES_SQL = f"""
SELECT series, 'row' AS grain, ts, seq, metric, 'value' AS stat, value FROM ({_LONG}) WHERE ts IS NOT NULL
UNION ALL
SELECT series, 'week', CAST(period_end AS TIMESTAMP), NULL, metric, s.stat,
       CASE s.stat WHEN 'median' THEN median WHEN 'mean' THEN mean WHEN 'max' THEN max ELSE min END
FROM ({WEEKLY_STATS_SQL}), (VALUES ('median'), ('mean'), ('max'), ('min')) s(stat)
UNION ALL
SELECT series, 'month', CAST(period_end AS TIMESTAMP), NULL, metric, s.stat,
       CASE s.stat WHEN 'median' THEN median WHEN 'mean' THEN mean WHEN 'max' THEN max ELSE min END
FROM ({MONTHLY_STATS_SQL}), (VALUES ('median'), ('mean'), ('max'), ('min')) s(stat)"""

#: Query name -> statement of what it returns.
_MEDIANS = f"SELECT series, metric, median(value) AS median, avg(value) AS mean_all FROM ({_LONG}) GROUP BY series, metric"

SUSPECT_ENTRIES_SQL = f"""
WITH away AS (SELECT l.series, l.seq, l.metric, l.value, m.median, m.mean_all, abs(l.value - m.median) AS away
              FROM ({_LONG}) l JOIN ({_MEDIANS}) m USING (series, metric) WHERE l.value IS NOT NULL),
     judged AS (SELECT a.*, s.spread, s.spread >= 0.000001 AND a.away - 10 * s.spread > 0.000001 AS suspect
                FROM away a JOIN (SELECT series, metric, median(away) AS spread FROM away GROUP BY ALL) s
                USING (series, metric)),
     rest AS (SELECT series, metric, avg(value) FILTER (NOT suspect) AS mean_rest FROM judged GROUP BY ALL)
SELECT series, seq, metric, value, median, spread, mean_all, mean_rest
FROM judged JOIN rest USING (series, metric) WHERE suspect"""

CROSS_GAME_STANDING_SQL = f"""
WITH logs AS (SELECT CAST(split_part(series, '/', 1) AS BIGINT) AS learner_id, split_part(series, '/', 2) AS course,
                     metric, round(median, 6) AS median
              FROM ({_MEDIANS}) WHERE metric IN ('score', 'accuracy') AND median IS NOT NULL),
     placed AS (SELECT a.learner_id, a.course, a.metric,
                       100.0 * (count(*) FILTER (b.median < a.median) + count(*) FILTER (b.median = a.median) / 2.0)
                       / count(*) AS standing
                FROM logs a JOIN logs b USING (course, metric) GROUP BY a.learner_id, a.course, a.metric, a.median),
     best AS (SELECT *, max(standing) OVER (PARTITION BY learner_id, metric) AS top FROM placed)
SELECT learner_id, metric, count(*) AS courses, avg(standing) AS standing,
       min(course) FILTER (standing >= top - 0.000001) AS best_course, max(top) AS best_standing
FROM best GROUP BY learner_id, metric"""

STATEMENTS = {
    "latest_keystroke_rows": LATEST_KEYSTROKE_ROWS_SQL,
    "parse_sheet_dates": PARSE_SHEET_DATES_SQL,
    "serial_to_timestamp": SERIAL_TO_TIMESTAMP_SQL,
    "trim_trailing_blanks": TRIM_TRAILING_BLANKS_SQL,
    "suspect_entries": SUSPECT_ENTRIES_SQL,
    "cross_game_standing": CROSS_GAME_STANDING_SQL,
    "keystroke_log": KEYSTROKE_LOG_SQL,
    "speed_log": SPEED_LOG_SQL,
    "study_log": STUDY_LOG_SQL,
    "combine_sources": COMBINE_SOURCES_SQL,
    "ingest_practice_logs": CANONICAL_LOG_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "repeated_rows": REPEATED_ROWS_SQL,
    "quarantine_bad_dates": QUARANTINE_BAD_DATES_SQL,
    "corrected_rows": CORRECTED_ROWS_SQL,
    "weekly_stats": WEEKLY_STATS_SQL,
    "monthly_stats": MONTHLY_STATS_SQL,
    "yearly_stats": YEARLY_STATS_SQL,
    "empty_periods": EMPTY_PERIODS_SQL,
    "overall_stats": OVERALL_STATS_SQL,
    "recent_stats": RECENT_STATS_SQL,
    "last_n_rows": LAST_N_ROWS_SQL,
    "latest_rank": LATEST_RANK_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "timeline_anchors": TIMELINE_ANCHORS_SQL,
    "backdated_rows": BACKDATED_ROWS_SQL,
    "duration_summary": DURATION_SUMMARY_SQL,
    "metric_summary": METRIC_SUMMARY_SQL,
    "population_stddev": POPULATION_STDDEV_SQL,
    "histogram_bins": HISTOGRAM_BINS_SQL,
    "course_leaderboard": COURSE_LEADERBOARD_SQL,
    "weekly_active_learners": WEEKLY_ACTIVE_LEARNERS_SQL,
    "upload_audit": UPLOAD_AUDIT_SQL,
    "log_catalog": LOG_CATALOG_SQL,
    "cross_course_comparison": CROSS_COURSE_COMPARISON_SQL,
    "trend_series": TREND_SERIES_SQL,
}
