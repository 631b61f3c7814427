"""Named queries over a stored dataset folder: each takes (spark, root) and
returns a DataFrame.  ``root`` holds the input tables as ``<name>.parquet``.

These are the entry points a scheduler or notebook calls; each one reads only
the tables it needs and leaves planning to Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progress_analytics.functions.dates import SHEET_DAY_OFFSET, parse_sheet_date, serial_to_timestamp
from progress_analytics.operators import history, insights, logs, periods, recency, relations, reports, trends
from progress_analytics.operators.workbook_logs import BUILT_IN_HEADERS, LogFormat, own_format_log
from progress_analytics.plans import jobs, workbook_jobs
from progress_analytics.plans.checkpoints import ensure_checkpoint_dir, write_through
from progress_analytics.sources import current
from progress_analytics.sources.sheets import distinct_serials
from progress_analytics.sources.tables import load_tables, read_table
from progress_analytics.sources.workbooks import scan_sheets, sheet_time


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's output, inside the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


# Sheet rows and their current versions ---------------------------------------------------------

def latest_keystroke_rows(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return current.latest_rows(t.keystroke_rows, t.workbooks)


def parse_sheet_dates(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "keystroke_rows")
    return rows.dropDuplicates(["workbook_id", "series", "seq"]).select(
        "workbook_id", "series", "seq", parse_sheet_date("date_num", "date_text").alias("ts")
    )


def serial_to_timestamp_table(spark: SparkSession, root: str) -> DataFrame:
    serials = distinct_serials(*[read_table(spark, root, n) for n in ("study_rows", "speed_rows", "keystroke_rows")])
    return serials.select(
        "date_num",
        serial_to_timestamp("date_num").alias("ts_plain"),
        serial_to_timestamp("date_num", SHEET_DAY_OFFSET).alias("ts_shifted"),
    )


def trim_trailing_blanks(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return logs.current_trimmed(t, "keystroke_rows").select("series", "seq", "has_data")


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return current.repeated_rows(load_tables(spark, root))


def corrected_rows(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return current.corrected_rows(t.keystroke_rows, t.workbooks)


def upload_audit(spark: SparkSession, root: str) -> DataFrame:
    return current.upload_audit(load_tables(spark, root))


def quarantine_bad_dates(spark: SparkSession, root: str) -> DataFrame:
    return current.quarantine_bad_dates(load_tables(spark, root))


# Canonical logs -----------------------------------------------------------------------------------

def keystroke_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.keystroke_log(load_tables(spark, root))


def speed_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.speed_log(load_tables(spark, root))


def study_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.study_log(load_tables(spark, root))


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return logs.combine_sources(logs.keystroke_log(t), logs.speed_log(t)).drop("duration")


def log_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes every past state of the canonical log as a table and reads it back."""
    return write_through(history.log_history(load_tables(spark, root)))


def canonical_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.canonical_log(load_tables(spark, root))


def ingest_practice_logs(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ingest_practice_logs(spark, load_tables(spark, root), scratch_dir(spark, "ingest"))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    return reports.select_features(read_table(spark, root, "practice_courses"))


def _typing(spark: SparkSession, root: str) -> DataFrame:
    """Keystroke and speed logs, stored once so that a query can read them several times."""
    return write_through(logs.typing_log(load_tables(spark, root)))


def _log(spark: SparkSession, root: str) -> DataFrame:
    """Every log, stored once like :func:`_typing`."""
    return write_through(logs.canonical_log(load_tables(spark, root)))


# Periods --------------------------------------------------------------------------------------------

def weekly_stats(spark: SparkSession, root: str) -> DataFrame:
    return periods.weekly_stats(_log(spark, root))


def monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return periods.monthly_stats(_log(spark, root))


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    return periods.yearly_stats(_log(spark, root))


def empty_periods(spark: SparkSession, root: str) -> DataFrame:
    return periods.empty_periods(_log(spark, root))


def approx_weekly_median(spark: SparkSession, root: str) -> DataFrame:
    return periods.approx_weekly_median(_log(spark, root))


def weekly_active_learners(spark: SparkSession, root: str) -> DataFrame:
    return periods.weekly_active_learners(_log(spark, root))


def approx_active_learners(spark: SparkSession, root: str) -> DataFrame:
    return periods.approx_active_learners(_log(spark, root))


# Entry order -----------------------------------------------------------------------------------------

def overall_stats(spark: SparkSession, root: str) -> DataFrame:
    return recency.overall_stats(_log(spark, root))


def recent_stats(spark: SparkSession, root: str) -> DataFrame:
    return recency.recent_stats(_log(spark, root))


def last_n_rows(spark: SparkSession, root: str) -> DataFrame:
    return recency.last_n(_log(spark, root), 60)


def latest_rank(spark: SparkSession, root: str) -> DataFrame:
    return recency.latest_rank(_log(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    return recency.moving_average(_typing(spark, root))


def timeline_anchors(spark: SparkSession, root: str) -> DataFrame:
    return recency.timeline_anchors(_log(spark, root))


def backdated_rows(spark: SparkSession, root: str) -> DataFrame:
    return recency.backdated_rows(_log(spark, root))


# Relationships and models ----------------------------------------------------------------------------

def population_stddev(spark: SparkSession, root: str) -> DataFrame:
    return relations.population_stddev(_typing(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return relations.correlation_matrix(_typing(spark, root))


def histogram_bins(spark: SparkSession, root: str) -> DataFrame:
    return relations.histogram_bins(_typing(spark, root))


def multiple_regression(spark: SparkSession, root: str) -> DataFrame:
    return relations.multiple_regression(_typing(spark, root))


def simple_regression(spark: SparkSession, root: str) -> DataFrame:
    return relations.simple_regression(_typing(spark, root))


def predict_score(spark: SparkSession, root: str) -> DataFrame:
    return relations.predict_score(relations.multiple_regression(_typing(spark, root)), relations.DEFAULT_SCENARIOS)


def course_regression(spark: SparkSession, root: str) -> DataFrame:
    return relations.course_regression(_typing(spark, root))


def model_fit_by_log(spark: SparkSession, root: str) -> DataFrame:
    typing = _typing(spark, root)
    return relations.model_fit_by_log(typing, relations.course_regression(typing))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return relations.approx_score_quantiles(_typing(spark, root))


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    return jobs.course_clusters(_typing(spark, root))


def kmeans_per_log(spark: SparkSession, root: str) -> DataFrame:
    return jobs.log_clusters(_typing(spark, root))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    typing = _typing(spark, root)
    clusters = jobs.course_clusters(typing)
    return reports.cluster_profile(clusters, recency.moving_average(typing), typing)


def cluster_pairs(spark: SparkSession, root: str) -> DataFrame:
    typing = _typing(spark, root)
    return reports.cluster_pairs(jobs.course_clusters(typing), typing)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return jobs.course_importance(_typing(spark, root))


def feature_importance_per_log(spark: SparkSession, root: str) -> DataFrame:
    return jobs.log_importance(_typing(spark, root))


# Insights -------------------------------------------------------------------------------------------

def suspect_entries(spark: SparkSession, root: str) -> DataFrame:
    return insights.suspect_entries(_log(spark, root))


def cross_game_standing(spark: SparkSession, root: str) -> DataFrame:
    return insights.cross_game_standing(_typing(spark, root))


def score_forecast(spark: SparkSession, root: str) -> DataFrame:
    return insights.score_forecast(_typing(spark, root))


# Reports ---------------------------------------------------------------------------------------------

def duration_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_summary(logs.study_log(load_tables(spark, root))).drop("metric")


def metric_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.metric_summary(_typing(spark, root))


def relationship_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.relationship_report(_typing(spark, root), relations.DEFAULT_SCENARIOS[0])


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend_series(_log(spark, root))


def progress_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.progress_trend(_log(spark, root))


def study_time_and_typing(spark: SparkSession, root: str) -> DataFrame:
    return trends.study_time_and_typing(_log(spark, root))


def log_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    raw = None
    for name in ("study_rows", "speed_rows", "keystroke_rows"):
        part = t.rows(name).select("series", "workbook_id")
        raw = part if raw is None else raw.unionByName(part)
    return reports.log_catalog(logs.canonical_log(t), raw)


def cross_course_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root, with_learners=True)
    return reports.cross_course_comparison(logs.typing_log(t), t.learners)


def course_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_leaderboard(_typing(spark, root))


# Runs ---------------------------------------------------------------------------------------------------

def progress_report_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.progress_report_job(spark, load_tables(spark, root), scratch_dir(spark, "progress-report"))


def analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.analysis_job(spark, load_tables(spark, root), scratch_dir(spark, "analysis"))


def publish_report_tables(spark: SparkSession, root: str) -> DataFrame:
    return jobs.publish_report_tables(spark, load_tables(spark, root), scratch_dir(spark, "published"), "reset")


# Workbook files -----------------------------------------------------------------------------------------

#: A typing drill on the number pad, as one group of learners logs it.
NUMPAD_FORMAT = LogFormat(
    sheet="numpad_60",
    headers={"Digits": "digits", "Errors": "errors", "Minutes": "minutes"},
    metrics={
        "volume": "digits",
        "score": "try_divide(digits - errors, minutes)",
        "accuracy": "try_divide(digits - errors, digits) * 100",
    },
)


def scan_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row of every readable file, with its time and the metric columns known."""
    files = read_table(spark, root, "workbook_files")
    return scan_sheets(files, BUILT_IN_HEADERS, ["file_id"]).withColumn("ts", sheet_time())


def ingest_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    files, courses = read_table(spark, root, "workbook_files"), read_table(spark, root, "practice_courses")
    return workbook_jobs.ingest_workbook_files(files, courses, scratch_dir(spark, "workbook-ingest"))


def ingest_archive_files(spark: SparkSession, root: str) -> DataFrame:
    files, courses = read_table(spark, root, "archive_files"), read_table(spark, root, "practice_courses")
    return workbook_jobs.ingest_archive_files(files, courses, scratch_dir(spark, "archive-ingest"))


def user_defined_format(spark: SparkSession, root: str) -> DataFrame:
    log = write_through(own_format_log(read_table(spark, root, "workbook_files"), NUMPAD_FORMAT))
    return reports.metric_summary(log)


def workbook_report_job(spark: SparkSession, root: str) -> DataFrame:
    files, courses = read_table(spark, root, "workbook_files"), read_table(spark, root, "practice_courses")
    return workbook_jobs.workbook_report_job(files, courses, scratch_dir(spark, "workbook-reports"))
