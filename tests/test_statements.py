"""Each query against its independent SQL statement, on the sample and on the odd tables."""

import pytest

from oracle_compare import compare, data_dir
from progress_analytics.plans import dataset_queries as q
from progress_analytics.plans.statements import STATEMENTS

QUERIES = {
    "latest_keystroke_rows": q.latest_keystroke_rows,
    "parse_sheet_dates": q.parse_sheet_dates,
    "serial_to_timestamp": q.serial_to_timestamp_table,
    "trim_trailing_blanks": q.trim_trailing_blanks,
    "keystroke_log": q.keystroke_log,
    "speed_log": q.speed_log,
    "study_log": q.study_log,
    "combine_sources": q.combine_sources,
    "ingest_practice_logs": q.ingest_practice_logs,
    "select_features": q.select_features,
    "repeated_rows": q.repeated_rows,
    "quarantine_bad_dates": q.quarantine_bad_dates,
    "corrected_rows": q.corrected_rows,
    "weekly_stats": q.weekly_stats,
    "monthly_stats": q.monthly_stats,
    "yearly_stats": q.yearly_stats,
    "empty_periods": q.empty_periods,
    "overall_stats": q.overall_stats,
    "recent_stats": q.recent_stats,
    "last_n_rows": q.last_n_rows,
    "latest_rank": q.latest_rank,
    "moving_average": q.moving_average,
    "timeline_anchors": q.timeline_anchors,
    "backdated_rows": q.backdated_rows,
    "duration_summary": q.duration_summary,
    "metric_summary": q.metric_summary,
    "population_stddev": q.population_stddev,
    "histogram_bins": q.histogram_bins,
    "course_leaderboard": q.course_leaderboard,
    "weekly_active_learners": q.weekly_active_learners,
    "upload_audit": q.upload_audit,
    "log_catalog": q.log_catalog,
    "cross_course_comparison": q.cross_course_comparison,
    "trend_series": q.trend_series,
    "suspect_entries": q.suspect_entries,
    "cross_game_standing": q.cross_game_standing,
}


def test_every_statement_has_a_query():
    assert set(STATEMENTS) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, name, scale):
    root = data_dir(scale)
    problems = compare(QUERIES[name](spark, root), STATEMENTS[name], root)
    assert problems == []
