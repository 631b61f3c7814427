"""Published reports: what is visible after each mode, and after a stopped run."""

import pytest

from helpers import tables
from progress_analytics.operators import periods, logs
from progress_analytics.plans import jobs
from progress_analytics.plans.checkpoints import new_table_path

DAY = 45_300.0


def uploaded(spark, *courses):
    rows = [(1, f"{i}/{course}", course, 2, DAY, None, 90 + i, 5, 95 + i) for i, course in enumerate(courses)]
    return tables(spark, keystroke=rows)


def content(frame):
    return {(r.report, r.course): r.row_count for r in frame.collect()}


def test_modes_and_stopped_runs(spark, monkeypatch):
    out = new_table_path(spark)
    both = content(jobs.publish_report_tables(spark, uploaded(spark, "short_drill", "long_drill"), out))
    assert {course for _, course in both} == {"short_drill", "long_drill"} and len(both) == 8
    # Two logs of one course replace one; the other course stays.
    two = uploaded(spark, "short_drill", "short_drill", "long_drill")
    added = content(jobs.publish_report_tables(spark, two, out, "add", ["short_drill"]))
    assert added == {key: n * (2 if key[1] == "short_drill" else 1) for key, n in both.items()}
    # A course without rows any more goes.
    gone = content(jobs.publish_report_tables(spark, uploaded(spark, "long_drill"), out, "add", ["short_drill"]))
    assert gone == {key: n for key, n in both.items() if key[1] == "long_drill"}

    with monkeypatch.context() as stop:
        stop.setattr(jobs, "read_or_empty", lambda *a: 1 / 0)  # stops before the manifest is written
        with pytest.raises(ZeroDivisionError):
            jobs.publish_report_tables(spark, two, out)
    weekly = jobs.published_report(spark, out, "weekly_stats")
    assert {r.course for r in weekly.collect()} == {"long_drill"}

    reset = content(jobs.publish_report_tables(spark, uploaded(spark, "open_drill"), out))
    assert {course for _, course in reset} == {"open_drill"}
    expected = periods.weekly_stats(logs.canonical_log(uploaded(spark, "open_drill")))
    stored = jobs.published_report(spark, out, "weekly_stats").select(*expected.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
