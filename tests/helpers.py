"""Small in-memory tables for golden cases."""

from __future__ import annotations

from pyspark.sql import SparkSession

from progress_analytics.sources.tables import RAW_SCHEMAS, LogTables

COURSES = [
    ("study_hours", "duration", None, "Study"),
    ("short_drill", "keystroke", 90, "Short drill"),
    ("long_drill", "keystroke", 120, "Long drill"),
    ("open_drill", "keystroke", None, "Open drill"),
    ("speed_game", "speed", None, "Speed game"),
]


def tables(spark: SparkSession, study=(), speed=(), keystroke=(), workbooks=None) -> LogTables:
    """Tables with one workbook per distinct workbook id, uploaded in id order unless given."""
    ids = sorted({r[0] for r in [*study, *speed, *keystroke]})
    if workbooks is None:
        workbooks = [(w, 1, f"log-{w}.xlsx", f"2024-06-{(i % 28) + 1:02d} 10:00:00", None) for i, w in enumerate(ids)]
    wb = spark.createDataFrame(
        [(w, l, f, __import__("datetime").datetime.fromisoformat(t), b) for w, l, f, t, b in workbooks],
        RAW_SCHEMAS["workbooks"],
    )
    return LogTables(
        courses=spark.createDataFrame(COURSES, RAW_SCHEMAS["practice_courses"]),
        workbooks=wb,
        study_rows=spark.createDataFrame(list(study), RAW_SCHEMAS["study_rows"]),
        speed_rows=spark.createDataFrame(list(speed), RAW_SCHEMAS["speed_rows"]),
        keystroke_rows=spark.createDataFrame(list(keystroke), RAW_SCHEMAS["keystroke_rows"]),
    )
