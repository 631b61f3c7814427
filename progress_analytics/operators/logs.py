"""The canonical log: current, trimmed sheet rows with dates read and metrics derived.

Three log formats (profiles) are built in:

* ``duration`` - study time per day (course ``study_hours``);
* ``speed``    - average speed, game score and an accuracy ratio;
* ``keystroke``- correct and missed key counts, from which accuracy and a
  net-rate score are derived with the course's drill length.

All three normalise to one schema, :data:`LOG_COLUMNS`, so every statistic
downstream works on any log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progress_analytics.functions.dates import SHEET_DAY_OFFSET, nan_to_null, parse_sheet_date
from progress_analytics.functions.metrics import (
    DEFAULT_DRILL_SECONDS,
    accuracy_pct,
    learner_of,
    net_rate_score,
    ratio_to_percent,
)
from progress_analytics.sources.current import latest_rows
from progress_analytics.sources.tables import ROW_METRICS, ROW_TABLES, LogTables

#: Course of the study-time log, which has no course column of its own.
STUDY_COURSE = "study_hours"

LOG_COLUMNS = [
    ("series", "string"),
    ("learner_id", "bigint"),
    ("course", "string"),
    ("profile", "string"),
    ("seq", "bigint"),
    ("ts", "timestamp_ntz"),
    ("duration", "double"),
    ("volume", "bigint"),
    ("speed", "double"),
    ("score", "double"),
    ("accuracy", "double"),
]

#: Metrics of each profile, in report order; the first typing metric is "x1".
PROFILE_METRICS = {
    "duration": ["duration"],
    "keystroke": ["volume", "score", "accuracy"],
    "speed": ["speed", "score", "accuracy"],
}

TYPING_PROFILES = ("keystroke", "speed")


def has_any(cols: list[str]) -> Column:
    """True when any of the cells holds a value (NaN counts as empty)."""
    return reduce(lambda a, b: a | b, [nan_to_null(F.col(c)).isNotNull() for c in cols])


def trim_trailing_blanks(rows: DataFrame, metrics: list[str], by: tuple[str, ...] = ("series",)) -> DataFrame:
    """Drop each series' rows after its last row holding any metric.

    Earlier blank rows stay; a date alone is not data; a series without data
    keeps nothing.  Adds ``has_data``.  Only blank rows are joined to their
    series' cut-off; rows with data always stay and are never gathered by series.
    ``rows`` is read three times, so it should be a stored table.
    """
    flagged = rows.withColumn("has_data", has_any(metrics))
    filled = flagged.filter("has_data")
    last = filled.groupBy(*by).agg(F.max("seq").alias("_last_seq"))
    inner = flagged.filter(~F.col("has_data")).join(last, list(by)).filter(F.col("seq") < F.col("_last_seq"))
    return filled.unionByName(inner.drop("_last_seq"))


def sheet_rows(tables: LogTables, *names: str) -> DataFrame:
    """All rows of the named row tables with their log ``format``; cells that a format lacks are null."""
    parts = []
    for name in names:
        rows = tables.rows(name).withColumn("format", F.lit(ROW_TABLES[name]))
        parts.append(rows if "course" in rows.columns else rows.withColumn("course", F.lit(STUDY_COURSE)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def current_trimmed(tables: LogTables, *names: str) -> DataFrame:
    """Current version of every sheet row of the named row tables, trimmed per series.

    Adds the log ``format``.  All tables go through one shuffle and are stored
    once, in the shared checkpoint folder, so each is scanned once however often
    the rows are used.
    """
    rows = sheet_rows(tables, *names)
    current = latest_rows(rows, tables.workbooks, ("format", "series", "seq"))
    metrics = [metric for name in names for metric in ROW_METRICS[name]]
    return trim_trailing_blanks(current, metrics, ("format", "series"))


def _courses(tables: LogTables) -> DataFrame:
    # The course catalog is a fixed handful of rows, so broadcasting it is safe.
    return F.broadcast(tables.courses.select("course", "profile", "seconds"))


def derived_metrics(profile: str) -> dict[str, Column]:
    """Metrics of a built-in profile as expressions over its sheet cells and the course's ``seconds``."""
    if profile == "duration":
        return {"duration": nan_to_null("duration")}
    if profile == "speed":
        return {
            "speed": nan_to_null("speed"),
            "score": nan_to_null("score"),
            "accuracy": ratio_to_percent(nan_to_null("accuracy_ratio")),
        }
    seconds = F.coalesce(F.col("seconds"), F.lit(DEFAULT_DRILL_SECONDS))
    return {
        "volume": F.col("correct"),
        "score": net_rate_score("correct", "misses", seconds),
        "accuracy": accuracy_pct("correct", "misses"),
    }


def as_log(rows: DataFrame, tables: LogTables, day_offset: int, metrics: dict[str, Column], *also: str) -> DataFrame:
    """Sheet rows with dates read and ``metrics`` derived; further columns named in ``also`` stay."""
    return rows.join(_courses(tables), "course", "left").select(
        "series",
        learner_of("series").alias("learner_id"),
        "course",
        F.coalesce(F.col("profile"), F.col("format")).alias("profile"),
        "seq",
        parse_sheet_date("date_num", "date_text", day_offset).alias("ts"),
        *[value.alias(name) for name, value in metrics.items()],
        *also,
    )


def _sheet_log(tables: LogTables, names: tuple[str, ...], day_offset: int, metrics: dict[str, Column]) -> DataFrame:
    return as_log(current_trimmed(tables, *names), tables, day_offset, metrics)


def keystroke_log(tables: LogTables, day_offset: int = SHEET_DAY_OFFSET) -> DataFrame:
    """Keystroke logs: volume = correct keys, accuracy and net-rate score derived."""
    return _sheet_log(tables, ("keystroke_rows",), day_offset, derived_metrics("keystroke"))


def speed_log(tables: LogTables, day_offset: int = SHEET_DAY_OFFSET) -> DataFrame:
    """Speed logs: accuracy ratio turned into a percentage, NaN read as null."""
    return _sheet_log(tables, ("speed_rows",), day_offset, derived_metrics("speed"))


def study_log(tables: LogTables, day_offset: int = SHEET_DAY_OFFSET) -> DataFrame:
    """Study-time logs: duration passes through unvalidated, NaN read as null."""
    return _sheet_log(tables, ("study_rows",), day_offset, derived_metrics("duration"))


def to_log_schema(df: DataFrame) -> DataFrame:
    """Project onto :data:`LOG_COLUMNS`, filling columns a profile lacks with null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in LOG_COLUMNS
        ]
    )


def combine_sources(*logs: DataFrame) -> DataFrame:
    """Logs of different formats under common metrics, in one table."""
    return reduce(DataFrame.unionByName, [to_log_schema(log) for log in logs])


def common_metrics(*names: str) -> dict[str, Column]:
    """Metrics of logs from several row tables, each derived as the row's format asks."""
    derived = {ROW_TABLES[name]: derived_metrics(ROW_TABLES[name]) for name in names}
    kinds = dict(LOG_COLUMNS)
    metrics = {}
    for metric in dict.fromkeys(m for values in derived.values() for m in values):
        cells = [F.when(F.col("format") == f, v[metric].cast(kinds[metric])) for f, v in derived.items() if metric in v]
        metrics[metric] = F.coalesce(*cells)
    return metrics


def _common_log(tables: LogTables, names: tuple[str, ...], day_offset: int) -> DataFrame:
    """Logs of several row tables at once."""
    return to_log_schema(_sheet_log(tables, names, day_offset, common_metrics(*names)))


def typing_log(tables: LogTables, day_offset: int = SHEET_DAY_OFFSET) -> DataFrame:
    """Keystroke and speed logs together; the common metrics are score and accuracy."""
    return _common_log(tables, ("keystroke_rows", "speed_rows"), day_offset)


def canonical_log(tables: LogTables, day_offset: int = SHEET_DAY_OFFSET) -> DataFrame:
    """Every log of every profile in one table, one row per (series, seq)."""
    return _common_log(tables, ("study_rows", "keystroke_rows", "speed_rows"), day_offset)


def x1_column() -> Column:
    """The first typing metric: volume for keystroke logs, speed for speed logs."""
    return F.when(F.col("profile") == "keystroke", F.col("volume").cast("double")).otherwise(F.col("speed"))


def x1_name() -> Column:
    return F.when(F.col("profile") == "keystroke", F.lit("volume")).otherwise(F.lit("speed"))


def long_metrics(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per log row and metric of its profile: (..., metric, value double).

    ``keep`` names extra log columns to carry along (series, seq and ts always are).
    Metrics are listed in profile order with their position in ``metric_pos``.
    """
    keep = [c for c in (keep or []) if c not in ("series", "seq", "ts")]
    entries = []
    for profile, metrics in PROFILE_METRICS.items():
        for pos, metric in enumerate(metrics):
            entries.append((profile, pos, metric))
    arr = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(profile).alias("p"),
                    F.lit(pos + 1).cast("bigint").alias("metric_pos"),
                    F.lit(metric).alias("metric"),
                    (F.col(metric) if metric in log.columns else F.lit(None)).cast("double").alias("value"),
                )
                for profile, pos, metric in entries
            ]
        ),
        lambda e: e["p"] == F.col("profile"),
    )
    return log.select("series", "seq", "ts", *keep, F.inline(arr)).drop("p")
