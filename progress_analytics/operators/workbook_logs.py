"""Practice logs from uploaded workbook files.

Every file holds its logs whole, so a log is the sheet of its name in the
learner's latest readable file that has it.  Files are decoded once and stored as
rows, from which the latest versions are taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progress_analytics.operators.logs import derived_metrics, to_log_schema, trim_trailing_blanks
from progress_analytics.plans.checkpoints import write_through
from progress_analytics.sources.tables import ROW_METRICS, ROW_TABLES
from progress_analytics.sources.workbooks import scan_sheets, sheet_time

#: Headers of the built-in log formats and the cells they stand for.
BUILT_IN_HEADERS = {
    "勉強時間": "duration",
    "平均速度": "speed",
    "スコア": "score",
    "正打率": "accuracy_ratio",
    "正しく打ったキー": "correct",
    "ミス": "misses",
    "総打数": "typed_total",
}

#: Columns of files without usable headers, by the profile of the sheet's course.
BUILT_IN_PLACES = {profile: dict(enumerate(ROW_METRICS[table], start=2)) for table, profile in ROW_TABLES.items()}


@dataclass(frozen=True)
class LogFormat:
    """A log format of the caller's own.

    ``headers`` maps column headers to names for ``metrics``, the SQL
    expressions that derive the log's metrics.  ``profile`` is the built-in profile whose
    metric names they take, so that all statistics work on the log.
    """

    sheet: str
    headers: dict[str, str]
    metrics: dict[str, str]
    profile: str = "keystroke"


def read_uploads(files: DataFrame, columns: dict, sheets: list[str]) -> DataFrame:
    """All versions of the named sheets, and the files' sheets and errors, stored once."""
    return write_through(scan_sheets(files, columns, ["learner_id", "file_id", "uploaded_at"], sheets, with_files=True))


def latest_sheet_rows(uploads: DataFrame, sheets: list[str]) -> DataFrame:
    """Rows of each learner's latest version of the sheets, with ``series`` and ``ts``.

    ``uploads`` is the result of :func:`read_uploads`.
    """
    newest = F.max_by("file_id", F.struct("uploaded_at", "file_id"))
    present = uploads.where(F.col("seq").isNull() & F.col("sheet").isin(sheets))
    chosen = present.groupBy("learner_id", "sheet").agg(newest.alias("file_id"))
    rows = uploads.where("seq is not null").join(chosen, ["learner_id", "sheet", "file_id"])
    return rows.drop("file_id", "uploaded_at", "error").withColumns(
        {"series": F.concat_ws("/", F.col("learner_id").cast("string"), "sheet"), "ts": sheet_time()}
    ).dropDuplicates(["series", "seq"])


def built_in_logs(rows: DataFrame, courses: DataFrame) -> DataFrame:
    """Canonical log of scanned rows whose sheets are named after catalogued courses."""
    # The course catalog is a fixed handful of rows.
    catalog = F.broadcast(courses.select(F.col("course").alias("sheet"), "profile", "seconds"))
    counts = {name: F.col(name).cast("bigint") for name in ROW_METRICS["keystroke_rows"]}
    rows = rows.join(catalog, "sheet").withColumns(counts).withColumnRenamed("sheet", "course")
    logs = []
    for table, profile in ROW_TABLES.items():
        kept = trim_trailing_blanks(rows.where(F.col("profile") == profile), ROW_METRICS[table])
        metrics = [value.alias(name) for name, value in derived_metrics(profile).items()]
        logs.append(to_log_schema(kept.select("series", "learner_id", "course", "profile", "seq", "ts", *metrics)))
    return reduce(DataFrame.unionByName, logs)


def own_format_log(files: DataFrame, log_format: LogFormat) -> DataFrame:
    """Logs of a format that the caller declares, ready for every statistic."""
    sheets = [log_format.sheet]
    rows = latest_sheet_rows(read_uploads(files, log_format.headers, sheets), sheets)
    return trim_trailing_blanks(rows, list(log_format.headers.values())).select(
        "series",
        "learner_id",
        F.col("sheet").alias("course"),
        F.lit(log_format.profile).alias("profile"),
        "seq",
        "ts",
        *[F.expr(value).alias(name) for name, value in log_format.metrics.items()],
    )
