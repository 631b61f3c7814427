"""Scheduled runs on uploaded workbook files: ingest them, and write report workbooks.

They first empty their tables in ``out_dir``, so a stopped run leaves no earlier output.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progress_analytics.functions.dates import is_bad_date_text
from progress_analytics.functions.metrics import course_of, learner_of
from progress_analytics.operators import logs, reports
from progress_analytics.operators.workbook_logs import (
    BUILT_IN_HEADERS,
    BUILT_IN_PLACES,
    built_in_logs,
    latest_sheet_rows,
    read_uploads,
)
from progress_analytics.plans.checkpoints import write_through
from progress_analytics.plans.jobs import discard, read_log, write_table
from progress_analytics.sources.workbooks import read_cells, workbook_bytes


LOG_TABLES = ["canonical_log", "unreadable_files", "quarantine_bad_dates"]


def _ingest(files: DataFrame, courses: DataFrame, columns: dict, sheets: list[str], out_dir: str) -> DataFrame:
    spark = files.sparkSession
    discard(spark, out_dir, LOG_TABLES)
    uploads = read_uploads(files, columns, sheets)
    unreadable = uploads.where("error is not null").select("file_id", "learner_id", "uploaded_at", "error")
    write_table(unreadable, f"{out_dir}/unreadable_files")
    rows = write_through(latest_sheet_rows(uploads, sheets))
    bad = rows.where(is_bad_date_text()).select("series", "seq", "date_text")
    write_table(bad, f"{out_dir}/quarantine_bad_dates")
    write_table(built_in_logs(rows, courses), f"{out_dir}/canonical_log", ["course"])
    return read_log(spark, f"{out_dir}/canonical_log")


def ingest_workbook_files(files: DataFrame, courses: DataFrame, out_dir: str) -> DataFrame:
    """One canonical log of the built-in formats from the latest sheets of every learner.

    Writes ``canonical_log``, ``unreadable_files`` and ``quarantine_bad_dates``
    (date texts that could not be read) and returns the stored log.
    """
    sheets = [row.course for row in courses.select("course").collect()]  # a fixed handful
    return _ingest(files, courses, BUILT_IN_HEADERS, sheets, out_dir)


def ingest_archive_files(files: DataFrame, courses: DataFrame, out_dir: str) -> DataFrame:
    """:func:`ingest_workbook_files` for old workbooks, whose headers can't be trusted.

    Columns are taken by position, as the profile of a sheet's course lays them
    out.  Dates follow each workbook's own date system.
    """
    profiles = {row.course: row.profile for row in courses.select("course", "profile").collect()}  # a fixed handful
    places = {course: BUILT_IN_PLACES[profile] for course, profile in profiles.items()}
    return _ingest(files, courses, places, list(places), out_dir)


STATS = ("中央値", "平均", "最小値", "最大値")
#: First column of a study report, from row 1 on.
STUDY_LABELS = (
    "項目",
    "全データの中央値",
    "全データの平均",
    "最新データの順位",
    "直近7日間の中央値",
    "直近7日間の平均",
    "直近30日間の中央値",
    "直近30日間の平均",
)
#: First column of a typing report, one label per item of the summary.
TYPING_LABELS = (
    *[f"{scope}の{stat}" for scope in ("全データ", "直近14日間", "直近60日間") for stat in STATS],
    "最新データ順位（1つ目）",
    "最新データ順位（2つ目）",
)


def _typing_row(ordinal: int | Column) -> Column:
    """Sheet row of a summary item: blocks of four with a blank row between."""
    at = F.lit(ordinal) if isinstance(ordinal, int) else ordinal
    return (at + F.floor((at - 1) / 4)).cast("int")


def report_cells(log: DataFrame) -> DataFrame:
    """(learner_id, sheet, row_no, col_no, number, text) of the summary sheet of every log."""

    def label(row: Column, text: str, column: int = 1) -> Column:
        return F.struct(
            row.cast("int").alias("row_no"),
            F.lit(column).alias("col_no"),
            F.lit(None).cast("double").alias("number"),
            F.lit(text).alias("text"),
        )

    study = F.array(
        *[label(F.lit(row), text) for row, text in enumerate(STUDY_LABELS, start=1)], label(F.lit(1), "値", 2)
    )
    typing = F.array(*[label(_typing_row(item), text) for item, text in enumerate(TYPING_LABELS, start=1)])
    each = log.select("series", "profile").distinct()
    labels = each.select("series", F.inline(F.when(F.col("profile") == "duration", study).otherwise(typing)))

    summary = reports.progress_summary(
        log.where(F.col("profile") == "duration"), log.where(F.col("profile").isin(*logs.TYPING_PROFILES))
    )
    is_study = F.col("metric") == "duration"
    values = summary.select(
        "series",
        F.when(is_study, F.col("ordinal") + 1).otherwise(_typing_row(F.col("ordinal"))).cast("int").alias("row_no"),
        F.when(is_study | F.col("metric").isin("volume", "speed"), 2)
        .when(F.col("metric") == "score", 3)
        .otherwise(4)
        .alias("col_no"),
        F.when(F.col("text").isNull(), F.col("value")).alias("number"),
        "text",
    ).where("number is not null or text is not null")
    return labels.unionByName(values).select(
        learner_of("series").alias("learner_id"),
        F.concat(course_of("series"), F.lit("の表")).alias("sheet"),
        "row_no",
        "col_no",
        "number",
        "text",
    )


def report_workbooks(cells: DataFrame) -> DataFrame:
    """(learner_id, file_name, content): one .xlsx file per learner.

    A report has some 60 cells per course, so a learner's cells fit a task easily.
    """

    def write(group: pd.DataFrame) -> pd.DataFrame:
        sheets: dict[str, dict] = {}
        for cell in group.sort_values("sheet").itertuples():
            value = cell.text if isinstance(cell.text, str) else float(cell.number)
            sheets.setdefault(cell.sheet, {})[cell.row_no, cell.col_no] = value
        learner = int(group["learner_id"].iloc[0])
        made = {"learner_id": [learner], "file_name": [f"{learner}.xlsx"], "content": [workbook_bytes(sheets)]}
        return pd.DataFrame(made)

    return cells.groupBy("learner_id").applyInPandas(write, "learner_id bigint, file_name string, content binary")


def workbook_report_job(files: DataFrame, courses: DataFrame, out_dir: str) -> DataFrame:
    """Reads uploaded workbooks and writes every learner a workbook of summary tables.

    Reports are stored as uploads are, as rows with the file's bytes, in the
    table ``report_workbooks``; any store that Spark writes to can hold it.
    Returns the cells of the stored files.
    """
    discard(files.sparkSession, out_dir, ["report_workbooks"])
    log = ingest_workbook_files(files, courses, out_dir)
    write_table(report_workbooks(report_cells(log)), f"{out_dir}/report_workbooks")
    return read_cells(files.sparkSession.read.parquet(f"{out_dir}/report_workbooks"), ["learner_id"])
