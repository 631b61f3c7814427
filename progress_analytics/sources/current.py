"""Choosing the current version of every sheet row, and auditing uploads.

Learners upload a workbook again whenever a log grows, so the same sheet row
(series, seq) arrives many times, sometimes corrected.  The latest upload that
holds a row is its truth.  All functions here are keyed by (series, seq) or by
workbook, keys that stay fine-grained however long a single log gets, so no
shuffle partition is dominated by one busy log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progress_analytics.functions.dates import is_bad_date_text
from progress_analytics.plans.checkpoints import write_through
from progress_analytics.sources.tables import ROW_METRICS, LogTables

#: Neighbouring rows of a log that stay together; a long log has many such blocks.
BLOCK_ROWS = 1024


def with_upload_time(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Attach each row's upload time.  AQE broadcasts the workbook side only
    when its measured size is under the broadcast threshold."""
    return rows.join(workbooks.select("workbook_id", "uploaded_at"), "workbook_id", "left")


def latest_rows(rows: DataFrame, workbooks: DataFrame, keys: tuple[str, ...] = ("series", "seq")) -> DataFrame:
    """One row per key: the copy from the most recent upload holding it.

    Columns pass through unchanged.  Rows are dealt out once, in blocks of a log's
    neighbouring rows, and stored.  Few of them have several versions, and only
    those are matched with their upload times.
    """
    blocks = rows.withColumn("_block", F.floor(F.col("seq") / BLOCK_ROWS))
    blocks = blocks.repartition(*(k for k in keys if k != "seq"), "_block")
    versions = F.count(F.lit(1)).over(Window.partitionBy(*keys, "_block"))
    stored = write_through(blocks.withColumn("_versions", versions).drop("_block"))
    cells = ["uploaded_at", "workbook_id", *(c for c in rows.columns if c not in (*keys, "workbook_id"))]
    several = with_upload_time(stored.where("_versions > 1").drop("_versions"), workbooks)
    newest = several.groupBy(*keys).agg(F.max(F.struct(*cells)).alias("newest")).select(*keys, "newest.*")
    only = stored.where("_versions = 1").select(*rows.columns)
    return only.unionByName(write_through(newest.select(*rows.columns)))


def _distinct_versions(rows: DataFrame) -> DataFrame:
    # Rows equal in (workbook_id, series, seq) are exact copies.
    return rows.dropDuplicates(["workbook_id", "series", "seq"])


def repeated_rows(tables: LogTables) -> DataFrame:
    """Sheet rows ingested more than once from the same upload, per row table."""
    parts = []
    for name in ("study_rows", "speed_rows", "keystroke_rows"):
        parts.append(
            tables.rows(name)
            .groupBy("workbook_id", "series", "seq")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(
                F.lit(name).alias("table_name"),
                "workbook_id",
                "series",
                "seq",
                (F.col("occurrences") - 1).alias("copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _same(a: Column, b: Column) -> Column:
    # Null equals null; Spark's equality already treats NaN as equal to NaN.
    return a.eqNullSafe(b)


def corrected_rows(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Keystroke sheet rows whose next upload changed them, before and after.

    Each version is compared with the one uploaded just before it; ``changed``
    names the differing cells in a fixed order.
    """
    compared = ["correct", "misses", "typed_total", "date_num", "date_text"]
    w = Window.partitionBy("series", "seq").orderBy("uploaded_at", "workbook_id")
    versions = with_upload_time(_distinct_versions(rows), workbooks)
    prev = {c: F.lag(c).over(w) for c in ["workbook_id", *compared]}
    paired = versions.select(
        "series",
        "seq",
        *[prev[c].alias(f"_old_{c}") for c in prev],
        *[F.col(c) for c in ["workbook_id", *compared]],
        F.row_number().over(w).alias("_pos"),
    ).filter(F.col("_pos") > 1)
    changed = F.filter(
        F.array(*[F.when(~_same(F.col(f"_old_{c}"), F.col(c)), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return (
        paired.withColumn("changed", changed)
        .filter(F.size("changed") > 0)
        .select(
            "series",
            "seq",
            F.col("_old_workbook_id").alias("old_workbook_id"),
            F.col("workbook_id").alias("new_workbook_id"),
            "changed",
            F.col("_old_correct").alias("old_correct"),
            F.col("correct").alias("new_correct"),
            F.col("_old_misses").alias("old_misses"),
            F.col("misses").alias("new_misses"),
        )
    )


def upload_audit(tables: LogTables) -> DataFrame:
    """Per upload: distinct sheet rows, and how many were new, repeated or corrections."""
    parts = []
    for name in ("study_rows", "speed_rows", "keystroke_rows"):
        cells = ["date_num", "date_text", *ROW_METRICS[name]]
        w = Window.partitionBy("series", "seq").orderBy("uploaded_at", "workbook_id")
        versions = with_upload_time(_distinct_versions(tables.rows(name)), tables.workbooks)
        has_prev = F.lag("workbook_id").over(w).isNotNull()
        same = reduce(lambda a, b: a & b, [_same(F.lag(c).over(w), F.col(c)) for c in cells])
        parts.append(
            versions.select(
                "workbook_id",
                F.when(~has_prev, "new").when(same, "repeated").otherwise("corrected").alias("status"),
            )
        )
    counted = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("workbook_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("status") == "new").alias("new_rows"),
            F.count_if(F.col("status") == "repeated").alias("repeated_rows"),
            F.count_if(F.col("status") == "corrected").alias("corrected_rows"),
        )
    )
    zero = F.lit(0).cast("long")
    return tables.workbooks.join(counted, "workbook_id", "left").select(
        "workbook_id",
        "learner_id",
        "uploaded_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["rows", "new_rows", "repeated_rows", "corrected_rows"]],
    )


def quarantine_bad_dates(tables: LogTables) -> DataFrame:
    """Uploaded sheet rows whose date cell holds text that is not a readable date."""
    parts = [
        tables.rows(name)
        .filter(is_bad_date_text())
        .select(F.lit(name).alias("table_name"), "workbook_id", "series", "seq", "date_text")
        for name in ("study_rows", "speed_rows", "keystroke_rows")
    ]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(
        ["table_name", "workbook_id", "series", "seq"]
    )
