"""The runs a data team schedules: ingest, the progress report and the analysis.

Every run writes its tables with ``mode("overwrite")``, so Spark itself
discards the previous run's files; a run first replaces each of its tables
with an empty one, so a stopped run never leaves last run's tables beside
this run's.  Output folders are arguments; nothing here deletes files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progress_analytics.functions.metrics import course_of
from progress_analytics.operators import kmeans as km
from progress_analytics.operators import logs, periods, recency, relations, reports, tree
from progress_analytics.plans.checkpoints import read_or_empty, write_through
from progress_analytics.sources.current import quarantine_bad_dates
from progress_analytics.sources.tables import LogTables


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, partitions: str = "static"
) -> None:
    """Overwrites the table at ``path``; with ``partitions="dynamic"`` only the partitions that ``df`` has."""
    writer = df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", partitions)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def discard(spark: SparkSession, out_dir: str, names: list[str]) -> None:
    """Empties the named tables, so that a stopped run never leaves earlier output beside its own."""
    for name in names:
        spark.range(0).write.mode("overwrite").parquet(f"{out_dir}/{name}")


def ingest_practice_logs(spark: SparkSession, tables: LogTables, out_dir: str) -> DataFrame:
    """Build the canonical log, write it partitioned by course, and read it back.

    Rows with unreadable date text keep a null ts and are listed in the
    ``quarantine_bad_dates`` table written beside the log.
    """
    discard(spark, out_dir, ["canonical_log", "quarantine_bad_dates"])
    write_table(quarantine_bad_dates(tables), f"{out_dir}/quarantine_bad_dates")
    write_table(logs.canonical_log(tables), f"{out_dir}/canonical_log", ["course"])
    return read_log(spark, f"{out_dir}/canonical_log")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored canonical log back with its columns in schema order."""
    return logs.to_log_schema(spark.read.parquet(path))


REPORT_TABLES = ["summary", "weekly_stats", "monthly_stats", "trend_series", "timeline_anchors"]


def progress_report_job(spark: SparkSession, tables: LogTables, out_dir: str) -> DataFrame:
    """The report run: summary of every log, with period, trend and timeline tables.

    Yearly statistics are no part of this report.  Returns the stored summary.
    """
    discard(spark, out_dir, REPORT_TABLES)
    log = write_through(logs.canonical_log(tables))
    study = log.filter(F.col("profile") == "duration")
    typing = log.filter(F.col("profile").isin(*logs.TYPING_PROFILES))
    write_table(reports.progress_summary(study, typing), f"{out_dir}/summary", ["metric"])
    write_table(periods.weekly_stats(log), f"{out_dir}/weekly_stats")
    write_table(periods.monthly_stats(log), f"{out_dir}/monthly_stats")
    write_table(reports.trend_series(log), f"{out_dir}/trend_series", ["grain"])
    write_table(recency.timeline_anchors(log), f"{out_dir}/timeline_anchors")
    return spark.read.parquet(f"{out_dir}/summary").select(*reports.SUMMARY_COLUMNS)


ANALYSIS_TABLES = [
    "metric_summary", "weekly_stats", "monthly_stats", "relationship_report", "histogram_bins",
    "moving_average", "kmeans_clusters", "cluster_profile", "cluster_pairs", "feature_importance",
]


def course_clusters(typing_log: DataFrame, k: int = 3, restarts: int = 10, seed: int = 0) -> DataFrame:
    """k-means per typing course over unscaled x1, score and accuracy."""
    frame = relations.typing_frame(typing_log)
    model = km.fit_kmeans(frame, ["course"], ["x1", "score", "accuracy"], k, restarts, seed)
    labelled = km.assign_clusters(frame, model, ["course"], ["x1", "score", "accuracy"])
    return labelled.select("course", "series", "seq", "cluster", "centroid_x1", "centroid_score", "centroid_accuracy")


def log_clusters(typing_log: DataFrame, k: int = 3, restarts: int = 10, seed: int = 0) -> DataFrame:
    """k-means per typing log."""
    frame = relations.typing_frame(typing_log)
    model = km.fit_kmeans(frame, ["series"], ["x1", "score", "accuracy"], k, restarts, seed)
    labelled = km.assign_clusters(frame, model, ["series"], ["x1", "score", "accuracy"])
    return labelled.select("series", "seq", "cluster", "centroid_x1", "centroid_score", "centroid_accuracy")


def course_importance(typing_log: DataFrame) -> DataFrame:
    frame = relations.typing_frame(typing_log)
    out = tree.tree_importance(frame, ["course"], ["x1", "accuracy"], "score")
    return out


def log_importance(typing_log: DataFrame) -> DataFrame:
    frame = relations.typing_frame(typing_log)
    return tree.tree_importance(frame, ["series"], ["x1", "accuracy"], "score")


def analysis_job(spark: SparkSession, tables: LogTables, out_dir: str) -> DataFrame:
    """The analysis run over typing logs; returns the stored relationship report."""
    discard(spark, out_dir, ANALYSIS_TABLES)
    typing = write_through(logs.typing_log(tables))
    write_table(reports.metric_summary(typing), f"{out_dir}/metric_summary")
    write_table(periods.weekly_stats(typing), f"{out_dir}/weekly_stats")
    write_table(periods.monthly_stats(typing), f"{out_dir}/monthly_stats")
    write_table(reports.relationship_report(typing, relations.DEFAULT_SCENARIOS[0]), f"{out_dir}/relationship_report")
    write_table(relations.histogram_bins(typing), f"{out_dir}/histogram_bins")
    write_table(recency.moving_average(typing), f"{out_dir}/moving_average")
    write_table(course_clusters(typing), f"{out_dir}/kmeans_clusters", ["course"])
    clusters = spark.read.parquet(f"{out_dir}/kmeans_clusters")
    averages = spark.read.parquet(f"{out_dir}/moving_average")
    write_table(reports.cluster_profile(clusters, averages, typing), f"{out_dir}/cluster_profile")
    write_table(reports.cluster_pairs(clusters, typing), f"{out_dir}/cluster_pairs", ["course"])
    write_table(course_importance(typing), f"{out_dir}/feature_importance")
    return spark.read.parquet(f"{out_dir}/relationship_report")


PUBLISHED_REPORTS = ["summary", "weekly_stats", "monthly_stats", "relationship_report"]
MANIFEST = "position bigint, run string, mode string, courses array<string>, columns map<string, string>"


def publish_report_tables(
    spark: SparkSession, tables: LogTables, out_dir: str, mode: str = "reset", courses: list[str] | None = None
) -> DataFrame:
    """Publishes the main reports as datasets partitioned by course, of all courses by default.

    After ``reset`` only this run's reports are visible; ``add`` replaces those
    of its courses, also where a course has no rows any more, and keeps others.
    Every run writes to folders of its own and counts once its row in the
    ``manifest`` is written, so readers see a run whole or not at all.  Files of
    earlier runs stay until someone removes them.  Read a report with
    :func:`published_report`.  Returns (report, course, row_count) of what is visible.
    """
    if mode not in ("reset", "add"):
        raise ValueError("mode must be 'reset' or 'add'")
    log = logs.canonical_log(tables)
    log = write_through(log if courses is None else log.filter(F.col("course").isin(*courses)))
    study = log.filter(F.col("profile") == "duration")
    typing = log.filter(F.col("profile").isin(*logs.TYPING_PROFILES))
    computed = {
        "summary": reports.progress_summary(study, typing),
        "weekly_stats": periods.weekly_stats(log),
        "monthly_stats": periods.monthly_stats(log),
        "relationship_report": reports.relationship_report(typing, relations.DEFAULT_SCENARIOS[0]),
    }
    run = uuid.uuid4().hex
    for name, report in computed.items():
        placed = report.withColumn("course", course_of("series"))
        placed.write.partitionBy("course").parquet(f"{out_dir}/{name}/run={run}")
    covered = courses or [row.course for row in tables.courses.select("course").collect()]  # a fixed handful
    columns = {name: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in r.schema) for name, r in computed.items()}
    last = read_or_empty(spark, f"{out_dir}/manifest", MANIFEST).agg(F.max("position")).first()[0] or 0
    entry = spark.createDataFrame([(last + 1, run, mode, covered, columns)], MANIFEST)
    entry.coalesce(1).write.mode("append").parquet(f"{out_dir}/manifest")
    stored = [
        published_report(spark, out_dir, name).groupBy("course").agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("report"), "course", "row_count")
        for name in PUBLISHED_REPORTS
    ]
    return reduce(DataFrame.unionByName, stored)


def published_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A report as last published, with its ``course``."""
    runs = spark.read.parquet(f"{out_dir}/manifest").orderBy("position").collect()  # one row per run
    current: dict[str, str] = {}
    for entry in runs:
        if entry.mode == "reset":
            current = {}
        current |= dict.fromkeys(entry.courses, entry.run)
    columns = runs[-1].columns[name]
    stored = spark.read.schema(f"{columns}, course string, run string").parquet(f"{out_dir}/{name}")
    return stored.where(F.concat_ws("/", "run", "course").isin([f"{r}/{c}" for c, r in current.items()])).drop("run")
