"""Report tables: summaries, the relationship sheet, chart data and inventories.

Each report is a typed table with an explicit ``ordinal`` (or key) instead of
a laid-out sheet, assembled from the statistics operators by unions and
joins on small per-series tables.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progress_analytics.functions.metrics import course_of, learner_of
from progress_analytics.operators.logs import PROFILE_METRICS, TYPING_PROFILES, has_any, long_metrics
from progress_analytics.operators.periods import STAT_COLUMNS, exact_mean, stats_by_grain
from progress_analytics.operators.recency import latest_rank, overall_stats, recent_stats
from progress_analytics.operators.relations import (
    TYPING_METRICS,
    correlation,
    score_model,
    typing_frame,
    typing_moments,
    x1_model,
)

SUMMARY_COLUMNS = ["series", "metric", "ordinal", "scope", "stat", "value", "text"]


def _items(stats: DataFrame, scope: str, stats_order: list[tuple[int, str]]) -> DataFrame:
    """Turn a wide stats table into summary items (series, metric, ordinal, ...)."""
    cells = F.array(
        *[
            F.struct(
                F.lit(o).cast("long").alias("ordinal"),
                F.lit(scope).alias("scope"),
                F.lit(s).alias("stat"),
                F.col(s).cast("double").alias("value"),
                F.lit(None).cast("string").alias("text"),
            )
            for o, s in stats_order
        ]
    )
    return stats.select("series", "metric", F.inline(cells))


def _rank_items(ranks: DataFrame, ordinal_of_recency: dict[int, int]) -> DataFrame:
    pairs = [F.lit(x) for kv in ordinal_of_recency.items() for x in kv]
    ordinal = F.element_at(F.create_map(*pairs), F.col("recency"))
    return ranks.filter(F.col("recency").isin(list(ordinal_of_recency))).select(
        "series",
        "metric",
        ordinal.cast("long").alias("ordinal"),
        F.lit("latest").alias("scope"),
        F.lit("rank").alias("stat"),
        F.col("rank").cast("double").alias("value"),
        "text",
    )


def duration_summary(study_log: DataFrame) -> DataFrame:
    """Seven items per study log: overall median and mean, newest rank,
    median and mean of the last 7 and of the last 30 rows."""
    overall = _items(overall_stats(study_log), "all", [(1, "median"), (2, "mean")])
    rank = _rank_items(latest_rank(study_log, newest=1), {1: 3})
    recent = recent_stats(study_log, (7, 30))
    last7 = _items(recent.filter(F.col("rows_back") == 7), "last_7", [(4, "median"), (5, "mean")])
    last30 = _items(recent.filter(F.col("rows_back") == 30), "last_30", [(6, "median"), (7, "mean")])
    return reduce(DataFrame.unionByName, [overall, rank, last7, last30])


def metric_summary(typing_log: DataFrame) -> DataFrame:
    """Fourteen items per typing metric: median, mean, min, max over all rows,
    the last 14 and the last 60 rows, then the ranks of the two newest rows."""
    order = ["median", "mean", "min", "max"]
    overall = _items(overall_stats(typing_log), "all", [(i + 1, s) for i, s in enumerate(order)])
    recent = recent_stats(typing_log, (14, 60))
    last14 = _items(recent.filter(F.col("rows_back") == 14), "last_14", [(i + 5, s) for i, s in enumerate(order)])
    last60 = _items(recent.filter(F.col("rows_back") == 60), "last_60", [(i + 9, s) for i, s in enumerate(order)])
    rank = _rank_items(latest_rank(typing_log, newest=2), {2: 13, 1: 14})
    return reduce(DataFrame.unionByName, [overall, last14, last60, rank])


def progress_summary(study_log: DataFrame, typing_log: DataFrame) -> DataFrame:
    """The summary table of every log: study and typing items together."""
    return duration_summary(study_log).unionByName(metric_summary(typing_log)).select(*SUMMARY_COLUMNS)


def relationship_report(typing_log: DataFrame, scenario: tuple[float, float]) -> DataFrame:
    """Per typing series, 18 ordered items: correlations, spreads, both fits, prediction.

    ``scenario`` is the what-if point, x1 and accuracy, whose score is predicted.
    All items come from one record of moments per series.
    """
    name = {"x1": F.col("x1_name"), "score": F.lit("score"), "accuracy": F.lit("accuracy")}
    fit, simple = score_model(), x1_model()
    predicted = fit["intercept"] + fit["coef_x1"] * scenario[0] + fit["coef_accuracy"] * scenario[1]
    items = [("correlation", name[a], name[b], correlation(a, b)[0]) for a, b in product(TYPING_METRICS, repeat=2)]
    items += [("stddev", name[metric], None, F.sqrt(f"var_{metric}")) for metric in TYPING_METRICS]
    items += [
        ("regression", name["x1"], name["score"], fit["coef_x1"]),
        ("regression", name["accuracy"], name["score"], fit["coef_accuracy"]),
        ("regression", F.lit("r2"), None, fit["r2"]),
        ("simple_regression", name["accuracy"], name["x1"], simple["slope"]),
        ("simple_regression", F.lit("r2"), None, simple["r2"]),
        ("prediction", F.lit("predicted_score"), None, predicted),
    ]
    cells = [
        F.struct(
            F.lit(ordinal).cast("long").alias("ordinal"),
            F.lit(section).alias("section"),
            term_a.alias("term_a"),
            (F.lit(None).cast("string") if term_b is None else term_b).alias("term_b"),
            value.cast("double").alias("value"),
        )
        for ordinal, (section, term_a, term_b, value) in enumerate(items, 1)
    ]
    return typing_moments(typing_log).select("series", F.inline(F.array(*cells)))


def trend_series(log: DataFrame) -> DataFrame:
    """Chart data: every dated row's metrics plus weekly and monthly statistics."""
    rows = long_metrics(log.filter(F.col("ts").isNotNull())).select(
        "series",
        F.lit("row").alias("grain"),
        "ts",
        F.col("seq").cast("long").alias("seq"),
        "metric",
        F.lit("value").alias("stat"),
        "value",
    )
    cells = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value")) for s in STAT_COLUMNS])
    periods = stats_by_grain(log, ("week", "month")).select(
        "series",
        "grain",
        F.col("period_end").cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("long").alias("seq"),
        "metric",
        F.inline(cells),
    )
    return rows.unionByName(periods)


def cluster_profile(clusters: DataFrame, averages: DataFrame, typing_log: DataFrame) -> DataFrame:
    """Per course and cluster: row count and mean x1, score, accuracy, ma_7, ma_30."""
    frame = typing_frame(typing_log).select("series", "seq", "x1", "score", "accuracy")
    joined = (
        clusters.filter(F.col("cluster").isNotNull())
        .select("course", "series", "seq", "cluster")
        .join(frame, ["series", "seq"])
        .join(averages.select("series", "seq", "ma_7", "ma_30"), ["series", "seq"], "left")
    )
    return joined.groupBy("course", "cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("mean_x1"),
        F.avg("score").alias("mean_score"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("ma_7").alias("mean_ma_7"),
        F.avg("ma_30").alias("mean_ma_30"),
    )


def cluster_pairs(clusters: DataFrame, typing_log: DataFrame) -> DataFrame:
    """Three scatter points per clustered row: (x1, score), (accuracy, score), (accuracy, x1)."""
    frame = typing_frame(typing_log).select("series", "seq", "x1", "score", "accuracy")
    joined = clusters.filter(F.col("cluster").isNotNull()).select("course", "series", "seq", "cluster").join(
        frame, ["series", "seq"]
    )
    pairs = F.array(
        F.struct(F.lit("x1_score").alias("pair"), F.col("x1").alias("x"), F.col("score").alias("y")),
        F.struct(F.lit("accuracy_score").alias("pair"), F.col("accuracy").alias("x"), F.col("score").alias("y")),
        F.struct(F.lit("accuracy_x1").alias("pair"), F.col("accuracy").alias("x"), F.col("x1").alias("y")),
    )
    return joined.select("course", "series", "seq", F.inline(pairs), "cluster")


def log_catalog(log: DataFrame, raw_series_uploads: DataFrame) -> DataFrame:
    """Inventory of every log: owner, course, size, data and dated rows, uploads, seq range.

    ``raw_series_uploads`` holds (series, workbook_id) of every raw sheet row.
    """
    metric_cols = sorted({m for ms in PROFILE_METRICS.values() for m in ms})
    sizes = log.groupBy("series", "learner_id", "course", "profile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_any(metric_cols)).alias("data_rows"),
        F.count("ts").alias("dated_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    uploads = (
        raw_series_uploads.select("series", "workbook_id")
        .distinct()
        .groupBy("series")
        .agg(F.count(F.lit(1)).alias("uploads"))
    )
    return sizes.join(uploads, "series", "left").select(
        "series", "learner_id", "course", "profile", "rows", "data_rows", "dated_rows", "first_seq", "last_seq",
        F.coalesce(F.col("uploads"), F.lit(0).cast("long")).alias("uploads"),
    )


def cross_course_comparison(typing_log: DataFrame, learners: DataFrame) -> DataFrame:
    """Each learner's typing courses side by side on accuracy and score."""
    per_log = typing_log.groupBy("learner_id", "course").agg(
        F.count(F.lit(1)).alias("rows"),
        F.median("accuracy").alias("median_accuracy"),
        exact_mean(F.col("accuracy")).alias("mean_accuracy"),
        F.median(F.col("score").cast("double")).alias("median_score"),
        exact_mean(F.col("score")).alias("mean_score"),
    )
    courses = per_log.groupBy("learner_id").agg(F.count(F.lit(1)).alias("courses"))
    return (
        per_log.join(courses, "learner_id")
        .join(learners.select("learner_id", "handle"), "learner_id", "left")
        .select(
            "learner_id", "handle", "course", "rows", "median_accuracy", "mean_accuracy",
            "median_score", "mean_score", "courses",
        )
    )


def course_leaderboard(typing_log: DataFrame, top: int = 10, rows_back: int = 14) -> DataFrame:
    """Top logs per course by median score over their last ``rows_back`` rows, ties kept.

    ``rank`` with a filter is planned as a ``WindowGroupLimit``: each map
    partition keeps only its own top rows per course before the shuffle.
    """
    medians = (
        recent_stats(typing_log, (rows_back,))
        .filter((F.col("metric") == "score") & F.col("median").isNotNull())
        .withColumn("course", course_of("series"))
    )
    w = Window.partitionBy("course").orderBy(F.desc("median"))
    return (
        medians.withColumn("position", F.rank().over(w).cast("long"))
        .filter(F.col("position") <= top)
        .select("course", "position", "series", learner_of("series").alias("learner_id"),
                F.col("median").alias("median_score"))
    )


def select_features(courses: DataFrame) -> DataFrame:
    """Model inputs of each typing course, chosen from its log format's columns."""
    first = F.when(F.col("profile") == "keystroke", "volume").when(F.col("profile") == "speed", "speed")
    return courses.filter(F.col("profile").isin(*TYPING_PROFILES)).select(
        "course",
        first.alias("feature_1"),
        F.lit("accuracy").alias("feature_2"),
        F.lit("score").alias("target"),
    )
