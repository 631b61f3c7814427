"""How the typing metrics relate: spread, correlation, histograms and linear fits.

For keystroke logs the first metric ``x1`` is volume (correct keys), for speed
logs it is speed; the other two are score and accuracy.  All fits are closed
forms over mergeable moments (counts, means, population (co)variances), so
each model is one partial aggregation, whether a group holds ten rows or a
third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progress_analytics.operators.logs import long_metrics, x1_column, x1_name
from progress_analytics.operators.periods import metric_cells

TYPING_METRICS = ("x1", "score", "accuracy")

#: What-if point of the score model: x1 600, accuracy 98.
DEFAULT_SCENARIOS = [(600.0, 98.0)]

#: Relative determinant below which two features count as collinear.
COLLINEAR_TOL = 1e-12


def typing_frame(typing_log: DataFrame) -> DataFrame:
    """Typing rows with generic columns x1, score, accuracy and the x1 name."""
    return typing_log.select(
        "series",
        "course",
        "profile",
        "seq",
        x1_name().alias("x1_name"),
        x1_column().alias("x1"),
        F.col("score").cast("double").alias("score"),
        F.col("accuracy").cast("double").alias("accuracy"),
    )


def typing_moments(typing_log: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """One record per group from which spreads, correlations and both fits follow.

    ``n_<metric>`` and ``var_<metric>`` use a metric's own values; columns that
    end in a pair, such as ``sxy_x1_score``, rows that have both; those that end
    in ``_all`` rows that have all three.  Counts, means and sums of squared
    deviations can be merged, so a group of any size is combined before the shuffle.
    """
    frame = typing_frame(typing_log)
    aggs = [F.first("x1_name").alias("x1_name")]
    for metric in TYPING_METRICS:
        aggs += [F.count(metric).alias(f"n_{metric}"), F.var_pop(metric).alias(f"var_{metric}")]
    for a, b in combinations(TYPING_METRICS, 2):
        # In these functions the dependent column stands first.
        for name in ("count", "sxy", "sxx", "syy", "avgx", "avgy"):
            aggs.append(getattr(F, f"regr_{name}")(F.col(b), F.col(a)).alias(f"{name}_{a}_{b}"))
    complete = F.col("x1").isNotNull() & F.col("score").isNotNull() & F.col("accuracy").isNotNull()
    x1, accuracy, score = (F.when(complete, F.col(c)) for c in ("x1", "accuracy", "score"))
    aggs += [F.count(score).alias("n_all"), F.var_pop(score).alias("var_score_all")]
    aggs += [F.avg(c).alias(f"avg_{n}_all") for n, c in (("x1", x1), ("accuracy", accuracy), ("score", score))]
    aggs += [F.var_pop(x1).alias("var_x1_all"), F.var_pop(accuracy).alias("var_accuracy_all")]
    aggs += [F.covar_pop(x1, accuracy).alias("cov_x1_accuracy_all")]
    aggs += [F.covar_pop(c, score).alias(f"cov_{n}_score_all") for n, c in (("x1", x1), ("accuracy", accuracy))]
    return frame.groupBy(*keys).agg(*aggs)


def _metric_name(metric: str) -> Column:
    return F.col("x1_name") if metric == "x1" else F.lit(metric)


def population_stddev(typing_log: DataFrame) -> DataFrame:
    """Standard deviation with divisor n of each metric per series; 0 for one value."""
    return (
        long_metrics(typing_log)
        .groupBy("series", "metric")
        .agg(F.stddev_pop("value").alias("stddev"), F.count("value").alias("n"))
    )


def correlation(a: str, b: str) -> tuple[Column, Column]:
    """Pearson correlation of two metrics, and the rows it uses, from :func:`typing_moments`.

    Null for fewer than two rows or a constant side.
    """
    if a == b:
        n = F.col(f"n_{a}")
        return F.when((n >= 2) & (F.col(f"var_{a}") > 0), F.lit(1.0)), n
    pair = "_".join(sorted((a, b), key=TYPING_METRICS.index))
    n, spread = F.col(f"count_{pair}"), F.sqrt(F.col(f"sxx_{pair}") * F.col(f"syy_{pair}"))
    # Rounding must not carry a value beyond 1.
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"sxy_{pair}") / spread))
    return F.when((n >= 2) & (spread > 0), value), n


def correlation_matrix(typing_log: DataFrame) -> DataFrame:
    """All nine ordered Pearson correlations of x1, score and accuracy per series.

    Each pair uses the rows where both values exist; constant sides give null.
    """
    cells = []
    for a, b in product(TYPING_METRICS, repeat=2):
        corr, n = correlation(a, b)
        names = _metric_name(a).alias("metric_a"), _metric_name(b).alias("metric_b")
        cells.append(F.struct(*names, corr.alias("corr"), n.cast("long").alias("n")))
    return typing_moments(typing_log).select("series", F.inline(F.array(*cells)))


def histogram_bins(typing_log: DataFrame, bins: int = 5) -> DataFrame:
    """Equal-width bins between each metric's min and max, empty bins included.

    Every log row keeps its metrics together and is sent at most once, to the
    ranges of its log; rows are counted per bin before they are combined.
    """
    cells = metric_cells(typing_log)
    wide = typing_log.select("series", *[value.alias(metric) for metric, value in cells.items()])
    ends = wide.groupBy("series").agg(*[F.struct(F.min(m).alias("min"), F.max(m).alias("max")).alias(m) for m in cells])
    ranges = ends.select("series", *[_widened(F.col(m)["min"], F.col(m)["max"]).alias(f"{m}_range") for m in cells])

    def edge(limits: Column, i: int) -> Column:
        return limits["lo"] + F.lit(float(i)) * ((limits["hi"] - limits["lo"]) / F.lit(float(bins)))

    # Values from each inner edge upwards; a bin holds those of its lower edge without those of its upper one.
    counts = wide.join(ranges, "series").groupBy("series").agg(
        *[F.max(f"{m}_range").alias(f"{m}_range") for m in cells],
        *[F.count(m).alias(f"{m}_0") for m in cells],
        *[F.count_if(F.col(m) >= edge(F.col(f"{m}_range"), i)).alias(f"{m}_{i}") for m in cells for i in range(1, bins)],
    )

    def metric_bins(metric: str) -> Column:
        limits, above = F.col(f"{metric}_range"), [F.col(f"{metric}_{i}") for i in range(bins)] + [F.lit(0)]
        found = [
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(i).cast("long").alias("bin"),
                edge(limits, i - 1).alias("bin_lo"),
                edge(limits, i).alias("bin_hi"),
                (above[i - 1] - above[i]).cast("long").alias("count"),
            )
            for i in range(1, bins + 1)
        ]
        return F.when(above[0] > 0, F.array(*found))

    present = F.filter(F.array(*map(metric_bins, cells)), lambda found: found.isNotNull())
    return counts.select("series", F.inline(F.flatten(present)))


def _widened(low: Column, high: Column) -> Column:
    """The range of a histogram; a single value gets a range of width 1 around it."""
    half = F.when(low == high, 0.5).otherwise(0.0)
    return F.struct((low - half).alias("lo"), (high + half).alias("hi"))


def _two_feature_ols(
    n: Column, my: Column, m1: Column, m2: Column,
    s11: Column, s22: Column, s12: Column, c1: Column, c2: Column, vy: Column,
) -> tuple[Column, Column, Column, Column]:
    """Least squares of y on two features from population moments.

    Returns (b1, b2, intercept, r2).  Collinear or constant features take the
    minimum-norm solution S c / trace(S)^2; r2 is 1 when y is constant.
    """
    det = s11 * s22 - s12 * s12
    regular = det > F.lit(COLLINEAR_TOL) * s11 * s22
    trace2 = (s11 + s22) * (s11 + s22)
    b1 = F.when(regular, (s22 * c1 - s12 * c2) / det).otherwise(
        F.when(trace2 > 0, (s11 * c1 + s12 * c2) / trace2).otherwise(F.lit(0.0))
    )
    b2 = F.when(regular, (s11 * c2 - s12 * c1) / det).otherwise(
        F.when(trace2 > 0, (s12 * c1 + s22 * c2) / trace2).otherwise(F.lit(0.0))
    )
    intercept = my - b1 * m1 - b2 * m2
    resid = vy - 2 * (b1 * c1 + b2 * c2) + (b1 * b1 * s11 + 2 * b1 * b2 * s12 + b2 * b2 * s22)
    r2 = F.when(vy <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), 1 - F.greatest(resid, F.lit(0.0)) / vy))
    has = n > 0
    return (
        F.when(has, b1),
        F.when(has, b2),
        F.when(has, intercept),
        F.when(has, r2),
    )


def score_model() -> dict[str, Column]:
    """Least squares of score on x1 and accuracy, from :func:`typing_moments`."""
    moments = ["n_all", "avg_score_all", "avg_x1_all", "avg_accuracy_all", "var_x1_all", "var_accuracy_all"]
    moments += ["cov_x1_accuracy_all", "cov_x1_score_all", "cov_accuracy_score_all", "var_score_all"]
    return dict(zip(("coef_x1", "coef_accuracy", "intercept", "r2"), _two_feature_ols(*map(F.col, moments)), strict=True))


def x1_model() -> dict[str, Column]:
    """Least squares of x1 on accuracy, from :func:`typing_moments`; no slope where accuracy is constant."""
    # In the pair's moments x1 is x and accuracy is y.
    n, cross = F.col("count_x1_accuracy"), F.col("sxy_x1_accuracy")
    x1_spread, accuracy_spread = F.col("sxx_x1_accuracy"), F.col("syy_x1_accuracy")
    varying = accuracy_spread > 0
    slope = F.when(varying, cross / accuracy_spread).otherwise(F.lit(0.0))
    r2 = F.when(
        varying & (x1_spread > 0), F.least(F.lit(1.0), cross * cross / (accuracy_spread * x1_spread))
    ).otherwise(F.when(x1_spread > 0, F.lit(0.0)).otherwise(F.lit(1.0)))
    intercept = F.col("avgx_x1_accuracy") - slope * F.col("avgy_x1_accuracy")
    return {name: F.when(n > 0, value) for name, value in (("slope", slope), ("intercept", intercept), ("r2", r2))}


def _columns(model: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in model.items()]


def multiple_regression(typing_log: DataFrame) -> DataFrame:
    """Score on x1 and accuracy by least squares with intercept, per series."""
    moments = typing_moments(typing_log, ["series", "course"])
    return moments.select("series", "course", F.col("n_all").alias("n"), *_columns(score_model()))


def course_regression(typing_log: DataFrame) -> DataFrame:
    """One pooled score model per course, every learner's rows together."""
    moments = typing_moments(typing_log, ["course"])
    return moments.select("course", F.col("n_all").alias("n"), *_columns(score_model()))


def simple_regression(typing_log: DataFrame) -> DataFrame:
    """x1 on accuracy alone per series: slope, intercept and in-sample r2."""
    moments = typing_moments(typing_log)
    return moments.select("series", F.col("count_x1_accuracy").cast("long").alias("n"), *_columns(x1_model()))


def predict_score(models: DataFrame, scenarios: Sequence[tuple[float, float]] = DEFAULT_SCENARIOS) -> DataFrame:
    """Score predicted by each fitted model at each what-if point (x1, accuracy).

    The points are a short parameter list; they are expanded next to every
    model row as literals, so no join or shuffle is needed.
    """
    fitted = models.filter(F.col("coef_x1").isNotNull())
    points = F.array(
        *[F.struct(F.lit(float(x1)).alias("x1"), F.lit(float(acc)).alias("accuracy")) for x1, acc in scenarios]
    )
    return fitted.select("series", "intercept", "coef_x1", "coef_accuracy", F.inline(points)).select(
        "series",
        "x1",
        "accuracy",
        (F.col("intercept") + F.col("coef_x1") * F.col("x1") + F.col("coef_accuracy") * F.col("accuracy")).alias(
            "predicted_score"
        ),
    )


def model_fit_by_log(typing_log: DataFrame, course_models: DataFrame) -> DataFrame:
    """In-sample r2 of each course's pooled model on each series of that course.

    The model table holds one row per course of the fixed catalog, so it is broadcast.
    """
    frame = typing_frame(typing_log)
    complete = F.col("x1").isNotNull() & F.col("score").isNotNull() & F.col("accuracy").isNotNull()
    models = F.broadcast(
        course_models.select(
            "course", F.col("coef_x1").alias("_b1"), F.col("coef_accuracy").alias("_b2"), F.col("intercept").alias("_b0")
        )
    )
    pred = F.col("_b0") + F.col("_b1") * F.col("x1") + F.col("_b2") * F.col("accuracy")
    scored = frame.join(models, "course", "left").withColumn("_y", F.when(complete, F.col("score")))
    resid = F.col("_y") - pred
    m = scored.groupBy("series", "course").agg(
        F.count("_y").alias("n"),
        F.sum(resid * resid).alias("_ssres"),
        (F.var_pop("_y") * F.count("_y")).alias("_sstot"),
        F.max(F.col("_b1").isNotNull().cast("int")).alias("_fitted"),
    )
    r2 = F.when((F.col("n") == 0) | (F.col("_fitted") != 1) | F.col("_ssres").isNull(), F.lit(None)).otherwise(
        F.when(
            F.col("_sstot") == 0, F.when(F.col("_ssres") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        ).otherwise(1 - F.col("_ssres") / F.col("_sstot"))
    )
    return m.select("series", "course", "n", r2.cast("double").alias("r2"))


def approx_score_quantiles(
    typing_log: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate score percentiles per course from a mergeable sketch; n exact."""
    q = typing_log.filter(F.col("score").isNotNull()).groupBy("course").agg(
        F.percentile_approx(F.col("score").cast("double"), list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("q"), F.col("_v").alias("approx_value"))
    return q.select("course", F.inline(pairs), "n").select("course", "q", "approx_value", "n")
