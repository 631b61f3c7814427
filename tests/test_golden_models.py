"""Golden cases of spreads, correlations, histograms, fits, clusters and importances."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import tables
from progress_analytics.operators import logs, relations, reports
from test_golden_logs import keystroke_rows


@pytest.fixture(scope="module")
def typing(spark):
    return logs.typing_log(tables(spark, keystroke=keystroke_rows("short_drill"))).cache()


def test_population_stddev(typing):
    got = {r.metric: r.stddev for r in relations.population_stddev(typing).collect()}
    assert got["volume"] == pytest.approx(33.218552, abs=1e-6)
    assert got["score"] == pytest.approx(564.418285, abs=1e-6)
    assert got["accuracy"] == pytest.approx(6.145030, abs=1e-6)


def test_correlation_matrix(typing):
    got = {(r.metric_a, r.metric_b): r.corr for r in relations.correlation_matrix(typing).collect()}
    assert len(got) == 9
    assert got[("volume", "score")] == pytest.approx(0.909863, abs=1e-6)
    assert got[("score", "volume")] == pytest.approx(0.909863, abs=1e-6)
    assert got[("volume", "accuracy")] == pytest.approx(0.581264, abs=1e-6)
    assert got[("score", "accuracy")] == pytest.approx(0.866440, abs=1e-6)
    assert got[("accuracy", "accuracy")] == pytest.approx(1.0)


def test_histogram(typing):
    got = [(r.bin, r.bin_lo, r.bin_hi, r["count"]) for r in
           relations.histogram_bins(typing).filter("metric = 'volume'").orderBy("bin").collect()]
    assert [c for *_, c in got] == [1, 1, 0, 2, 2]
    assert got[0][1] == 300.0 and got[-1][2] == 400.0


def test_regressions_and_prediction(spark, typing):
    (m,) = relations.multiple_regression(typing).collect()
    assert m.coef_x1 == pytest.approx(10.424383, abs=1e-5)
    assert m.coef_accuracy == pytest.approx(46.826968, abs=1e-5)
    assert m.intercept == pytest.approx(-4411.779197, abs=1e-4)
    assert m.r2 == pytest.approx(0.999952, abs=1e-6)
    (p,) = relations.predict_score(relations.multiple_regression(typing), relations.DEFAULT_SCENARIOS).collect()
    assert p.predicted_score == pytest.approx(6431.893352, abs=1e-4)
    (s,) = relations.simple_regression(typing).collect()
    assert (s.slope, s.intercept, s.r2) == pytest.approx((3.142172, 61.682826, 0.337868), abs=1e-6)


def _typing_from_points(spark, rows):
    df = spark.createDataFrame(rows, "series string, x1 double, score double, accuracy double")
    return df.select(
        "series", F.lit("short_drill").alias("course"), F.lit("keystroke").alias("profile"),
        F.monotonically_increasing_id().alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.col("x1").cast("long").alias("volume"),
        F.lit(None).cast("double").alias("speed"), "score", "accuracy",
    )


def test_collinear_features_take_minimum_norm(spark):
    typing = _typing_from_points(spark, [("a", 1.0, 5.0, 2.0), ("a", 2.0, 10.0, 4.0), ("a", 3.0, 15.0, 6.0)])
    (m,) = relations.multiple_regression(typing).collect()
    assert (m.coef_x1, m.coef_accuracy, m.intercept, m.r2) == pytest.approx((1.0, 2.0, 0.0, 1.0), abs=1e-9)


def test_constant_column(spark):
    typing = _typing_from_points(spark, [("c", 7.0, 1.0, 7.0), ("c", 8.0, 2.0, 7.0), ("c", 9.0, 4.0, 7.0)])
    got = {(r.metric_a, r.metric_b): r.corr for r in relations.correlation_matrix(typing).collect()}
    assert got[("accuracy", "score")] is None and got[("accuracy", "accuracy")] is None
    bins = relations.histogram_bins(typing).filter("metric = 'accuracy'").orderBy("bin").collect()
    assert bins[0].bin_lo == 6.5 and bins[-1].bin_hi == 7.5
    assert [b["count"] for b in bins] == [0, 0, 3, 0, 0]
    (s,) = relations.simple_regression(typing).collect()
    assert (s.slope, s.intercept, s.r2) == (0.0, 8.0, 0.0)


def test_random_fit_matches_numpy(spark):
    rng = random.Random(3)
    rows = [("r", float(rng.randint(100, 500)), 0.0, float(rng.randint(800, 1000)) / 10) for _ in range(200)]
    rows = [(s, x, 7.0 * x + 30 * a + rng.gauss(0, 50), a) for s, x, _, a in rows]
    typing = _typing_from_points(spark, rows)
    (m,) = relations.multiple_regression(typing).collect()
    X = np.array([[1, r[1], r[3]] for r in rows])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert (m.intercept, m.coef_x1, m.coef_accuracy, m.r2) == pytest.approx((beta[0], beta[1], beta[2], r2), rel=1e-7)


def _check_lloyd_fixed_point(points, labels, centroids):
    pts = np.array(points)
    cents = np.array([centroids[c] for c in sorted(centroids)])
    for p, lab in zip(pts, labels):
        d = ((cents - p) ** 2).sum(axis=1)
        assert d[lab] <= d.min() + 1e-6
    for c, cen in centroids.items():
        members = pts[np.array(labels) == c]
        assert np.allclose(members.mean(axis=0), cen, rtol=1e-9, atol=1e-6)


def _exact_tree_gains(X, y, depth=0, max_depth=30):
    gains = np.zeros(X.shape[1])
    if len(y) < 2 or y.max() == y.min() or depth >= max_depth:
        return gains
    best = (0.0, None, None)
    for f in range(X.shape[1]):
        values = np.unique(X[:, f])
        for t in values[:-1]:
            left = X[:, f] <= t
            nl, nr = left.sum(), (~left).sum()
            g = nl * nr / len(y) * (y[left].mean() - y[~left].mean()) ** 2
            if g > best[0] + 1e-12:
                best = (g, f, t)
    if best[1] is None:
        return gains
    g, f, t = best
    gains[f] += g
    left = X[:, f] <= t
    return gains + _exact_tree_gains(X[left], y[left], depth + 1) + _exact_tree_gains(X[~left], y[~left], depth + 1)


def test_correlations_stay_within_one(spark):
    rng = random.Random(12)
    rows = []
    for k in range(200):
        low = rng.random() * 1e6
        rows += [(f"{k}/drill", "drill", "speed", i, low + i * 0.1, (low + i * 0.1) * 3, 97.3 + i / 7) for i in range(3)]
    log = spark.createDataFrame(rows, "series string, course string, profile string, seq long, speed double, score double, accuracy double")
    log = log.selectExpr("*", "cast(null as bigint) volume", "cast(null as double) duration", "cast(null as timestamp_ntz) ts", "1L learner_id")
    cells = relations.correlation_matrix(log).collect()
    assert len(cells) == 1800
    assert all(-1 <= c["corr"] <= 1 for c in cells)
    assert all(c["corr"] == 1 for c in cells if c.metric_a == c.metric_b)


def test_relationship_report_has_every_item(typing):
    rows = sorted(reports.relationship_report(typing, (600.0, 98.0)).collect(), key=lambda r: r.ordinal)
    assert [r.ordinal for r in rows] == list(range(1, 19))
    names = ["volume", "score", "accuracy"]
    corr = {(r.metric_a, r.metric_b): r.corr for r in relations.correlation_matrix(typing).collect()}
    spread = {r.metric: r.stddev for r in relations.population_stddev(typing).collect()}
    expected = [("correlation", a, b, corr[a, b]) for a in names for b in names]
    expected += [("stddev", m, None, spread[m]) for m in names]
    expected += [("regression", "volume", "score", 10.424383), ("regression", "accuracy", "score", 46.826968)]
    expected += [("regression", "r2", None, 0.999952), ("simple_regression", "accuracy", "volume", 3.142172)]
    expected += [("simple_regression", "r2", None, 0.337868), ("prediction", "predicted_score", None, 6431.893352)]
    for row, (section, a, b, value) in zip(rows, expected, strict=True):
        assert (row.section, row.term_a, row.term_b) == (section, a, b)
        assert row.value == pytest.approx(value, abs=1e-4)


def test_relationship_report_of_a_log_without_values(spark):
    typing = _typing_from_points(spark, [("e", None, None, None), ("one", 3.0, 4.0, 5.0)])
    rows = {(r.series, r.ordinal): r.value for r in reports.relationship_report(typing, (600.0, 98.0)).collect()}
    assert len(rows) == 36 and all(rows["e", i] is None for i in range(1, 19))
    assert rows["one", 1] is None and rows["one", 10] == 0 and rows["one", 18] == 4.0


def _short_logs(rng, groups):
    """Logs of few rows, each with a value typed tenfold."""
    rows = []
    for g in range(groups):
        n = rng.randint(1, 40)
        for i in range(n):
            a, b = rng.randint(3, 9) * (10 if i == 1 else 1), rng.randint(90, 99)
            rows.append((f"g{g}", float(a), float(b), float(a * 3 + (100 - b) * rng.randint(0, 6))))
    return rows
