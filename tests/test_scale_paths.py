"""The chunked paths that keep one long log from landing in one task give the
same answers as plain per-series windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle_compare import data_dir
from progress_analytics.functions.dates import parse_text_date
from progress_analytics.operators import logs, periods, recency
from progress_analytics.plans.checkpoints import write_through
from progress_analytics.sources import load_tables
from progress_analytics.sources.current import latest_rows


@pytest.fixture(scope="module")
def log(spark):
    return logs.canonical_log(load_tables(spark, data_dir("odd"))).cache()


def test_positions_ignore_chunking(spark, log):
    a = recency.entry_positions(log.select("series", "seq"), 7)
    w = Window.partitionBy("series").orderBy("seq")
    b = log.select("series", "seq", (F.row_number().over(w) - 1).cast("long").alias("pos"),
                   F.count(F.lit(1)).over(Window.partitionBy("series")).alias("rows"))
    assert a.select("series", "seq", "pos", "rows").exceptAll(b).count() == 0
    assert a.count() == b.count()


def test_moving_average_ignores_chunking(log):
    typing = log.filter(F.col("profile").isin("keystroke", "speed"))
    a = recency.moving_average(typing, chunk_rows=31)
    b = recency.moving_average(typing, chunk_rows=1 << 20)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backdated_rows_ignore_chunking(log):
    a = recency.backdated_rows(log, chunk_rows=3)
    b = recency.backdated_rows(log, chunk_rows=1 << 20)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_anchors_ignore_chunking(log):
    a = recency.timeline_anchors(log, chunk_rows=2)
    b = recency.timeline_anchors(log, chunk_rows=1 << 20)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_ignore_input_partitioning(spark, log):
    shuffled = log.repartition(13, F.rand(seed=1))
    a = recency.latest_rank(log)
    b = recency.latest_rank(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ranks_ignore_chunking(log):
    a, b = recency.latest_rank(log, chunk_rows=3), recency.latest_rank(log)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def uneven_log(spark):
    """Ten logs of 1 to 91 rows, some values missing."""
    rows = spark.range(1000).select(
        F.concat(F.col("id") % 10, F.lit("/drill")).alias("series"),
        F.when(F.col("id") % 10 < 5, "keystroke").otherwise("speed").alias("profile"),
        F.floor(F.col("id") / 10).alias("seq"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("double").alias("duration"),
        (F.col("id") * 7 % 31).alias("volume"),
        (F.col("id") * 5 % 37 / 4).alias("speed"),
        F.when(F.col("id") % 3 > 0, F.col("id") * 11 % 41 / 2).alias("score"),
        F.when(F.col("id") % 10 != 7, F.col("id") * 13 % 43 / 8).alias("accuracy"),
    )
    return write_through(rows.where(F.col("seq") <= F.split("series", "/")[0].cast("int") * 10))


def test_overall_stats_send_each_log_row_once(uneven_log):
    """A row's metrics become rows of their own only after they are summarised."""
    plan = recency.overall_stats(uneven_log)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "Generate" in above and "Generate" not in below


def test_overall_stats_ignore_the_length_of_logs(uneven_log):
    def rounded(stats):
        return {(r.series, r.metric): [v if v is None else round(v, 9) for v in r[2:]] for r in stats.collect()}

    whole = rounded(recency.overall_stats(uneven_log))
    assert len(whole) == 30 and rounded(recency.overall_stats(uneven_log, long_log=50)) == whole


def test_log_reads_each_uploaded_table_once(spark):
    """Sheet rows are stored once; what follows reads only the stored ones."""
    root = data_dir("sf0.001")
    log = logs.canonical_log(load_tables(spark, root))
    tables = {path.rsplit("/", 1)[-1] for path in log.inputFiles() if root in path}
    assert tables <= {"practice_courses.parquet"}


def test_current_rows_are_dealt_out_once(spark):
    """Only rows with several versions are matched with upload times, and the result is a stored table."""
    root = data_dir("sf0.001")
    tables = load_tables(spark, root)
    assert not [path for path in latest_rows(tables.speed_rows, tables.workbooks).inputFiles() if root in path]


def test_period_statistics_send_each_log_row_once(log, capsys):
    """Metrics become rows of their own after they are summarised, not before the shuffle."""
    periods.weekly_stats(log, fill=False).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "metric" not in plan.split("RepartitionByExpression")[1]


def test_text_dates_are_read_by_one_pattern(spark):
    texts = ["2024-01-05", " 2024/1/5\u3000", "2024-1/5", "2024-02-30", "5/1/2024", "", None]
    date = parse_text_date("text").cast("string")
    found = [row[0] for row in spark.createDataFrame([(t,) for t in texts], "text string").select(date).collect()]
    assert found == ["2024-01-05 00:00:00"] * 2 + [None] * 5
    assert str(date).count("regexp") == 1


def test_stored_tables_are_small(spark):
    assert all(path.endswith(".zstd.parquet") for path in write_through(spark.range(9)).inputFiles())
