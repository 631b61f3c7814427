"""The store of the canonical log: stopped runs, repeated batches and failed reads lose nothing."""

import pytest
from progress_analytics.plans.checkpoints import new_table_path, read_or_empty

FIRST = [(1, "1/study_hours", 2, 45000.0, None, 1.0), (1, "1/study_hours", 3, 45001.0, None, None),
         (1, "2/study_hours", 2, 45000.0, None, 5.0)]
#: Corrects a row, and adds data after a row that held only a date.
SECOND = [(2, "1/study_hours", 2, 45000.0, None, 3.0), (2, "1/study_hours", 4, 45002.0, None, 2.0)]
SPEED = [(2, "1/speed_game", "speed_game", 2, 45000.0, None, 3.5, 900.0, 0.9)]


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_a_missing_folder_counts_as_empty(spark):
    path = new_table_path(spark)
    assert read_or_empty(spark, path, "a long").count() == 0
    spark.createDataFrame([("not a Parquet file",)], "text string").write.text(path)
    with pytest.raises(Exception):
        read_or_empty(spark, path, "a long").count()
