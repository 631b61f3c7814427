"""Declared schemas of the input tables and a validating reader.

Every raw table is read with the schema declared here.  A missing column, or
one whose stored type differs, stops the run before any job is launched, so a
malformed upload never turns into a silently wrong report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SHEET_COLUMNS = [
    T.StructField("workbook_id", T.LongType(), False),
    T.StructField("series", T.StringType(), False),
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "practice_courses": T.StructType(
        [
            T.StructField("course", T.StringType(), False),
            T.StructField("profile", T.StringType(), False),
            T.StructField("seconds", T.LongType(), True),
            T.StructField("title", T.StringType(), True),
        ]
    ),
    "learners": T.StructType(
        [
            T.StructField("learner_id", T.LongType(), False),
            T.StructField("handle", T.StringType(), False),
            T.StructField("display_name", T.StringType(), True),
            T.StructField("joined_at", T.TimestampNTZType(), True),
            T.StructField("tier", T.StringType(), True),
        ]
    ),
    "workbooks": T.StructType(
        [
            T.StructField("workbook_id", T.LongType(), False),
            T.StructField("learner_id", T.LongType(), False),
            T.StructField("file_name", T.StringType(), True),
            T.StructField("uploaded_at", T.TimestampNTZType(), False),
            T.StructField("byte_size", T.LongType(), True),
        ]
    ),
    "study_rows": T.StructType(
        _SHEET_COLUMNS
        + [
            T.StructField("seq", T.LongType(), False),
            T.StructField("date_num", T.DoubleType(), True),
            T.StructField("date_text", T.StringType(), True),
            T.StructField("duration", T.DoubleType(), True),
        ]
    ),
    "speed_rows": T.StructType(
        _SHEET_COLUMNS
        + [
            T.StructField("course", T.StringType(), False),
            T.StructField("seq", T.LongType(), False),
            T.StructField("date_num", T.DoubleType(), True),
            T.StructField("date_text", T.StringType(), True),
            T.StructField("speed", T.DoubleType(), True),
            T.StructField("score", T.DoubleType(), True),
            T.StructField("accuracy_ratio", T.DoubleType(), True),
        ]
    ),
    "keystroke_rows": T.StructType(
        _SHEET_COLUMNS
        + [
            T.StructField("course", T.StringType(), False),
            T.StructField("seq", T.LongType(), False),
            T.StructField("date_num", T.DoubleType(), True),
            T.StructField("date_text", T.StringType(), True),
            T.StructField("correct", T.LongType(), True),
            T.StructField("misses", T.LongType(), True),
            T.StructField("typed_total", T.LongType(), True),
        ]
    ),
}

RAW_SCHEMAS["workbook_files"] = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("learner_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("uploaded_at", T.TimestampNTZType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

RAW_SCHEMAS["archive_files"] = T.StructType([f for f in RAW_SCHEMAS["workbook_files"] if f.name != "file_name"])

#: The three sheet-row tables and the log format each one carries.
ROW_TABLES = {"study_rows": "duration", "speed_rows": "speed", "keystroke_rows": "keystroke"}

#: Metric cells of each sheet-row table, as stored.
ROW_METRICS = {
    "study_rows": ["duration"],
    "speed_rows": ["speed", "score", "accuracy_ratio"],
    "keystroke_rows": ["correct", "misses", "typed_total"],
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order; fail on a missing or mistyped one."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and validate it against its declared schema.

    The Parquet footer is checked against the declaration before any job runs;
    only the declared columns are selected, so extra columns are pruned at the scan.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return check_schema(df, RAW_SCHEMAS[name], name)


@dataclass(frozen=True)
class LogTables:
    """The input tables of one dataset, already validated."""

    courses: DataFrame
    workbooks: DataFrame
    study_rows: DataFrame
    speed_rows: DataFrame
    keystroke_rows: DataFrame
    learners: DataFrame | None = None

    def rows(self, table_name: str) -> DataFrame:
        return {
            "study_rows": self.study_rows,
            "speed_rows": self.speed_rows,
            "keystroke_rows": self.keystroke_rows,
        }[table_name]

    def with_rows(self, **rows: DataFrame) -> "LogTables":
        """The same tables with some sheet-row tables replaced (e.g. one batch of uploads)."""
        return LogTables(
            courses=self.courses,
            workbooks=self.workbooks,
            study_rows=rows.get("study_rows", self.study_rows),
            speed_rows=rows.get("speed_rows", self.speed_rows),
            keystroke_rows=rows.get("keystroke_rows", self.keystroke_rows),
            learners=self.learners,
        )


def load_tables(spark: SparkSession, root: str, with_learners: bool = False) -> LogTables:
    """Read and validate the practice-log tables stored under ``root``."""
    return LogTables(
        courses=read_table(spark, root, "practice_courses"),
        workbooks=read_table(spark, root, "workbooks"),
        study_rows=read_table(spark, root, "study_rows"),
        speed_rows=read_table(spark, root, "speed_rows"),
        keystroke_rows=read_table(spark, root, "keystroke_rows"),
        learners=read_table(spark, root, "learners") if with_learners else None,
    )
