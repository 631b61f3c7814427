"""Where iterative jobs cut their lineage.

A cluster names a shared folder in ``spark.checkpoint.dir``; it is read from
the session.  Only under a local master, where one machine does everything, may
it be unset; a fresh folder under the system temporary directory is used then.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="progress-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def new_table_path(spark: SparkSession) -> str:
    """A path under the session's checkpoint folder that nothing uses yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"


def write_through(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet under the checkpoint folder.

    The frame read back is a plain file scan: later jobs neither recompute nor
    re-plan what produced it.  Each call writes to a fresh sub-folder of the
    session's checkpoint folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = new_table_path(spark)
    # These tables are written once and read a few times, so small files matter more than quick compression.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was ever written there.

    Any other failure is raised: taken for an empty store, it would let the next
    write replace what is stored.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
