"""Session helpers: where intermediate results may be written."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: So many wide rows can be sorted or grouped by one task in a few hundred megabytes.
ROWS_PER_TASK = 250_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh temporary
    folder is used; on a cluster the setting is required, because executors
    must all see the folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyfunnel-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc._jsc.sc().getCheckpointDir().get()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def kept_rows(df: DataFrame) -> DataFrame:
    """``df``, computed once and held as Parquet files below the checkpoint folder.

    For wide rows that are read several times: the files are compressed, and a reader takes only the columns it needs.
    """
    path = run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(table: DataFrame) -> int:
    """How many tasks should share work on ``table`` for a task's memory not to grow with it.

    Meant for tables as they are stored: their rows are counted from the files' own statistics.
    """
    return max(1, math.ceil(table.count() / ROWS_PER_TASK))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for the outputs of one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/skyfunnel-runs/{name}-{uuid.uuid4().hex[:12]}"
