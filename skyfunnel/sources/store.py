"""A lasting store of day-partitioned tables whose jobs do only the work that changed sources call for.

Each step of a job keeps a record of what its output was made from: one print (row count and checksum) per part of the
source. A rerun compares the prints and redoes the parts that differ. Parts are marked as open before their output is
touched and closed afterwards, so a run that stops midway is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.session import kept_rows

RECORD = "part string, print string"
OPEN = "open"


def stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; without rows if it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def prints(df: DataFrame, part: Column) -> dict[str, str]:
    """Row count and checksum of the rows in each part, such as a day. Row order doesn't matter, repeats do."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    text = F.concat_ws(" ", F.count("*"), checksum).alias("print")
    return {r.part: r.print for r in df.groupBy(part.cast("string").alias("part")).agg(text).collect()}


def replace_parts(df: DataFrame, path: str, keys: tuple[str, ...], parts: Column) -> None:
    """Replace those parts of the table at ``path`` for which ``parts`` holds by the rows of ``df``, which lie in them.

    The table is partitioned by ``keys``. A stored part that has no rows any more is overwritten with none.
    """
    rows = kept_rows(df)
    (
        rows.hint("rebalance", *keys)  # splits a large part over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    filled = {tuple(r) for r in rows.select(*keys).distinct().collect()}
    held = stored_rows(df.sparkSession, path, df.schema).where(parts).select(*keys).distinct()
    for values in {tuple(r) for r in held.collect()} - filled:
        folder = "/".join(f"{k}={v}" for k, v in zip(keys, values, strict=True))
        rows.where("false").drop(*keys).write.mode("overwrite").parquet(f"{path}/{folder}")


def step(spark: SparkSession, record: str, wanted: dict[str, str], work: Callable[[list[str]], None]) -> None:
    """Run ``work`` for the parts whose print differs from the one in ``record``; parts that are gone count too."""
    done = {r.part: r.print for r in stored_rows(spark, record, RECORD).collect()}
    changed = sorted(part for part in done | wanted if done.get(part) != wanted.get(part))
    if not changed:
        return

    def write(state: dict[str, str]) -> None:
        spark.createDataFrame(sorted(state.items()), RECORD).coalesce(1).write.mode("overwrite").parquet(record)

    write(done | dict.fromkeys(changed, OPEN))
    work(changed)
    write(wanted)
