"""Loading newly delivered files into lasting day-partitioned tables, each file once.

A file is known by its rows (their number and checksums), so it may be delivered again under any name. The rows of each file have
a partition of their own within their day: earlier files of the day stay as they are, and a load that was stopped
is repeated over its own partitions. Only then is the file put on record as loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.session import checkpointed
from skyfunnel.sources.ingest import quarantined, typed_bookings, typed_tracking
from skyfunnel.sources.store import stored_rows
from skyfunnel.sources.tables import BOOKING_SCHEMA, BOOKINGS, TRACKING, TRACKING_SCHEMA

RECORD = "load string"


def _written(rows: DataFrame, path: str, day: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day, "load").parquet(path)


def load_arrivals(spark: SparkSession, files: list[str], store: str, table: str) -> DataFrame:
    """Add the rows of ``files`` (Parquet files or folders of them) to ``table`` below ``store``; rows of files loaded before stay out.

    ``table`` is 'tracking_events' or 'booking_confirmations'. Events keep a row whatever their payload; those with an
    unusable one are also put into the quarantine as they came. Returns ``row_date``, ``delivered`` (rows in the
    files), ``loaded`` (rows added) and ``stored`` (that day's rows in the table afterwards) for each day in the files.
    """
    schema = {TRACKING: TRACKING_SCHEMA, BOOKINGS: BOOKING_SCHEMA}[table]
    day = {TRACKING: "event_date", BOOKINGS: "book_date"}[table]
    raw = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*files).select("*", F.col("_metadata.file_path").alias("file"))

    sums = [F.sum(F.xxhash64(F.lit(seed), *schema.names).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    days = checkpointed(raw.groupBy("file", F.col("__createdat").cast("date").alias("row_date")).agg(F.count("*").alias("rows"), *sums))
    prints = days.groupBy("file").agg(F.concat_ws("_", F.sum("rows"), F.sum("sum_1"), F.sum("sum_2")).alias("load"))
    known = stored_rows(spark, f"{store}/loaded/{table}", RECORD)
    new = checkpointed(prints.groupBy("load").agg(F.min("file").alias("file")).join(known, "load", "left_anti"))

    rows = raw.join(F.broadcast(new), "file").drop("file")  # one row per file of the given list, so the rows stay where they are read
    if table == TRACKING:
        _written(typed_tracking(rows, keep=("load",)), f"{store}/{table}", day)
        _written(quarantined(rows), f"{store}/quarantine", day)
    else:
        _written(typed_bookings(rows, keep=("load",)), f"{store}/{table}", day)
    new.select("load").coalesce(1).write.mode("append").parquet(f"{store}/loaded/{table}")

    added = days.join(new.select("file", F.lit(True).alias("new")), "file", "left").groupBy("row_date")
    counts = added.agg(F.sum("rows").alias("delivered"), F.coalesce(F.sum(F.when(F.col("new"), F.col("rows"))), F.lit(0)).cast("long").alias("loaded"))
    held = stored_rows(spark, f"{store}/{table}", f"{day} date").groupBy(F.col(day).alias("held_date")).agg(F.count("*").alias("stored"))
    found = counts.join(held, F.col("row_date").eqNullSafe(F.col("held_date")), "left")
    return checkpointed(found.select("row_date", "delivered", "loaded", "stored"))
