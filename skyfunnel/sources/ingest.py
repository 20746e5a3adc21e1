"""Batch ingest of the raw tables into typed, day-partitioned tables.

A rerun, or a restart after a stop, leaves the same table: every write
replaces exactly the day partitions present in its input (dynamic partition
overwrite), and Spark's commit protocol swaps partitions in only when the
job commits, so a stopped run leaves the previous partitions in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfunnel.functions import cleaning as C
from skyfunnel.functions.payload import parsed_payload, payload_ok
from skyfunnel.operators.prepare import typed_events
from skyfunnel.session import checkpointed

TRACKING_COLUMNS = (
    "event_ts",
    "event_date",
    "airline",
    "module",
    "action",
    "payload_ok",
    "page_type",
    "site_edition",
    "device_raw",
    "visitor",
    "url_raw",
    "route_raw",
    "fare_raw",
)

BOOKING_COLUMNS = (
    "book_ts",
    "book_date",
    "airline",
    "visitor",
    "booking_id",
    "dep",
    "arr",
    "booked_route",
    "passengers",
    "price",
    "valid",
)


def typed_tracking(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed tracking rows: one per raw row, payload values as text, ``payload_ok``."""
    return typed_events(raw, keep=keep).select(*TRACKING_COLUMNS, *keep)


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, whose payload is not a strict JSON object (NULL included).

    ``event_date`` is added as the partition column of the quarantine folder.
    """
    parsed = "__parsed"
    df = raw.select("*", F.explode(F.array(parsed_payload("variables", ()))).alias(parsed))
    bad = df.where(~payload_ok("variables", F.col(parsed)))
    return bad.select(*raw.columns, F.col("__createdat").cast("date").alias("event_date"))


def typed_bookings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed booking rows with upper-cased codes, the booked route and a ``valid`` flag."""
    df = raw.select(
        F.col("__createdat").alias("book_ts"),
        F.col("__createdat").cast("date").alias("book_date"),
        F.upper("airlineiatacode").alias("airline"),
        F.col("emcid").alias("visitor"),
        F.col("farenetconfirmationid").alias("booking_id"),
        F.upper("departureairportiatacode").alias("dep"),
        F.upper("arrivalairportiatacode").alias("arr"),
        F.col("passengercount").alias("passengers"),
        F.col("totalpriceusd").alias("price"),
        *keep,
    )
    return df.withColumns(
        {
            "booked_route": F.concat("dep", F.lit(">"), "arr"),
            "valid": F.col("booking_id").isNotNull() & C.known_visitor("visitor") & F.col("price").isNotNull(),
        }
    ).select(*BOOKING_COLUMNS, *keep)


def replace_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it contains."""
    (
        df.hint("rebalance", partition_col)  # splits a large day over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def replace_days(df: DataFrame, path: str, day_col: str, first: dt.date, end: dt.date) -> None:
    """Replace the days from ``first`` up to, not including, ``end`` in the table at ``path`` by those rows of ``df``.

    A stored day that has no rows any more is overwritten with none.
    """
    in_range = F.col(day_col).between(F.lit(first), F.lit(end - dt.timedelta(days=1)))
    rows = checkpointed(df.where(in_range))
    replace_partitions(rows, path, day_col)
    days = {r[0] for r in rows.select(day_col).distinct().collect()}
    stored = df.sparkSession.read.schema(df.schema).parquet(path).where(in_range).select(day_col).distinct()
    for day in {r[0] for r in stored.collect()} - days:
        rows.where("false").drop(day_col).write.mode("overwrite").parquet(f"{path}/{day_col}={day}")


def ingest_tracking(raw: DataFrame, table: str, quarantine: str) -> None:
    """Write the typed tracking table and the quarantine folder of malformed payloads."""
    replace_partitions(typed_tracking(raw), table, "event_date")
    replace_partitions(quarantined(raw), quarantine, "event_date")


def ingest_bookings(raw: DataFrame, table: str) -> None:
    replace_partitions(typed_bookings(raw), table, "book_date")
