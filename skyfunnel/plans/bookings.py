"""Booking confirmation jobs: de-duplication and airline totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.operators import prepare
from skyfunnel.operators.report import airline_totals
from skyfunnel.plans.common import DEFAULT
from skyfunnel.sources import read_bookings, read_settings, read_tracking


def dedupe_bookings(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One airline's distinct priced booking firings since the start day."""
    return prepare.dedupe_bookings(read_bookings(spark, base), cfg).select(
        "book_ts", "visitor", "booking_id", "booked_route", "passengers", "price", "conversions"
    )


def airline_booking_totals(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct booking ids per airline since the totals start, all airlines at once."""
    return airline_totals(read_bookings(spark, base), cfg.booking_totals_start)


def booking_tracking_check(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct booking ids of one airline since the totals start: is tracking installed?"""
    return airline_totals(read_bookings(spark, base), cfg.booking_totals_start, cfg.airline)


def tracking_installation_status(spark: SparkSession, base: str) -> DataFrame:
    """For every configured airline: does its site send events, do confirmations arrive?

    The settings table holds one row per configured airline, so it is
    broadcast into the scans of both raw tables.
    """
    st = F.broadcast(read_settings(spark, base).select("airline_code", "totals_start"))
    ev = read_tracking(spark, base).select(F.upper("airline_code").alias("a"), F.col("__createdat").cast("date").alias("d"))
    events = (
        ev.join(st, (ev["a"] == st["airline_code"]) & (ev["d"] >= st["totals_start"]))
        .groupBy("airline_code")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    bk = read_bookings(spark, base).select(
        F.upper("airlineiatacode").alias("a"), F.col("__createdat").alias("t"), "farenetconfirmationid"
    )
    books = (
        bk.join(st, (bk["a"] == st["airline_code"]) & (bk["t"] >= st["totals_start"].cast("timestamp_ntz")))
        .groupBy("airline_code")
        .agg(
            F.count(F.lit(1)).alias("booking_rows"),
            F.count_distinct("farenetconfirmationid").alias("booking_ids"),
        )
    )
    out = (
        read_settings(spark, base)
        .select("airline_code")
        .join(events, "airline_code", "left")
        .join(books, "airline_code", "left")
        .select(
            F.col("airline_code").alias("airline"),
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
            F.coalesce("booking_rows", F.lit(0)).cast("long").alias("booking_rows"),
            F.coalesce("booking_ids", F.lit(0)).cast("long").alias("booking_ids"),
        )
    )
    status = (
        F.when(F.col("booking_ids") > 0, "installed")
        .when(F.col("booking_rows") > 0, "ids_missing")
        .when(F.col("events") > 0, "no_bookings")
        .otherwise("silent")
    )
    return out.withColumn("status", status)
