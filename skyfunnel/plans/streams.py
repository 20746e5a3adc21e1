"""Streaming jobs run over the tables' folder until they have caught up.

Each job reads the raw table as a file stream (its Parquet file, or the
Parquet files in its folder), processes everything available, stops, and returns the stored
result. Checkpoints and outputs live in the folder ``out``; starting the
same job again with that folder resumes where it stopped and reads only what
has arrived since. Without it, a new folder below the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.plans.common import DEFAULT
from skyfunnel.session import run_folder
from skyfunnel.sources.ingest import TRACKING_COLUMNS
from skyfunnel.sources.tables import BOOKING_SCHEMA, BOOKINGS, TRACKING, TRACKING_SCHEMA
from skyfunnel.streaming import jobs as S


def _events(spark, base):
    return S.table_stream(spark, base, TRACKING, TRACKING_SCHEMA)


def _bookings(spark, base):
    return S.table_stream(spark, base, BOOKINGS, BOOKING_SCHEMA)


def stream_tracking_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Arriving tracking rows appended to the typed table; malformed payloads quarantined."""
    out = out or run_folder(spark, "stream_tracking_ingest")
    S.run_until_caught_up(*S.stream_ingest_tracking(_events(spark, base), f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(*TRACKING_COLUMNS)


def stream_booking_dedupe(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Distinct priced booking firings of one airline, each emitted once."""
    out = out or run_folder(spark, "stream_booking_dedupe")
    S.run_until_caught_up(S.stream_dedupe_bookings(_bookings(spark, base), cfg, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_passive_funnel(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Daily passive funnel kept current as tracking rows arrive."""
    out = out or run_folder(spark, "stream_passive_funnel")
    S.run_until_caught_up(S.stream_passive_funnel(_events(spark, base), cfg, f"{out}/increments", f"{out}/published", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/published").select(*S.PASSIVE_KEYS, "impressions", "pageviews")


def stream_payload_quality(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-airline, per-day payload quality counts kept current."""
    out = out or run_folder(spark, "stream_payload_quality")
    S.run_until_caught_up(S.stream_payload_quality(_events(spark, base), f"{out}/increments", f"{out}/published", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/published").select("airline", "event_date", *S.QUALITY_MEASURES)


def stream_airline_booking_totals(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Exact distinct booking-id totals per airline kept current."""
    out = out or run_folder(spark, "stream_airline_booking_totals")
    S.run_until_caught_up(S.stream_airline_booking_totals(_bookings(spark, base), cfg.booking_totals_start, f"{out}/increments", f"{out}/checkpoint"))
    return S.booking_totals(spark, f"{out}/increments")


def stream_last_touch_credit(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Last-touch credit kept current as interactions and bookings arrive."""
    out = out or run_folder(spark, "stream_last_touch_credit")
    S.run_until_caught_up(
        S.stream_last_touch_credit(_events(spark, base), _bookings(spark, base), cfg, f"{out}/history", f"{out}/credits", f"{out}/checkpoint")
    )
    c = S.current_credits(spark, f"{out}/credits")
    return c.select(
        "visitor", "booking_id", "gap_seconds", "event_ts", "module", "action", "route", "book_ts", "booked_route", "passengers", "price"
    )
