"""Jobs that write their results: ingest, report backfill and refresh, extracts.

Each job takes the folder it writes to, so that a rerun or a later refresh
finds and replaces the earlier output. Without one it writes into a new folder
under the session's checkpoint folder (``spark.checkpoint.dir``). It returns the
table read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig, all_sites, config_from_settings
from skyfunnel.operators.report import REPORT_COLUMNS
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.report import AS_OF, funnel_report
from skyfunnel.session import run_folder
from skyfunnel.sources import read_bookings, read_settings, read_tracking
from skyfunnel.sources.ingest import (
    BOOKING_COLUMNS,
    TRACKING_COLUMNS,
    ingest_bookings,
    ingest_tracking,
    replace_days,
    typed_bookings,
    typed_tracking,
)
from skyfunnel.sources.store import replace_parts


def ingest_tracking_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed, day-partitioned tracking table; malformed payloads go to a quarantine folder."""
    out = out or run_folder(spark, "ingest_tracking_events")
    raw = read_tracking(spark, base)
    ingest_tracking(raw, f"{out}/tracking_events", f"{out}/quarantine")
    return spark.read.schema(typed_tracking(raw).schema).parquet(f"{out}/tracking_events").select(*TRACKING_COLUMNS)


def ingest_booking_confirmations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed, day-partitioned booking confirmation table."""
    out = out or run_folder(spark, "ingest_booking_confirmations")
    raw = read_bookings(spark, base)
    ingest_bookings(raw, f"{out}/booking_confirmations")
    return spark.read.schema(typed_bookings(raw).schema).parquet(f"{out}/booking_confirmations").select(*BOOKING_COLUMNS)


def backfill(spark: SparkSession, base: str, table: str, cfg: ReportConfig, first: dt.date, end: dt.date) -> DataFrame:
    """Recompute the report for days [first, end), replace those days in ``table`` and return the table.

    The whole history since ``cfg.start`` is read, whatever ``first`` is: booking totals
    count from there, and look-back and credit depend on earlier rows.
    """
    report = funnel_report(read_tracking(spark, base), read_bookings(spark, base), cfg.with_(as_of=end))
    replace_days(report, table, "search_date", first, end)
    return spark.read.schema(report.schema).parquet(table).select(*REPORT_COLUMNS)


def daily_refresh(spark: SparkSession, base: str, table: str, cfg: ReportConfig, today: dt.date, days: int = 32) -> DataFrame:
    """Recompute the last ``days`` report days before ``today`` and replace them in ``table``.

    Bookings credited to an interaction arrive up to 32 calendar days later,
    so the last 32 days are the ones whose numbers can still change.
    """
    return backfill(spark, base, table, cfg, today - dt.timedelta(days=days), today)


def report_v2_backfill(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """V2 report recomputed over its whole history and stored day-partitioned."""
    return backfill(spark, base, table or run_folder(spark, "report_v2") + "/report", cfg, cfg.start, cfg.end)


def report_v2_daily_refresh(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, table: str | None = None) -> DataFrame:
    """The stored V2 report with its last 32 days refreshed; without a stored one, it is filled first."""
    if table is None:
        table = run_folder(spark, "report_v2") + "/report"
        backfill(spark, base, table, cfg, cfg.start, cfg.end)
    return daily_refresh(spark, base, table, cfg, cfg.end)


def settings_configs(spark: SparkSession, base: str) -> list[ReportConfig]:
    # One row per configured airline site: a short configuration list.
    rows = sorted(read_settings(spark, base).collect(), key=lambda r: r["airline_code"])
    return [config_from_settings(r).with_(as_of=AS_OF) for r in rows]


def report_all_airlines(spark: SparkSession, base: str) -> DataFrame:
    """The daily funnel report of every configured airline, each with its own settings.

    All sites run in one plan: one scan of each table and one set of
    shuffles, with the per-site settings looked up by airline on each row.
    """
    cfg = all_sites(settings_configs(spark, base), DEFAULT.with_(as_of=AS_OF))
    return funnel_report(read_tracking(spark, base), read_bookings(spark, base), cfg)


def dashboard_extracts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Report files in one folder per airline and day, replacing all earlier extracts, also those of days that have no rows any more."""
    out = out or run_folder(spark, "dashboard_extracts")
    report = report_all_airlines(spark, base)
    replace_parts(report, out, ("airline", "search_date"), F.lit(True))
    return spark.read.schema(report.schema).parquet(out).select(*REPORT_COLUMNS)
