"""One night's whole job on a lasting store: ingest, reports of all airlines, dashboard extracts and a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig, all_sites
from skyfunnel.functions import sites as S
from skyfunnel.operators.attribution import VisitorTimeline
from skyfunnel.operators.prepare import dedupe_bookings, interactions
from skyfunnel.plans.attribution import TOUCH_COLUMNS
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.report import REPORT_SCHEMA, funnel_report
from skyfunnel.plans.storage import settings_configs
from skyfunnel.session import run_folder
from skyfunnel.sources import read_bookings, read_tracking
from skyfunnel.sources.ingest import quarantined, typed_bookings, typed_tracking
from skyfunnel.sources.store import prints, replace_parts, step, stored_rows

CREDIT_SCHEMA = "search_date date, credited long, airline string"


def _ingest(spark: SparkSession, raw: DataFrame, store: str, name: str, tables: dict) -> None:
    """Bring the day-partitioned ``tables`` (folder name: function of the raw rows, day column) up to date with the raw table."""
    day = F.col("__createdat").cast("date")

    def work(days: list[str]) -> None:
        for folder, (typed, day_col) in tables.items():
            rows = typed(raw.where(day.cast("string").isin(days)))
            replace_parts(rows, f"{store}/{folder}", (day_col,), F.col(day_col).cast("string").isin(days))

    step(spark, f"{store}/records/{name}", prints(raw, day), work)


def _credited_days(events: DataFrame, bookings: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Credited booking ids per airline and day of the credited event."""
    touches = interactions(events, cfg).select("airline", "visitor", *TOUCH_COLUMNS)
    timeline = VisitorTimeline(touches, dedupe_bookings(bookings, cfg), TOUCH_COLUMNS, S.window_days(cfg), cfg.bucket_seconds)
    credited = timeline.credited().where(F.col("booking_id").isNotNull())
    return credited.groupBy("airline", F.col("event.event_ts").cast("date").alias("search_date")).agg(F.count("*").alias("credited")).select("search_date", "credited", "airline")


def _report(spark: SparkSession, events: DataFrame, bookings: DataFrame, store: str, configs: list[ReportConfig]) -> None:
    """Recompute the reports of the airlines whose rows or settings have changed.

    A look-back or a late booking can reach any earlier day of an airline, but never another airline.
    """
    by_airline = {cfg.airline: cfg for cfg in configs}
    seen, made = (prints(df.where(F.upper(code).isin(*by_airline)), F.upper(code)) for df, code in ((events, "airline_code"), (bookings, "airlineiatacode")))
    wanted = {a: f"{cfg} {seen.get(a)} {made.get(a)}" for a, cfg in by_airline.items()}

    def work(airlines: list[str]) -> None:
        sites = [by_airline[a] for a in airlines if a in by_airline]
        # Airlines that are no longer configured have no rows left.
        cfg = all_sites(sites or configs, DEFAULT)
        for folder, rows, keys in (
            ("report", funnel_report(events, bookings, cfg), ("airline", "search_date")),
            ("credited", _credited_days(events, bookings, cfg), ("airline",)),
        ):
            replace_parts(rows if sites else rows.where("false"), f"{store}/{folder}", keys, F.col("airline").isin(airlines))

    step(spark, f"{store}/records/report", wanted, work)


def _publish(spark: SparkSession, report: DataFrame, store: str) -> None:
    """One extract per airline and day; only those whose report rows have changed are written again."""
    part = F.concat_ws("/", "airline", "search_date")

    def work(parts: list[str]) -> None:
        replace_parts(report.where(part.isin(parts)), f"{store}/extracts", ("airline", "search_date"), part.isin(parts))

    step(spark, f"{store}/records/extracts", prints(report, part), work)


def _manifest(spark: SparkSession, store: str, configs: list[ReportConfig], schemas: dict) -> DataFrame:
    """What the store holds, per configured airline and day of its report range."""
    days = spark.createDataFrame([(c.airline, c.start, c.end) for c in configs], "airline string, first date, end date")
    days = days.select("airline", F.explode(F.sequence("first", F.date_sub("end", 1))).alias("report_date"))

    def counts(folder: str, day: str, **measures) -> DataFrame:
        return stored_rows(spark, f"{store}/{folder}", schemas[folder]).groupBy("airline", F.col(day).alias("report_date")).agg(*[c.alias(n) for n, c in measures.items()])

    found = [
        counts("tracking_events", "event_date", events=F.count("*"), quarantined=F.count_if(~F.col("payload_ok"))),
        counts("booking_confirmations", "book_date", firings=F.count("*")),
        counts("credited", "search_date", credited=F.sum("credited")),
        counts("extracts", "search_date", extract_rows=F.count("*")),
    ]
    for measures in found:
        days = days.join(measures, ["airline", "report_date"], "left")
    return days.na.fill(0).select("airline", "report_date", "events", "quarantined", "firings", "credited", "extract_rows")


def nightly_dashboard_run(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Bring the store up to date with the source tables and return its manifest, one row per configured airline and day.

    The store holds typed events and bookings by day, unusable payloads in quarantine, the report of every configured
    airline, and one extract per airline and day. Only source days, airlines and extracts that changed since the
    last run are written; source days that have emptied are cleared. A run that was stopped is completed by the next one.
    Without ``store``, a new one is made below the checkpoint folder.
    """
    store = store or run_folder(spark, "nightly")
    configs = settings_configs(spark, base)
    events, bookings = read_tracking(spark, base), read_bookings(spark, base)
    _ingest(spark, events, store, "tracking_events", {"tracking_events": (typed_tracking, "event_date"), "quarantine": (quarantined, "event_date")})
    _ingest(spark, bookings, store, "booking_confirmations", {"booking_confirmations": (typed_bookings, "book_date")})
    _report(spark, events, bookings, store, configs)
    _publish(spark, stored_rows(spark, f"{store}/report", REPORT_SCHEMA), store)
    schemas = {"tracking_events": typed_tracking(events).schema, "booking_confirmations": typed_bookings(bookings).schema}
    return _manifest(spark, store, configs, schemas | {"credited": CREDIT_SCHEMA, "extracts": REPORT_SCHEMA})
