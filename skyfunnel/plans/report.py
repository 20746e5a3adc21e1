"""The daily funnel report and its variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import LITERAL_DOT_HOST_PATTERNS, V1, V2, ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.prepare import dedupe_bookings, interactions, passive_events
from skyfunnel.operators.report import (
    REPORT_COLUMNS,
    credited_rows,
    daily_funnel,
    passive_rows,
    relabel_popup_searches,
    site_totals,
    union_rows,
    with_totals,
)
from skyfunnel.sources import read_bookings, read_tracking

# The report's columns as a stored table has them.
REPORT_SCHEMA = """search_date date, airline string, page_type string, site_edition string, module string, device string,
    url string, route string, booked_route string, avg_searched_fare double, impressions long, pageviews long, searches long,
    popup_opens long, other_events long, bookings long, passengers long, revenue_usd decimal(38,2), total_bookings long"""

# The tables cover events up to the end of March 2024; reports run "as of"
# the first day after that, so a rerun gives the same numbers every day.
AS_OF = dt.date(2024, 4, 1)


def report_branches(events_raw: DataFrame, bookings_raw: DataFrame, cfg: ReportConfig, **lag_options) -> tuple[DataFrame, DataFrame]:
    """The credited interaction rows and the passive rows."""
    inter = interactions(events_raw, cfg)
    bookings = dedupe_bookings(bookings_raw, cfg)
    credited = relabel_popup_searches(credited_rows(inter, bookings, cfg), cfg, **lag_options)
    return credited, passive_rows(passive_events(events_raw, cfg), cfg)


def funnel_report(events_raw: DataFrame, bookings_raw: DataFrame, cfg: ReportConfig, **lag_options) -> DataFrame:
    """The 19-column daily funnel report of one airline, or of every site of a multi-site config."""
    daily = daily_funnel(*report_branches(events_raw, bookings_raw, cfg, **lag_options))
    totals = site_totals(bookings_raw, cfg)
    out = with_totals(daily, totals)
    if cfg.zero_fill:
        out = out.withColumns(
            {
                "bookings": F.coalesce("bookings", F.lit(0).cast("long")),
                "passengers": F.coalesce("passengers", F.lit(0).cast("long")),
                "revenue_usd": F.coalesce("revenue_usd", F.lit(0).cast("decimal(38,2)")),
            }
        )
    return out.select(*REPORT_COLUMNS)


def _run(spark: SparkSession, base: str, cfg: ReportConfig) -> DataFrame:
    return funnel_report(read_tracking(spark, base), read_bookings(spark, base), cfg)


def report_v2(spark: SparkSession, base: str) -> DataFrame:
    """Current dashboard report for airline XX."""
    return _run(spark, base, V2.with_(as_of=AS_OF))


def report_v1(spark: SparkSession, base: str) -> DataFrame:
    """Earlier report version: two popup modules, two-row mixed-order look-back,
    decimal(38,2) fares, anonymous page views dropped, history from 2020-05-01."""
    return _run(spark, base, V1.with_(as_of=AS_OF))


def report_v2_visitor_scope(spark: SparkSession, base: str) -> DataFrame:
    """V2 with popup relabelling confined to each visitor's own rows."""
    return _run(spark, base, V2.with_(as_of=AS_OF, lag_scope="visitor"))


def report_v2_zero_fill(spark: SparkSession, base: str) -> DataFrame:
    """V2 with NULL booking, passenger and revenue measures shown as zero."""
    return _run(spark, base, V2.with_(as_of=AS_OF, zero_fill=True))


def report_v2_literal_dot_hosts(spark: SparkSession, base: str) -> DataFrame:
    """V2 whose test-host filters need a literal dot after the host label."""
    return _run(spark, base, V2.with_(as_of=AS_OF, host_patterns=LITERAL_DOT_HOST_PATTERNS))


def union_event_branches(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated union of credited interaction rows and passive rows (16 columns)
    that the V2 daily aggregate is computed from."""
    cfg = V2.with_(as_of=AS_OF)
    return union_rows(*report_branches(read_tracking(spark, base), read_bookings(spark, base), cfg))


MODULE_ROLLUP_DIMENSIONS = ("search_date", "airline", "module", "device")
MODULE_ROLLUP_COLUMNS = (
    *MODULE_ROLLUP_DIMENSIONS,
    "avg_searched_fare",
    "impressions",
    "pageviews",
    "searches",
    "popup_opens",
    "other_events",
    "bookings",
    "passengers",
    "revenue_usd",
)


def report_module_rollup(spark: SparkSession, base: str, cfg: ReportConfig = V2.with_(as_of=AS_OF)) -> DataFrame:
    """V2 funnel per day, page module and device, without the URL, route and page dimensions.

    The module dashboard reads this shape. Event counts are distinct instants
    recounted over the rollup's own groups, so they are not sums of report
    rows (one instant on two URLs counts once here).
    """
    branches = report_branches(read_tracking(spark, base), read_bookings(spark, base), cfg)
    return daily_funnel(*branches, MODULE_ROLLUP_DIMENSIONS).select(*MODULE_ROLLUP_COLUMNS)


def _daily_credit(report: DataFrame, suffix: str) -> DataFrame:
    return report.groupBy("search_date").agg(
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("long").alias(f"bookings_{suffix}"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("decimal(38,2)").alias(f"revenue_{suffix}"),
    )


def booking_drift(events_raw: DataFrame, bookings_raw: DataFrame, cfg: ReportConfig, earlier: dt.date) -> DataFrame:
    """Per report day before ``earlier``: credited bookings and revenue as a refresh
    run on ``earlier`` saw them (events and bookings recorded before that day) and
    as the run as of ``cfg.end`` sees them, with the change.

    Both reports reduce to one row per day before they meet, so the join is
    of two day-sized tables.
    """
    if not cfg.start < earlier <= cfg.end:
        raise ValueError("the earlier refresh must fall inside the report range")
    then_cfg = cfg.with_(as_of=earlier)
    seen_then = bookings_raw.where(F.col("__createdat") < C.ts_literal(earlier))
    then = _daily_credit(funnel_report(events_raw, seen_then, then_cfg), "then")
    now = _daily_credit(funnel_report(events_raw, bookings_raw, cfg), "now").where(F.col("search_date") < F.lit(earlier))
    both = then.join(now, "search_date", "full")
    return both.select(
        "search_date",
        F.datediff(F.lit(earlier), F.col("search_date")).alias("days_before_refresh"),
        F.coalesce("bookings_then", F.lit(0).cast("long")).alias("bookings_then"),
        F.coalesce("bookings_now", F.lit(0).cast("long")).alias("bookings_now"),
        (F.coalesce("bookings_now", F.lit(0)) - F.coalesce("bookings_then", F.lit(0))).cast("long").alias("booking_change"),
        F.coalesce("revenue_then", F.lit(0).cast("decimal(38,2)")).alias("revenue_then"),
        F.coalesce("revenue_now", F.lit(0).cast("decimal(38,2)")).alias("revenue_now"),
        (F.coalesce("revenue_now", F.lit(0)) - F.coalesce("revenue_then", F.lit(0))).cast("decimal(38,2)").alias("revenue_change"),
    )


# The earlier refresh compared with the current one: 45 days before the as-of day,
# longer than the 32 days a late booking can still reach back.
DRIFT_DAYS = 45


def late_booking_drift(spark: SparkSession, base: str, cfg: ReportConfig = V2.with_(as_of=AS_OF)) -> DataFrame:
    """How much each V2 report day's credited bookings changed between a refresh
    ``DRIFT_DAYS`` before the as-of day and the current one; sizes the refresh window."""
    earlier = cfg.end - dt.timedelta(days=DRIFT_DAYS)
    return booking_drift(read_tracking(spark, base), read_bookings(spark, base), cfg, earlier)
