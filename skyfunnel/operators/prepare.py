"""Turning raw rows into typed report rows.

Filters on raw columns (time range, action) run before the JSON payload is
parsed, so the Parquet scan prunes row groups on ``__createdat`` and the
parser only sees rows that can reach the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.functions import sites as S
from skyfunnel.functions.payload import with_payload

# Payload keys and the report column each one feeds.
PAYLOAD_NAMES = {
    "ptc": "page_type",
    "se": "site_edition",
    "dct": "device_raw",
    "emcid": "visitor",
    "url": "url_raw",
    "r": "route_raw",
    "tpu": "fare_raw",
}

# The twelve per-event report columns, in report order.
EVENT_COLUMNS = (
    "search_date",
    "event_ts",
    "airline",
    "page_type",
    "site_edition",
    "module",
    "action",
    "device",
    "visitor",
    "url",
    "route",
    "fare",
)


def typed_events(raw: DataFrame, *, ok_name: str | None = "payload_ok", keep: tuple[str, ...] = ()) -> DataFrame:
    """All raw tracking rows with typed columns, the seven payload values as text, and the columns to ``keep``."""
    df = raw.select(
        F.col("__createdat").alias("event_ts"),
        F.col("__createdat").cast("date").alias("event_date"),
        F.upper("airline_code").alias("airline"),
        F.col("event_category").alias("module"),
        F.col("event_action").alias("action"),
        F.col("variables"),
        *keep,
    )
    return with_payload(df, "variables", names=PAYLOAD_NAMES, ok_name=ok_name)


def report_dimensions(df: DataFrame, fare_precision: int = 10) -> DataFrame:
    """Add the derived report dimensions to typed events."""
    return df.withColumns(
        {
            "search_date": F.col("event_ts").cast("date"),
            "device": F.upper("device_raw"),
            "url": C.clean_url("url_raw"),
            "route": F.when(F.col("action").isin(C.SEARCH, C.POPUP_OPEN), F.col("route_raw")).otherwise(
                F.lit(C.NA)
            ),
            "fare": C.clean_fare("fare_raw", fare_precision),
        }
    )


def in_window(raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Raw rows of the run's airline(s), each inside [its site's start, as_of)."""
    ts = F.col("__createdat")
    return raw.where(
        S.on_or_after(ts, cfg, "start", F.upper("airline_code"))
        & (ts < C.ts_literal(cfg.end))
        & S.of_sites(F.col("airline_code"), cfg)
    )


def site_dimensions(typed: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``report_dimensions`` with the fare read at each site's precision."""
    df = report_dimensions(typed, cfg.widest("fare_precision"))
    if cfg.sites:
        df = df.withColumn("fare", S.fare("fare_raw", cfg, F.col("airline")))
    return df


def parsed_window(raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One airline's events in the report window as typed report dimensions."""
    return site_dimensions(typed_events(in_window(raw, cfg), ok_name=None), cfg)


def interactions(raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Events that can earn booking credit.

    One airline, report window, a known visitor, no test host, and an action
    that is neither a page view nor an impression (a NULL action is dropped).
    """
    act = F.col("event_action")
    pre = in_window(raw, cfg).where(act.isNotNull() & ~act.isin(*C.PASSIVE_ACTIONS))
    df = site_dimensions(typed_events(pre, ok_name=None), cfg)
    return df.where(C.known_visitor("visitor") & C.not_test_host("url_raw", cfg.host_patterns))


def passive_events(raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Page views and impressions counted by the report.

    Outside the booking popups (a NULL module is dropped), no test host;
    anonymous visitors are kept unless the config drops them.
    """
    act = F.col("event_action")
    mod = F.col("event_category")
    pre = in_window(raw, cfg).where(act.isin(*C.PASSIVE_ACTIONS) & ~mod.like("%booking-popup%"))
    df = site_dimensions(typed_events(pre, ok_name=None), cfg)
    keep = C.not_test_host("url_raw", cfg.host_patterns)
    if cfg.sites:
        keep = keep & (S.setting(cfg, "keep_anonymous_views", F.col("airline")) | C.known_visitor("visitor"))
    elif not cfg.keep_anonymous_views:
        keep = keep & C.known_visitor("visitor")
    return df.where(keep)


def dedupe_bookings(raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Distinct priced booking firings of the run's airline(s) since each site's ``start``.

    Distinct over the booking time, upper-cased airline, visitor, booking id,
    passengers, price and the raw airport codes. ``conversions`` is 1 for a
    firing with a booking id and 0 without one.
    """
    ts = F.col("__createdat")
    df = raw.where(
        S.on_or_after(ts, cfg, "start", F.upper("airlineiatacode"))
        & S.of_sites(F.col("airlineiatacode"), cfg)
        & F.col("totalpriceusd").isNotNull()
    ).select(
        ts.alias("book_ts"),
        F.upper("airlineiatacode").alias("airline"),
        F.col("emcid").alias("visitor"),
        F.col("farenetconfirmationid").alias("booking_id"),
        F.col("passengercount").alias("passengers"),
        F.col("totalpriceusd").alias("price"),
        F.col("departureairportiatacode").alias("dep_raw"),
        F.col("arrivalairportiatacode").alias("arr_raw"),
    )
    return (
        df.distinct()
        .withColumns(
            {
                "book_date": F.col("book_ts").cast("date"),
                "booked_route": C.route_label("dep_raw", "arr_raw"),
                "conversions": F.col("booking_id").isNotNull().cast("long"),
            }
        )
        .drop("dep_raw", "arr_raw")
    )
