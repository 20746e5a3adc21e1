"""Profiles of the raw tracking and booking tables.

These jobs read every row of a table and summarise data quality and
activity per airline and day. All are single-pass aggregations, most with
map-side partial aggregation; distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.config import TEST_HOST_PATTERNS
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.prepare import typed_events
from skyfunnel.operators.quality import payload_quality
from skyfunnel.session import tasks_for
from skyfunnel.sources import read_bookings, read_tracking


def _typed(spark, base) -> DataFrame:
    return typed_events(read_tracking(spark, base))


def clean_event_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw page URL with its cleaned form and its row count."""
    ev = _typed(spark, base).where(F.col("url_raw").isNotNull())
    g = ev.groupBy("url_raw").agg(F.count(F.lit(1)).alias("events"))
    return g.select("url_raw", C.clean_url("url_raw").alias("url"), "events")


def clean_searched_fares(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw fare text with its cleaned values at both precisions."""
    g = _typed(spark, base).groupBy("fare_raw").agg(F.count(F.lit(1)).alias("rows"))
    return g.select(
        "fare_raw",
        C.clean_fare("fare_raw", 10).alias("fare_v2"),
        C.clean_fare("fare_raw", 38).alias("fare_v1"),
        "rows",
    )


def excluded_test_host_events(spark: SparkSession, base: str) -> DataFrame:
    """Rows per airline and day dropped by each test-host pattern."""
    hy, us = (F.col("url_raw").rlike(p) for p in TEST_HOST_PATTERNS)
    ev = _typed(spark, base).withColumns({"h": hy, "u": us}).where(F.col("h") | F.col("u"))
    return ev.groupBy("airline", "event_date").agg(
        F.count(F.when(F.col("h"), 1)).alias("hyphen_rows"),
        F.count(F.when(F.col("u"), 1)).alias("underscore_rows"),
        F.count(F.lit(1)).alias("excluded_rows"),
    )


def payload_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Empty or malformed payloads, missing visitors, unusable fares and more, per airline and day."""
    return payload_quality(_typed(spark, base))


def duplicate_event_rows(spark: SparkSession, base: str) -> DataFrame:
    """Tracking rows fired more than once with identical content, with their copy count.

    Few rows have copies, so nothing is gained by grouping them before they are moved; it would only hold them all in memory.
    """
    raw = read_tracking(spark, base)
    g = raw.repartition(tasks_for(raw), *raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def daily_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct instants and distinct known visitors per airline, day, module and action."""
    ev = _typed(spark, base)
    known = F.when(C.known_visitor("visitor"), F.col("visitor"))
    return ev.groupBy("airline", "event_date", "module", "action").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_ts").alias("instants"),
        F.count_distinct(known).alias("visitors"),
    )


def visitor_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Events, interactions, searches and first/last event time per visitor, airline and day."""
    ev = _typed(spark, base).where(C.known_visitor("visitor"))
    act = F.col("action")
    return ev.groupBy("visitor", "airline", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(act.isNotNull() & ~act.isin(*C.PASSIVE_ACTIONS), 1)).alias("interactions"),
        F.count(F.when(act == C.SEARCH, 1)).alias("searches"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def route_search_demand(spark: SparkSession, base: str) -> DataFrame:
    """Daily searches and distinct known searchers per searched route, all airlines."""
    ev = _typed(spark, base).where(
        (F.col("action") == C.SEARCH) & F.col("route_raw").isNotNull() & (F.col("route_raw") != "")
    )
    known = F.when(C.known_visitor("visitor"), F.col("visitor"))
    return ev.groupBy(F.upper("route_raw").alias("route"), "event_date").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct(known).alias("searchers")
    )


def top_pages_by_views(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ten most viewed clean URLs per airline and day.

    The rank filter lets Spark keep only a partial top-k per task before the
    per-day shuffle.
    """
    ev = _typed(spark, base).where(
        (F.col("action") == C.PAGEVIEW) & F.col("url_raw").isNotNull() & (F.col("url_raw") != "")
    )
    g = ev.groupBy("airline", "event_date", C.clean_url("url_raw").alias("url")).agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    w = Window.partitionBy("airline", "event_date").orderBy(F.col("pageviews").desc(), F.col("url").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("airline", "event_date", "rank", "url", "pageviews")


def robot_visitor_detection(spark: SparkSession, base: str, share: float = 0.05) -> DataFrame:
    """Visitor ids firing at least ``share`` of a day's rows on some day.

    The per-day totals have one row per calendar day, so that side of the
    join is broadcast.
    """
    ev = _typed(spark, base)
    per_day = ev.groupBy("event_date").agg(F.count(F.lit(1)).alias("day_rows"))
    per_visitor = ev.where(C.known_visitor("visitor")).groupBy("visitor", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    j = per_visitor.join(F.broadcast(per_day), "event_date")
    busy = F.col("n") >= F.lit(share) * F.col("day_rows")
    out = j.groupBy("visitor").agg(
        F.count(F.when(busy, 1)).alias("busy_days"),
        F.max("n").alias("max_daily_events"),
        F.sum("n").alias("total_events"),
    )
    return out.where(F.col("busy_days") > 0)


def booking_id_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Booking ids fired more than once or under more than one visitor."""
    bk = read_bookings(spark, base).where(F.col("farenetconfirmationid").isNotNull())
    g = bk.groupBy(F.col("farenetconfirmationid").alias("booking_id")).agg(
        F.count(F.lit(1)).alias("firings"),
        F.count_distinct("emcid").alias("visitors"),
        F.count_distinct("__createdat").alias("instants"),
        F.count_distinct(F.upper("airlineiatacode")).alias("airlines"),
    )
    return g.where((F.col("firings") > 1) | (F.col("visitors") > 1))


def daily_booking_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Bookings, passengers and revenue per booking day and airline, each id once.

    Each (airline, id) counts through its earliest firing; among tied
    earliest firings the largest price, then the most passengers wins.
    """
    bk = read_bookings(spark, base).where(F.col("farenetconfirmationid").isNotNull())
    price, pax = F.col("totalpriceusd"), F.col("passengercount")
    first = bk.groupBy(F.upper("airlineiatacode").alias("airline"), "farenetconfirmationid").agg(
        F.min(
            F.struct(
                F.col("__createdat").alias("__createdat"),
                price.isNull().alias("p0"),
                (-price).alias("p1"),
                pax.isNull().alias("p2"),
                (-pax).alias("p3"),
                price.alias("totalpriceusd"),
                pax.alias("passengercount"),
            )
        ).alias("f")
    )
    return first.groupBy("airline", F.col("f.__createdat").cast("date").alias("book_date")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("f.passengercount").cast("long").alias("passengers"),
        F.sum("f.totalpriceusd").cast("decimal(38,2)").alias("revenue"),
    )
