"""Report event selections and the funnels built directly on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.prepare import in_window, interactions, parsed_window, passive_events, typed_events
from skyfunnel.plans.common import DEFAULT
from skyfunnel.sources import read_tracking


def parse_tracking_events(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One airline's events in the report window as typed report dimensions."""
    return parsed_window(read_tracking(spark, base), cfg).select(
        "event_ts",
        "search_date",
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


def report_interactions(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Interaction events that can earn booking credit."""
    return interactions(read_tracking(spark, base), cfg).select("event_ts", "visitor", "module", "action", "route")


def report_passive_events(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Page views and impressions counted by the report."""
    return passive_events(read_tracking(spark, base), cfg).select("event_ts", "module", "action", "visitor", "url_raw")


def _distinct_instants(df: DataFrame, keys, flags: dict) -> DataFrame:
    """Distinct-instant counts per group for several row conditions at once.

    First one row per group and instant with a 0/1 flag per condition,
    then the flags are summed per group: two plain aggregations instead of
    one distinct aggregate per condition.
    """
    lvl1 = df.groupBy(*keys, "event_ts").agg(*[F.max(cond.cast("int")).alias(n) for n, cond in flags.items()])
    return lvl1.groupBy(*keys).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in flags])


PASSIVE_KEYS = ("search_date", "page_type", "site_edition", "module", "device", "url")


def passive_funnel(passive: DataFrame) -> DataFrame:
    """Daily impressions and page views (distinct instants) per page dimensions."""
    act = F.col("action")
    return _distinct_instants(
        passive, PASSIVE_KEYS, {"impressions": act == C.IMPRESSION, "pageviews": act == C.PAGEVIEW}
    )


def daily_passive_funnel(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Daily page views and impressions per page type, edition, module, device and URL."""
    return passive_funnel(passive_events(read_tracking(spark, base), cfg))


def anonymous_view_share(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per day, the passive rows the report keeps that carry no known visitor."""
    pe = passive_events(read_tracking(spark, base), cfg)
    g = pe.groupBy("search_date").agg(
        F.count(F.lit(1)).alias("passive_rows"),
        F.count(F.when(F.col("visitor").isin(*C.UNKNOWN_VISITORS), 1)).alias("anonymous_rows"),
    )
    return g.withColumn("anonymous_share", F.col("anonymous_rows") / F.col("passive_rows"))


def daily_avg_searched_fare(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean positive searched fare and search counts per day and searched route."""
    ie = interactions(read_tracking(spark, base), cfg).where(F.col("action") == C.SEARCH)
    positive = F.col("fare") > 0
    g = ie.groupBy("search_date", "route").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("event_ts").alias("instants"),
        F.sum(F.when(positive, (F.col("fare") * 100).cast("decimal(38,0)"))).alias("cents"),
        F.count(F.when(positive, 1)).alias("fares"),
    )
    avg = F.when(F.col("fares") > 0, F.col("cents").cast("double") / (F.col("fares") * F.lit(100.0)))
    return g.select("search_date", "route", "searches", "instants", avg.alias("avg_fare"))


def weekly_funnel_rollup(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly impressions, page views and searches per module, counted over the whole week."""
    raw = read_tracking(spark, base)
    pe = passive_events(raw, cfg).select("event_ts", "module", "action", F.lit(True).alias("passive"))
    ie = interactions(raw, cfg).where(F.col("action") == C.SEARCH).select(
        "event_ts", "module", "action", F.lit(False).alias("passive")
    )
    both = pe.unionByName(ie).withColumn("week", C.week_start(F.col("event_ts").cast("date")))
    act, passive = F.col("action"), F.col("passive")
    return _distinct_instants(
        both,
        ("week", "module"),
        {
            "impressions": passive & (act == C.IMPRESSION),
            "pageviews": passive & (act == C.PAGEVIEW),
            "searches": ~passive & (act == C.SEARCH),
        },
    )


def device_funnel_daily(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Known visitors who viewed, searched and opened the booking popup, per day and device.

    Counted in two levels (per visitor, then per day and device) so that
    four distinct counts cost two plain aggregations.
    """
    ev = typed_events(in_window(read_tracking(spark, base), cfg), ok_name=None).where(C.known_visitor("visitor"))
    act = F.col("action")
    per_visitor = ev.groupBy("event_date", F.upper("device_raw").alias("device"), "visitor").agg(
        F.max((act == C.PAGEVIEW).cast("int")).alias("v"),
        F.max((act == C.SEARCH).cast("int")).alias("s"),
        F.max((act == C.POPUP_OPEN).cast("int")).alias("o"),
    )
    return per_visitor.groupBy("event_date", "device").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("viewers"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("searchers"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("openers"),
    )
