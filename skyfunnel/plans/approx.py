"""Approximate answers with stated error: sketches, quantiles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.prepare import interactions, passive_events, typed_events
from skyfunnel.plans.common import DEFAULT
from skyfunnel.sources import read_tracking


def approx_daily_visitors(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Distinct known visitors per airline and day from mergeable HLL sketches.

    With 2^12 buckets the relative standard error is about 1.6%; small
    groups stay in the sketch's exact list mode, so counts up to a few
    hundred are exact. Sketches merge across tasks like any partial aggregate.
    """
    ev = typed_events(read_tracking(spark, base), ok_name=None).where(C.known_visitor("visitor"))
    return ev.groupBy("airline", "event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor", lg_k)).cast("double").alias("visitors_estimate")
    )


def _searched_fares(spark, base) -> DataFrame:
    ev = typed_events(read_tracking(spark, base), ok_name=None)
    return ev.where((F.col("action") == C.SEARCH) & F.col("route_raw").isNotNull() & (F.col("route_raw") != "")).select(
        F.upper("route_raw").alias("route"), C.clean_fare("fare_raw", 10).alias("fare")
    )


def approx_fare_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile positive searched fare per route (rank error <= n / accuracy)."""
    f = _searched_fares(spark, base).where(F.col("fare") > 0)
    q = F.percentile_approx(F.col("fare").cast("double"), [0.5, 0.9], accuracy)
    g = f.groupBy("route").agg(F.count(F.lit(1)).alias("fares"), q.alias("q"))
    return g.select("route", "fares", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"))


def approx_top_routes(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The most searched routes, all airlines.

    Per-route counts are exact (a partially aggregated group-by); the
    top-k is taken per task and merged, so no task sees all routes.
    """
    g = _searched_fares(spark, base).groupBy("route").agg(F.count(F.lit(1)).cast("double").alias("searches_estimate"))
    best = g.orderBy(F.col("searches_estimate").desc(), F.col("route").asc()).limit(top)
    w = Window.orderBy(F.col("searches_estimate").desc(), F.col("route").asc())
    return best.select(F.row_number().over(w).alias("rank"), "route", "searches_estimate")


def sampled_visitor(col, rate: int = 10) -> F.Column:
    """A fixed, content-determined 1-in-``rate`` choice of visitor ids."""
    return F.pmod(F.xxhash64(col), F.lit(rate)) == 0


def report_v2_sampled_preview(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, rate: int = 10) -> DataFrame:
    """Daily page views and searches per module estimated from a 1-in-10 visitor sample.

    Every (day, module) that the report's events show has a row, also where no sampled visitor was
    seen; the estimates are ``rate`` times the sampled distinct instants. Only these instants are kept apart
    in the shuffle, all other events of a (day, module) fall together.
    """
    raw = read_tracking(spark, base)
    columns = ("search_date", "module", "visitor", "event_ts", "action")
    events = passive_events(raw, cfg).select(*columns).unionByName(interactions(raw, cfg).select(*columns))
    action, known = F.col("action"), F.coalesce(C.known_visitor("visitor"), F.lit(False))
    counted = known & sampled_visitor(F.col("visitor"), rate) & action.isin(C.PAGEVIEW, C.SEARCH)
    instants = events.groupBy("search_date", "module", F.when(counted, F.col("event_ts")).alias("instant")).agg(
        F.max((counted & (action == C.PAGEVIEW)).cast("int")).alias("pv"), F.max((counted & (action == C.SEARCH)).cast("int")).alias("fs")
    )
    return instants.groupBy("search_date", "module").agg(
        (F.sum("pv") * F.lit(float(rate))).alias("pageviews_estimate"), (F.sum("fs") * F.lit(float(rate))).alias("searches_estimate")
    )
