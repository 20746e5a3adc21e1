"""Approximate jobs stay within their stated error; analyses meet their checks."""

import datetime as dt
import math

from pyspark.sql import functions as F
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.prepare import interactions, passive_events, typed_events
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans import approx
from skyfunnel.plans.attribution import last_touch_credit
from skyfunnel.sources import read_tracking


def test_daily_visitor_estimates(spark, sf001):
    est = {(r.airline, r.event_date): r.visitors_estimate for r in approx.approx_daily_visitors(spark, sf001).collect()}
    ev = typed_events(read_tracking(spark, sf001), ok_name=None).where(C.known_visitor("visitor"))
    exact = {(r.airline, r.event_date): r.n for r in ev.groupBy("airline", "event_date").agg(F.count_distinct("visitor").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - n) / n for k, n in exact.items()]
    assert all(est[k] == n for k, n in exact.items() if n <= 100)
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_fare_quantile_ranks(spark, sf001):
    got = {r.route: r for r in approx.approx_fare_quantiles(spark, sf001).collect()}
    fares = approx._searched_fares(spark, sf001).where(F.col("fare") > 0)
    by_route = {}
    for r in fares.collect():
        by_route.setdefault(r.route, []).append(float(r.fare))
    assert got.keys() == by_route.keys()
    for route, vals in by_route.items():
        vals.sort()
        n = len(vals)
        assert got[route].fares == n
        for q, v in ((0.5, got[route].fare_p50), (0.9, got[route].fare_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_routes_are_the_true_top(spark, sf001):
    got = approx.approx_top_routes(spark, sf001).collect()
    exact = approx._searched_fares(spark, sf001).groupBy("route").count().orderBy(F.desc("count"), "route").limit(20).collect()
    assert [(r.rank, r.route, r.searches_estimate) for r in got] == [(i + 1, e.route, float(e["count"])) for i, e in enumerate(exact)]


def test_sampled_preview_lists_every_group(spark, sf001):
    got = approx.report_v2_sampled_preview(spark, sf001)
    assert got.where((F.col("pageviews_estimate") % 10 != 0) | (F.col("searches_estimate") % 10 != 0)).count() == 0
    raw, group = read_tracking(spark, sf001), ["search_date", "module"]
    every = passive_events(raw, DEFAULT).select(*group).union(interactions(raw, DEFAULT).select(*group)).distinct()
    assert sorted(map(str, got.select(*group).collect())) == sorted(map(str, every.collect()))


def test_sampling_every_visitor_gives_exact_counts(spark, sf001):
    raw, group = read_tracking(spark, sf001), ["search_date", "module"]
    got = approx.report_v2_sampled_preview(spark, sf001, rate=1)
    views = passive_events(raw, DEFAULT).where((F.col("action") == C.PAGEVIEW) & C.known_visitor("visitor"))
    wanted = views.groupBy(*group).agg(F.count_distinct("event_ts").cast("double").alias("n")).collect()
    found = got.where("pageviews_estimate > 0").select(*group, F.col("pageviews_estimate").alias("n")).collect()
    assert found and sorted(map(str, found)) == sorted(map(str, wanted))


LABEL_SQL = """
WITH t AS (
  SELECT CASE WHEN variables IS NULL THEN NULL
              WHEN coalesce(CASE WHEN json_valid(variables) THEN json_type(variables) END = 'OBJECT', false)
                   AND NOT regexp_matches(variables, '[:\\[,]\\s*-?(NaN|Infinity)')
              THEN coalesce(variables::JSON->>'emcid', '') ELSE '' END AS visitor,
         upper(airline_code) AS airline, CAST(__createdat AS DATE) AS d, __createdat
  FROM tracking_events
), u AS (
  SELECT visitor, airline, d, max(__createdat) AS last_ts FROM t WHERE visitor NOT IN ('', 'n/a') GROUP BY 1, 2, 3
)
SELECT visitor, airline, d AS event_date,
  CASE WHEN EXISTS (SELECT 1 FROM booking_confirmations b WHERE b.emcid = u.visitor
       AND upper(b.airlineiatacode) = u.airline AND b.farenetconfirmationid IS NOT NULL
       AND b.__createdat > u.last_ts AND CAST(b.__createdat AS DATE) - u.d <= 31) THEN 1 ELSE 0 END AS label
FROM u WHERE d >= DATE '2024-03-01' AND d < DATE '2024-04-01'
"""
