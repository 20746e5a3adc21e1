"""Journey and campaign jobs against SQL over single events, and against one visitor who outdoes all others."""

import datetime as dt
import random
from collections import Counter

import pytest
from compare import assert_same_rows, duck, rows_of_spark
from rows import bookings, events, ts

from pyspark.sql import functions as F
from skyfunnel.plans import campaigns, journeys
from skyfunnel.plans import journey_sql as J
from skyfunnel.plans.attribution import last_touch_credit_all_airlines

CASES = [
    (journeys.visitor_sessions, J.VISITOR_SESSIONS_SQL),
    (journeys.visitor_return_cohorts, J.VISITOR_RETURN_COHORTS_SQL),
    (journeys.route_recommendations, J.ROUTE_RECOMMENDATIONS_SQL),
    (journeys.paths_to_booking, J.PATHS_TO_BOOKING_SQL),
    (campaigns.campaign_credit, J.CAMPAIGN_CREDIT_SQL),
    (campaigns.retargeting_audience, J.RETARGETING_AUDIENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_sessions_of_a_dominant_visitor(spark):
    """Made-up events of one busy visitor and a few others, against a plain walk over each one's rows."""
    r = random.Random(4)
    start, rows, booked = dt.datetime(2024, 2, 1), [], []
    for visitor, n in [("busy", 3000), *((f"v{i}", 12) for i in range(10))]:
        at = start
        for _ in range(n):
            at += dt.timedelta(seconds=r.choice([0, 1, 60, 900, 1800, 1801, 9000]))
            rows.append((str(at), visitor, r.choice(["m1", "m2", None]), r.choice(["fsi", "open-booking-popup", "pageview"]), "1"))
            if r.random() < 0.05:
                booked.append((f"b{r.randrange(40)}", str(at + dt.timedelta(seconds=r.choice([0, 1800, 1801]))), visitor, "A", "B", 1, "10"))
    want = {}
    for visitor in {x[1] for x in rows}:
        own, visit = sorted((ts(x[0]), x[2] is None, x[2], x[3]) for x in rows if x[1] == visitor), []
        for x in [*own, None]:
            if visit and (x is None or x[0] - visit[-1][0] > dt.timedelta(minutes=30)):
                first, last = visit[0][0], visit[-1][0]
                ids = {b[0] for b in booked if b[2] == visitor and first <= ts(b[1]) <= last + dt.timedelta(minutes=30)}
                actions = Counter(v[3] for v in visit)
                leaving = min((v for v in visit if v[0] == last), key=lambda v: (v[1], v[2] or ""))
                want[visitor, first] = (last, len(visit), actions["fsi"], actions["open-booking-popup"], visit[0][2], leaving[2], len(ids))
                visit = []
            visit.append(x)
    confirmed = bookings(spark, booked).select(
        F.col("emcid").alias("visitor"), F.upper("airlineiatacode").alias("airline"), F.col("__createdat").alias("ts"), F.col("farenetconfirmationid").alias("booking_id")
    )
    found = journeys.sessions(journeys.known_visitor_events(events(spark, rows)), confirmed).collect()
    assert {(x[0], x[2]): tuple(x)[3:] for x in found} == want and len(found) == len(want)


def test_items_of_a_dominant_holder(spark):
    r = random.Random(5)
    held = {("busy", f"r{i}") for i in range(200)} | {(f"v{r.randrange(60)}", f"r{r.randrange(200)}") for _ in range(400)}
    table = spark.createDataFrame(sorted(held), "visitor string, route string")
    of = {}
    for v, x in held:
        of.setdefault(v, []).append(x)
    want = Counter((a, b) for routes in of.values() for a in routes for b in routes if a != b)
    assert {(x.route, x.also): x.common for x in journeys.together(table, "visitor", "route", at_once=7).collect()} == want


def test_campaigns_of_urls(spark):
    urls = {
        "https://a.example/x?utm_source=mail&promo=p": "mail",
        "https://a.example/x%3Fpromo=p%23utm_source=late": "p",
        "https://a.example/x%3futm_source=&utm_source=second": "second",
        "https://a.example/x?xutm_source=no&promo=": None,
        "https://a.example/x#?promo=after": "after",
        "https://a.example/x?a=1?promo=inner&promo=A%20b": "A%20b",
        "about:blank": None,
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {x.url: x.c for x in table.select("url", campaigns.campaign(F.col("url")).alias("c")).collect()} == urls


def test_credit_losses_add_up(spark, sf001):
    losses = campaigns.booking_credit_losses(spark, sf001).collect()
    con = duck(sf001)
    ids = dict(con.execute(
        """SELECT airline_code, count(DISTINCT farenetconfirmationid) FROM report_settings JOIN booking_confirmations
           ON upper(airlineiatacode) = airline_code AND __createdat >= report_start GROUP BY 1 HAVING count(farenetconfirmationid) > 0"""
    ).fetchall())
    total = Counter()
    for x in losses:
        total[x.airline] += x.booking_ids
    assert total == ids
    credited = last_touch_credit_all_airlines(spark, sf001).select("airline", "booking_id").where("booking_id is not null").distinct()
    want = rows_of_spark(credited.groupBy("airline").count())
    assert sorted((x.airline, x.booking_ids) for x in losses if x.outcome == "credited") == want
    unpriced = con.execute(
        """SELECT count(*) FROM (SELECT airline_code, farenetconfirmationid FROM report_settings JOIN booking_confirmations
           ON upper(airlineiatacode) = airline_code AND __createdat >= report_start
           WHERE farenetconfirmationid IS NOT NULL GROUP BY ALL HAVING count(totalpriceusd) = 0)"""
    ).fetchone()[0]
    assert sum(x.booking_ids for x in losses if x.outcome == "unpriced") == unpriced
