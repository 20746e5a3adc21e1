"""First-touch credit against a comparison of every touch with every booking."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyfunnel.operators.attribution import touches_before, window_pairs
from skyfunnel.plans.attribution import attribution_window_pairs, first_touch_credit, touch_rank
from skyfunnel.plans.campaigns import campaign_credit
from skyfunnel.plans.journeys import paths_to_booking


def test_first_touch_is_the_earliest_of_all_pairs(spark, sf001):
    pairs = attribution_window_pairs(spark, sf001).where("gap_seconds is not null")
    wanted, modules = {}, {}
    for p in pairs.select("visitor", "booking_id", "gap_seconds", "event_ts", "module").collect():
        key = (p.visitor, p.booking_id)
        best = (-p.gap_seconds, p.event_ts)
        wanted[key] = min(best, wanted.get(key, best))
        modules.setdefault((*key, *best), set()).add(p.module)
    found = first_touch_credit(spark, sf001).collect()
    assert {(r.visitor, r.booking_id): (-r.gap_seconds, r.event_ts) for r in found} == wanted
    assert len(found) == len(wanted) > 0
    assert all(r.module in modules[r.visitor, r.booking_id, -r.gap_seconds, r.event_ts] for r in found)


def test_touch_counts_match_all_pairs(spark, odd):
    pairs = attribution_window_pairs(spark, odd).where("gap_seconds is not null")
    key = ["visitor", "booking_id"]
    best = pairs.groupBy(*key, "gap_seconds").count().groupBy(*key).agg(F.sum("count"), F.min(F.struct("gap_seconds", "count")).alias("b"))
    wanted = best.select(*key, "sum(count)", "b.gap_seconds", "b.count")
    assert sorted(map(str, map(tuple, touch_rank(spark, odd).collect()))) == sorted(map(str, map(tuple, wanted.collect())))


def test_last_touch_and_touch_count_match_all_pairs(spark):
    """Made-up rows close together, so that many touches share a second or an instant with a booking."""
    rnd = random.Random(5)
    at = lambda days: dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randrange(days), seconds=rnd.randrange(4), microseconds=rnd.choice([0, 500000]))
    touches = spark.createDataFrame([("XX", rnd.choice("abc"), at(9)) for _ in range(300)], "airline string, visitor string, event_ts timestamp_ntz")
    bookings = spark.createDataFrame([("XX", rnd.choice(["a", "b", "d", None]), at(12), i) for i in range(90)], "airline string, visitor string, book_ts timestamp_ntz, id int")
    instants = touches.groupBy(*touches.columns).agg(F.count("*").alias("n"))
    found = touches_before(instants, bookings, 3).select("id", "touches", "last.event_ts")
    wanted = window_pairs(touches, bookings, 3, how="inner").groupBy("id").agg(F.count("*"), F.max("event_ts"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect())) != []


@pytest.mark.parametrize("query", [touch_rank, campaign_credit, paths_to_booking])
def test_touches_are_not_paired_with_bookings(spark, odd, query):
    """Each join is by equal keys of which one side has a row per day, so a busy visitor's rows don't multiply."""
    joins = [line for line in query(spark, odd)._jdf.queryExecution().toString().splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "event_ts" in line]
