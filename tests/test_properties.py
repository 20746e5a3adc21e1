"""Distributed operators equal their single-task definitions."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfunnel.functions import cleaning as C
from skyfunnel.operators.attribution import VisitorTimeline, window_pairs
from skyfunnel.operators.sequence import ordered_lags


def _random_rows(n, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(n):
        v = rnd.choice(["a", "b", "c", "d", None])
        t = base + dt.timedelta(seconds=rnd.randint(0, 200000), microseconds=rnd.choice([0, 500000]))
        m = rnd.choice(["m1", "m2", "em-booking-popup", None])
        rows.append((v, t, m))
    return rows


@pytest.mark.parametrize("scope", [None, "visitor"])
@pytest.mark.parametrize("per_chunk", [3, 17, 10_000])
def test_chunked_lag_equals_single_partition_lag(spark, scope, per_chunk):
    df = spark.createDataFrame(_random_rows(400, 7), "visitor string, ts timestamp_ntz, module string")
    order = ["visitor", "ts", "module"]
    got = ordered_lags(df, order, "module", 10, scope_col=scope, rows_per_chunk=per_chunk)
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    if scope:
        w = Window.partitionBy(scope).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = df.select(*df.columns, *[F.lag("module", k).over(w).alias(f"module_lag_{k}") for k in range(1, 11)])
    cols = df.columns + [f"module_lag_{k}" for k in range(1, 11)]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.select(*cols).collect()), key=key) == sorted(map(tuple, want.select(*cols).collect()), key=key)


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
def test_timeline_equals_pair_join(spark, bucket):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    ev = []
    for _ in range(300):
        ev.append(("XX", rnd.choice("abc"), base + dt.timedelta(seconds=rnd.randint(0, 40 * 86400)), rnd.choice(["m1", "m2", None]), rnd.choice(["r1", None])))
    bk = []
    for i in range(60):
        bk.append(("XX", rnd.choice("abcd"), base + dt.timedelta(seconds=rnd.randint(0, 45 * 86400)), rnd.choice([f"B{i}", f"B{i % 5}", None]), "X>Y", 1, None, 1))
    evdf = spark.createDataFrame(ev, "airline string, visitor string, event_ts timestamp_ntz, module string, route string")
    bkdf = spark.createDataFrame(bk, "airline string, visitor string, book_ts timestamp_ntz, booking_id string, booked_route string, passengers int, price decimal(18,2), conversions bigint")
    bkdf = bkdf.withColumn("price", F.lit(1).cast("decimal(18,2)"))
    tl = VisitorTimeline(evdf, bkdf, ("event_ts", "module", "route"), 7, bucket)
    got = {(r.visitor, r.booking_id): (r.gap_seconds, r.event["module"]) for r in tl.credited().collect()}

    pairs = window_pairs(evdf, bkdf, 7, how="inner")
    w = Window.partitionBy("visitor", "booking_id").orderBy("gap_seconds", F.col("module").asc_nulls_last(), F.col("route").asc_nulls_last())
    best = pairs.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    want = {(r.visitor, r.booking_id): (r.gap_seconds, r.module) for r in best.collect()}
    assert got == want

    m = {r.event["event_ts"]: r.matches for r in tl.event_matches.collect()}
    cnt = pairs.groupBy("visitor", "event_ts").count().collect()
    for r in cnt:
        assert m[r.event_ts] == r["count"]
