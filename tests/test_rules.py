"""Edge cases of the cleaning, filtering and attribution rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import bookings, events
from skyfunnel.config import LITERAL_DOT_HOST_PATTERNS, TEST_HOST_PATTERNS, V2
from skyfunnel.functions import cleaning as C
from skyfunnel.functions.payload import with_payload
from skyfunnel.operators.attribution import VisitorTimeline
from skyfunnel.operators.prepare import dedupe_bookings, interactions, passive_events
from skyfunnel.operators.report import airline_totals
from skyfunnel.plans.report import funnel_report

CFG = V2.with_(start=dt.date(2024, 1, 1), as_of=dt.date(2024, 6, 1))


def _one(spark, col):
    return spark.range(1).select(col.alias("x")).first().x


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("https%3A%2F%2Fa.com%2Ff%3Fx=1%23t", "https://a.com/fx=1t"),
        ("/o'hare?a=1#top%2f", "/oharea=1top%2f"),
    ],
)
def test_clean_url(spark, raw, clean):
    assert _one(spark, C.clean_url(F.lit(raw))) == clean


@pytest.mark.parametrize(
    "raw,v2,v1",
    [
        ("", "0.00", "0.00"),
        ("n/a", "0.00", "0.00"),
        ("NaN", "0.00", "0.00"),
        ("NaN.00", "0.00", "0.00"),
        ("1.005", "1.01", "1.01"),
        ("-5", "-5.00", "-5.00"),
        ("1,200", None, None),
        ("100000000", None, "100000000.00"),
    ],
)
def test_clean_fare(spark, raw, v2, v1):
    as_dec = lambda v: None if v is None else Decimal(v)
    assert _one(spark, C.clean_fare(F.lit(raw), 10)) == as_dec(v2)
    assert _one(spark, C.clean_fare(F.lit(raw), 38)) == as_dec(v1)


def test_seconds_count_boundaries(spark):
    a, b = dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(C.seconds_between("a", "b")).first()[0] == 1


@pytest.mark.parametrize(
    "url,dropped,dropped_literal",
    [
        ("https://qa-site.x", True, True),
        ("https://qa_site.x", True, True),
        ("https://www.my-air.x", False, False),
        ("https://QA-site.x", False, False),
        ("https%3A%2F%2Fqa-site.x", False, False),
        ("https://qa-site2.x", True, False),
        ("https://www.x/?next=https://qa-site.x", True, True),
    ],
)
def test_test_hosts(spark, url, dropped, dropped_literal):
    assert _one(spark, C.test_host(F.lit(url), TEST_HOST_PATTERNS)) is dropped
    assert _one(spark, C.test_host(F.lit(url), LITERAL_DOT_HOST_PATTERNS)) is dropped_literal


def test_payload_rules(spark):
    # Payload texts made up for the test: valid, missing key, JSON null,
    # unquoted NaN, truncated, single quotes, array, empty, NULL.
    texts = ['{"emcid":"a","r":"X>Y"}', '{"emcid":"a"}', '{"emcid":"a","r":null}', '{"emcid":"a","tpu":NaN}',
             '{"emcid":"a","r":"X', "{'emcid':'a'}", "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "variables string")
    out = with_payload(df, keys=("emcid", "r"), ok_name="ok").collect()
    got = [(r.ok, r.emcid, r.r) for r in out]
    assert got == [
        (True, "a", "X>Y"),
        (True, "a", ""),
        (True, "a", ""),
        (False, "", ""),
        (False, "", ""),
        (False, "", ""),
        (False, "", ""),
        (False, "", ""),
        (False, None, None),
    ]


def test_passive_filters(spark):
    ev = events(
        spark,
        [
            ("2024-01-02 10:00:00", "a", "m", None, "0"),
            ("2024-01-02 10:00:01", "a", None, "pageview", "0"),
            ("2024-01-02 10:00:02", "a", "m", "pageview", "0", {"__raw__": "{}"}),
            ("2024-01-02 10:00:03", "a", "m", "pageview", "0", {"__raw__": None}),
            ("2024-01-02 10:00:04", "a", "em-booking-popup", "viewable-impression", "0"),
            ("2024-01-02 10:00:05", "a", "m", "Pageview", "0"),
        ],
    )
    kept = passive_events(ev, CFG).select("event_ts").collect()
    assert [r.event_ts.second for r in kept] == [2]
    assert passive_events(ev, CFG.with_(keep_anonymous_views=False)).count() == 0
    acts = [r.action for r in interactions(ev, CFG).collect()]
    assert acts == ["Pageview"]


def _credit(spark, ev_rows, bk_rows, window=31):
    ev = interactions(events(spark, ev_rows), CFG)
    bk = dedupe_bookings(bookings(spark, bk_rows), CFG)
    cols = ("event_ts", "module", "action", "route")
    c = VisitorTimeline(ev, bk, cols, window).credited()
    return sorted(
        ((r.visitor, r.booking_id, r.event["module"], r.gap_seconds) for r in c.collect()),
        key=lambda x: (x[0], str(x[1])),
    )


def test_window_counts_calendar_days(spark):
    ev = [("2024-01-01 00:00:00", "a", "m1", "fsi", "1")]
    bk = [("B1", "2024-02-01 23:59:59", "a", "X", "Y", 1, "1"), ("B2", "2024-02-02 00:00:00", "a", "X", "Y", 1, "1")]
    assert [x[1] for x in _credit(spark, ev, bk)] == ["B1"]


def test_equal_instant_does_not_match(spark):
    ev = [("2024-01-05 10:00:00", "a", "m1", "fsi", "1")]
    bk = [("B1", "2024-01-05 10:00:00", "a", "X", "Y", 1, "1")]
    assert _credit(spark, ev, bk) == []


def test_any_interaction_can_win(spark):
    ev = [
        ("2024-01-05 10:00:00", "a", "m1", "fsi", "1"),
        ("2024-01-05 10:01:00", "a", "m2", "select-tab", "1"),
        ("2024-01-05 10:02:00", "a", "m3", "pageview", "1"),
    ]
    bk = [("B1", "2024-01-05 11:00:00", "a", "X", "Y", 1, "1")]
    assert _credit(spark, ev, bk) == [("a", "B1", "m2", 3540)]


def test_ids_refired_and_shared(spark):
    ev = [("2024-01-05 10:00:00", "a", "m1", "fsi", "1"), ("2024-01-05 10:00:00", "b", "m2", "fsi", "1")]
    bk = [
        ("B1", "2024-01-05 11:00:00", "a", "X", "Y", 1, "1"),
        ("B1", "2024-01-05 12:00:00", "a", "X", "Y", 1, "1"),
        ("B2", "2024-01-05 11:00:00", "a", "X", "Y", 1, "1"),
        ("B2", "2024-01-05 11:00:00", "b", "X", "Y", 1, "1"),
    ]
    assert _credit(spark, ev, bk) == [("a", "B1", "m1", 3600), ("a", "B2", "m1", 3600), ("b", "B2", "m2", 3600)]


def test_ties_go_to_smallest_module(spark):
    ev = [("2024-01-05 10:00:00.100", "a", "zz", "fsi", "1"), ("2024-01-05 10:00:00.900", "a", "aa", "fsi", "1")]
    bk = [("B1", "2024-01-05 10:00:01.000", "a", "X", "Y", 1, "1")]
    assert _credit(spark, ev, bk) == [("a", "B1", "aa", 1)]


def _report_rows(spark, ev_rows, bk_rows):
    out = funnel_report(events(spark, ev_rows), bookings(spark, bk_rows), CFG).collect()
    return sorted((r.module, r.booked_route, r.searches, r.bookings, r.passengers, r.revenue_usd) for r in out)


def test_identical_events_one_credited_one_not(spark):
    ev = [("2024-01-05 10:00:00", "a", "m1", "fsi", "1")] * 2
    bk = [("B1", "2024-01-05 11:00:00", "a", "mia", "jfk", 2, "10.00")]
    assert _report_rows(spark, ev, bk) == [
        ("m1", "MIA>JFK", 1, 1, 2, Decimal("10.00")),
        ("m1", "n/a", 1, 0, 0, Decimal("0.00")),
    ]


def test_null_id_booking_adds_passengers_not_bookings(spark):
    ev = [("2024-01-05 10:00:00", "a", "m1", "fsi", "1")]
    bk = [(None, "2024-01-05 11:00:00", "a", "mia", "jfk", 2, "10.00")]
    assert _report_rows(spark, ev, bk) == [("m1", "MIA>JFK", 1, 0, 2, Decimal("10.00"))]


def test_null_airport_credited_as_na(spark):
    ev = [("2024-01-05 10:00:00", "a", "m1", "fsi", "1")]
    bk = [("B1", "2024-01-05 11:00:00", "a", None, "jfk", 2, "10.00")]
    assert _report_rows(spark, ev, bk) == [("m1", "n/a", 1, 1, 2, Decimal("10.00"))]


P = "em-booking-popup"


@pytest.mark.parametrize(
    "modules,expected",
    [
        (["grid"] + [P] * 10, "grid"),
        (["grid"] + [P] * 11, P),
        (["grid", None, P], P),
        (["grid", P, None, P], "grid"),
    ],
)
def test_popup_relabel_last_row(spark, modules, expected):
    from skyfunnel.operators.report import relabel_popup_searches

    rows = [(f"2024-01-05 10:00:{i:02d}", "a", m, "fsi", "1") for i, m in enumerate(modules)]
    ev = interactions(events(spark, rows), CFG)
    df = ev.select(*[c for c in ev.columns], F.lit("n/a").alias("booked_route"))
    out = relabel_popup_searches(df, CFG).orderBy("event_ts").collect()
    assert out[-1].module == expected


def test_totals_null_and_zero(spark):
    bk = bookings(spark, [(None, "2024-01-05 11:00:00", "a", "mia", "jfk", 2, "10.00", "YY")])
    t = {r.airline: r.total_bookings for r in airline_totals(bk, dt.date(2024, 1, 1)).collect()}
    assert t == {"YY": 0}
    assert airline_totals(bk, dt.date(2024, 1, 1), "ZZ").count() == 0
