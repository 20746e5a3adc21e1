"""The report on a hand-worked example, one rule at a time."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from rows import bookings, events
from skyfunnel.config import V1, V2
from skyfunnel.operators.sequence import popup_origin_two_orders
from skyfunnel.plans.report import funnel_report

CFG = V2.with_(start=dt.date(2024, 1, 17), as_of=dt.date(2024, 3, 1))

EVENTS = [
    ("2024-01-20 10:00:00", "a", "page", "pageview", "n/a"),
    ("2024-01-20 10:00:00", "b", "page", "pageview", "n/a"),
    ("2024-01-20 10:00:30", "n/a", "page", "pageview", "n/a"),
    ("2024-01-20 10:01:00", "a", "grid", "open-booking-popup", "100"),
    ("2024-01-20 10:02:00", "a", "em-booking-popup", "fsi", "200"),
    ("2024-01-21 09:00:00", "a", "map", "fsi", "NaN"),
    ("2024-01-22 09:00:00", "b", "em-booking-popup", "fsi", "50"),
]
BOOKINGS = [
    ("C1", "2024-01-20 11:00:00", "a", "mia", "jfk", 2, "400.00"),
    ("C2", "2024-01-21 10:00:00", "a", "lax", "ord", 1, "150.00"),
    ("C3", "2024-02-23 08:00:00", "b", "mia", "jfk", 1, "90.00"),
    ("C4", "2024-01-25 12:00:00", "c", "mia", "jfk", 1, None),
]

D = dt.date
EXPECTED = {
    (D(2024, 1, 20), "page", "n/a", "n/a"): (None, 2, 0, 0, 0, 0, 0, Decimal("0.00")),
    (D(2024, 1, 20), "grid", "MIA>JFK", "MIA>JFK"): (200.0, 0, 1, 0, 0, 1, 2, Decimal("400.00")),
    (D(2024, 1, 20), "grid", "MIA>JFK", "n/a"): (150.0, 0, 1, 1, 1, 0, 0, Decimal("0.00")),
    (D(2024, 1, 21), "map", "MIA>JFK", "LAX>ORD"): (None, 0, 1, 0, 0, 1, 1, Decimal("150.00")),
    (D(2024, 1, 22), "map", "MIA>JFK", "n/a"): (50.0, 0, 1, 0, 0, None, None, None),
}


def _report(spark, cfg):
    out = funnel_report(events(spark, EVENTS), bookings(spark, BOOKINGS), cfg).collect()
    got = {}
    for r in out:
        assert (r.airline, r.page_type, r.site_edition, r.device, r.url) == ("XX", "P", "en", "WEB", "https://www.example.com/f")
        assert r.impressions == 0 and r.total_bookings == 4
        key = (r.search_date, r.module, r.route, r.booked_route)
        got[key] = (r.avg_searched_fare, r.pageviews, r.searches, r.popup_opens, r.other_events, r.bookings, r.passengers, r.revenue_usd)
    return got


def test_v2_worked_report(spark):
    assert _report(spark, CFG) == EXPECTED


def test_v1_drops_anonymous_views(spark):
    cfg = V1.with_(start=CFG.start, as_of=CFG.as_of)
    want = dict(EXPECTED)
    k = (D(2024, 1, 20), "page", "n/a", "n/a")
    want[k] = (None, 1) + want[k][2:]
    assert _report(spark, cfg) == want


def test_visitor_scope_keeps_popup_label(spark):
    want = dict(EXPECTED)
    row = want.pop((D(2024, 1, 22), "map", "MIA>JFK", "n/a"))
    want[(D(2024, 1, 22), "em-booking-popup", "MIA>JFK", "n/a")] = row
    assert _report(spark, CFG.with_(lag_scope="visitor")) == want


def test_zero_fill(spark):
    got = _report(spark, CFG.with_(zero_fill=True))
    assert got[(D(2024, 1, 22), "map", "MIA>JFK", "n/a")][-3:] == (0, 0, Decimal("0.00"))


def test_two_row_rule_relabels_by_time_then_visitor_order(spark):
    # module, action, one row back in time, one and two rows back in visitor order, label
    rows = [
        ("em-booking-popup", "fsi", "map", "grid", "page", "grid"),
        ("em-booking-popup", "fsi", "em-booking-popup", "grid", "page", "page"),
        ("em-booking-popup", "fsi", None, "grid", "page", "em-booking-popup"),
        ("em-booking-popup-abstract", "fsi", "em-booking-popup", "map", "page", "map"),
        ("em-booking-popup", "open-booking-popup", "map", "grid", "page", "em-booking-popup"),
        ("grid", "fsi", "map", "page", "map", "grid"),
    ]
    table = spark.createDataFrame(rows, "module string, action string, t1 string, v1 string, v2 string, want string")
    label = popup_origin_two_orders(*map(F.col, ("module", "action", "t1", "v1", "v2")), V1.popup_modules)
    assert table.where(~label.eqNullSafe(F.col("want"))).collect() == []


def test_v1_reads_very_large_fares(spark):
    fare = "9" * 35
    rows = [("2024-01-20 10:00:00", "a", "grid", "fsi", fare), ("2024-01-21 10:00:00", "a", "grid", "fsi", "10.50")]
    out = funnel_report(events(spark, rows), bookings(spark, BOOKINGS), V1.with_(start=CFG.start, as_of=CFG.as_of)).collect()
    assert {r.search_date.day: r.avg_searched_fare for r in out} == {20: float(fare), 21: 10.5}
