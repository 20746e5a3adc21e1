"""One plan over several airline sites gives each site's own report.

The two sites below differ in every per-site setting; their rows share
instants so a look-back that crossed sites, or a setting read from the
wrong site, would change the numbers. All rows are made up for the test.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame

from rows import bookings, events
from skyfunnel.config import POPUP, POPUP_ABSTRACT, V2, all_sites
from skyfunnel.plans.report import funnel_report

END = dt.date(2024, 6, 1)
XX = V2.with_(airline="XX", start=dt.date(2024, 1, 1), as_of=END)
QX = V2.with_(
    airline="QX",
    start=dt.date(2024, 2, 1),
    totals_start=dt.date(2024, 1, 15),
    as_of=END,
    window_days=7,
    lookback=2,
    popup_modules=(POPUP, POPUP_ABSTRACT),
    keep_anonymous_views=False,
    fare_precision=38,
)


def _rows(spark):
    ev = []
    for airline in ("xx", "qx", "QX"):
        a = {"__airline__": airline}
        v = f"v-{airline}"
        ev += [
            ("2024-01-20 09:00:00", v, "grid", "fsi", "50", a),
            ("2024-02-10 10:00:00", v, "grid", "open-booking-popup", "0", a),
            ("2024-02-10 10:00:01", v, POPUP, "fsi", "120", a),
            ("2024-02-10 10:00:02", v, POPUP, "fsi", "100000000", a),
            ("2024-02-10 10:00:03", v, POPUP, "fsi", "130", a),
            ("2024-02-10 10:00:04", v, "deals", "open-booking-popup", "0", a),
            ("2024-02-10 10:00:05", v, POPUP_ABSTRACT, "fsi", "90", a),
            ("2024-02-10 10:00:06", "", "home", "pageview", "0", a),
            ("2024-02-10 10:00:06", v, "home", "viewable-impression", "0", a),
        ]
    bk = [
        ("B1", "2024-02-20 08:00:00", "v-xx", "mia", "jfk", 2, "300.00", "xx"),
        ("B2", "2024-02-20 08:00:00", "v-qx", "mia", "jfk", 1, "150.00", "qx"),
        ("B3", "2024-02-12 08:00:00", "v-QX", "bos", "lax", 1, "99.00", "QX"),
        ("B4", "2024-01-10 08:00:00", "v-qx", "mia", "jfk", 1, "80.00", "qx"),
        ("B5", "2024-01-20 08:00:00", "v-qx", "mia", "jfk", 1, "80.00", "qx"),
        (None, "2024-02-11 08:00:00", "v-xx", "mia", "jfk", 3, "45.00", "xx"),
    ]
    return events(spark, ev), bookings(spark, bk)


def test_all_sites_match_each_site_alone(spark):
    ev, bk = _rows(spark)
    together = funnel_report(ev, bk, all_sites([QX, XX], V2.with_(as_of=END)))
    apart = reduce(DataFrame.unionByName, [funnel_report(ev, bk, c) for c in (XX, QX)])
    got, want = together.collect(), apart.collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    by_site = {}
    for r in got:
        by_site.setdefault(r.airline, []).append(r)
    assert set(by_site) == {"XX", "QX"}
    # The abstract popup is relabelled on QX only; anonymous views count on XX only.
    assert {r.module for r in by_site["QX"]} >= {"deals"} and POPUP_ABSTRACT not in {r.module for r in by_site["QX"]}
    assert POPUP_ABSTRACT in {r.module for r in by_site["XX"]}
    assert {r.total_bookings for r in by_site["QX"]} == {3}
    assert {r.total_bookings for r in by_site["XX"]} == {1}


def test_one_site_config_is_unchanged(spark):
    ev, bk = _rows(spark)
    one = funnel_report(ev, bk, all_sites([QX], V2.with_(as_of=END)))
    alone = funnel_report(ev, bk, QX)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, alone.collect()))
