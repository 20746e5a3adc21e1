"""Page module jobs against SQL over single events, and against plain versions on rows made up for the tests."""

import datetime as dt
import random
import statistics

import pytest
from compare import assert_same_rows, duck
from rows import bookings, events

from skyfunnel.operators.median import middle_values
from skyfunnel.plans import module_sql as M
from skyfunnel.plans import modules
from skyfunnel.plans.common import DEFAULT

CASES = [
    (modules.tracking_outages, M.TRACKING_OUTAGES_SQL),
    (modules.module_journey_funnel, M.MODULE_JOURNEY_FUNNEL_SQL),
    (modules.module_exposure_lift, M.MODULE_EXPOSURE_LIFT_SQL),
    (modules.airline_peer_benchmark, M.AIRLINE_PEER_BENCHMARK_SQL),
    (modules.first_fare_response, M.FIRST_FARE_RESPONSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_middle_values(spark):
    r = random.Random(2)
    groups = {k: [r.choice([r.randrange(50), r.randrange(10**6)]) for _ in range(n)] for k, n in {"a": 1, "b": 2, "c": 301, "d": 1000}.items()}
    groups["e"] = [7] * 40
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    want = {k: (statistics.median_low(v), statistics.median_high(v)) for k, v in groups.items()}
    for width in (1, 30, 10**7):
        assert {x.k: (x.low, x.high) for x in middle_values(rows, ["k"], "v", width).collect()} == want
    assert middle_values(rows.where("false"), ["k"], "v", 10).collect() == []


def test_outages_of_a_silent_and_a_failing_module(spark):
    first = dt.date(2024, 1, 1)
    counts = {("XX", None): lambda d: 0 if 40 <= d < 43 else 12, (None, "m"): lambda d: 4 if d in (30, 50) else 10, ("XX", "quiet"): lambda d: 0 if d > 30 else 9}
    rows = [(a, m, first + dt.timedelta(days=d)) for (a, m), n in counts.items() for d in range(60) for _ in range(n(d))]
    found = modules.outages(spark.createDataFrame(rows, "airline string, module string, day date"), first + dt.timedelta(days=28), first + dt.timedelta(days=60))
    day = [first + dt.timedelta(days=d) for d in range(60)]
    assert {tuple(x) for x in found.collect()} == {("XX", None, day[40], day[42], 3, 0, 36.0), (None, "m", day[30], day[30], 1, 4, 6.0), (None, "m", day[50], day[50], 1, 4, 6.0)}


def test_versions_differ_in_anonymous_views_and_popup_searches(spark, tmp_path):
    events(
        spark,
        [
            ("2024-02-01 10:00:00", "v", "em-grid", "open-booking-popup", "10"),
            ("2024-02-01 10:00:05", "v", "em-booking-popup-abstract", "fsi", "20"),
            ("2024-02-01 11:00:00", "n/a", "em-grid", "pageview", "0"),
            ("2024-02-01 11:00:01", "v", "em-grid", "pageview", "0"),
        ],
    ).write.parquet(str(tmp_path / "tracking_events.parquet"))
    bookings(spark, [("b", "2024-02-02 10:00:00", "v", "MIA", "JFK", 2, "100")]).write.parquet(str(tmp_path / "booking_confirmations.parquet"))
    found = {(x.module, x.measure): (x.v1, x.v2, x.change) for x in modules.report_version_comparison(spark, str(tmp_path), DEFAULT).collect()}
    assert found["em-grid", "pageviews"] == (1, 2, 1)
    assert found["em-grid", "searches"] == (1, 0, -1)
    assert found["em-grid", "revenue_usd"] == (100, 0, -100)
    assert found["em-booking-popup-abstract", "searches"] == (0, 1, 1)
    assert found["em-booking-popup-abstract", "avg_searched_fare"] == (None, 20, None)
    assert len(found) == 2 * len(modules.COMPARED)
