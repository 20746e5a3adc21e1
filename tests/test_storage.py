"""Stored reports stay equal to a full recomputation, and payload and fare texts are read exactly."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from rows import bookings, events

from skyfunnel.functions.payload import with_payload
from skyfunnel.operators.graph import connected_components
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.storage import dashboard_extracts, report_v2_backfill, report_v2_daily_refresh
from skyfunnel.sources.ingest import replace_days
from skyfunnel.sources.tables import SETTINGS_SCHEMA


def test_refresh_equals_backfill(spark, sf001, tmp_path):
    table = str(tmp_path / "report")
    full = Counter(map(tuple, report_v2_backfill(spark, sf001, table=table).collect()))
    assert Counter(map(tuple, report_v2_daily_refresh(spark, sf001, DEFAULT, table).collect())) == full
    assert full


def test_days_without_rows_are_emptied(spark, tmp_path):
    table = str(tmp_path / "days")
    day = lambda n: dt.date(2024, 1, n)
    rows = spark.createDataFrame([(n, day(n)) for n in range(1, 6)], "value int, day date")
    replace_days(rows, table, "day", day(1), day(6))
    replace_days(rows.where("value != 3").withColumn("value", F.col("value") + 10), table, "day", day(2), day(5))
    assert sorted(r.value for r in spark.read.schema(rows.schema).parquet(table).collect()) == [1, 5, 12, 14]


def test_extracts_of_emptied_days_are_cleared(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    settings = spark.createDataFrame([("XX", day, day, 31, 10, ["em-booking-popup"], True, 10)], SETTINGS_SCHEMA)
    views = [(f"2024-02-0{n} 10:00:00", "v", "em-grid", "pageview", "0") for n in (1, 2, 3)]
    found = []
    for name, kept in (("before", views), ("after", views[:1] + views[2:])):
        settings.write.parquet(str(tmp_path / name / "report_settings.parquet"))
        events(spark, kept).write.parquet(str(tmp_path / name / "tracking_events.parquet"))
        bookings(spark, []).write.parquet(str(tmp_path / name / "booking_confirmations.parquet"))
        rows = dashboard_extracts(spark, str(tmp_path / name), str(tmp_path / "extracts")).collect()
        found.append(sorted(r.search_date.day for r in rows))
    assert found == [[1, 2, 3], [1, 3]]


def test_payload_texts(spark):
    texts = {
        '{"tpu":120.50}': "120.50",
        '{"tpu":1e2}': "1e2",
        '{"tpu" : "120.50", "x":{"y":1}} ': "120.50",
        '{"tpu":"99","x":{"tpu":7}}': "99",
        '{"x":{"tpu":7},"tpu":"99"}': "99",
        '{"x":{"tpu":7},"tpu":99.50}': "99.50",
        '{"x":"\\"tpu\\":5, 6","tpu":-0.10,"y":[1,{"tpu":2}]}': "-0.10",
        '{"x":{"tpu":7}}': "",
        '{"tpu":{"tpu":7}}': '{"tpu":7}',
        '{"tpu":"1"}]': "",
        '{"tpu":"1"}] trailing': "",
        '{"tpu":"1"},{"end of payload":"1"}] trailing': "",
        '{"tpu":"a"} junk': "",
        '{"tpu":"a"}{"tpu":"b"}': "",
        '{"tpu":"a"},{"tpu":"b"}': "",
        '{"tpu":"a"': "",
        '[{"tpu":"a"}]': "",
        "{}": "",
        "": "",
    }
    found = with_payload(spark.createDataFrame([(t,) for t in texts], "variables string"), keys=("tpu",), ok_name="ok").collect()
    assert {r.variables: r.tpu for r in found} == texts
    assert {r.variables for r in found if r.ok} == {t for t, value in texts.items() if value} | {"{}", '{"x":{"tpu":7}}'}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"v{i:03}", f"v{i + 1:03}") for i in range(200)], "a string, b string")
    found = connected_components(links, "a", "b").collect()
    assert len(found) == 201 and {r.component for r in found} == {"v000"}
