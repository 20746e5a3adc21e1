"""The nightly store follows its sources: changed and emptied days, stops midway, and reruns."""

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import rows_of_spark

from skyfunnel.operators.report import REPORT_COLUMNS
from skyfunnel.plans import nightly
from skyfunnel.plans.report import REPORT_SCHEMA
from skyfunnel.plans.storage import report_all_airlines
from skyfunnel.sources.store import stored_rows


class Stopped(Exception):
    pass


def contents(spark, store):
    return [rows_of_spark(stored_rows(spark, f"{store}/{folder}", REPORT_SCHEMA).select(*REPORT_COLUMNS)) for folder in ("report", "extracts")]


def test_store_follows_its_sources(spark, sf001, tmp_path, monkeypatch):
    small = sf001.replace("sf0.01", "sf0.001")
    base, store = tmp_path / "source", str(tmp_path / "store")
    base.mkdir()
    tables = {name: pq.read_table(f"{small}/{name}.parquet") for name in ("tracking_events", "booking_confirmations", "report_settings")}

    def deliver(name, table):
        pq.write_table(table, base / f"{name}.parquet.new")
        (base / f"{name}.parquet.new").replace(base / f"{name}.parquet")

    for name, table in tables.items():
        deliver(name, table)
    first = rows_of_spark(nightly.nightly_dashboard_run(spark, str(base), store))
    events = tables["tracking_events"]
    assert sum(r[2] for r in first) > 1000 and sum(r[5] for r in first) > 10
    assert contents(spark, store)[0] == contents(spark, store)[1] == rows_of_spark(report_all_airlines(spark, str(base)))

    # Nothing has changed, so nothing is written.
    with monkeypatch.context() as m:
        m.setattr(nightly, "replace_parts", lambda *_: pytest.fail("rewritten"))
        assert rows_of_spark(nightly.nightly_dashboard_run(spark, str(base), store)) == first

    # One day is emptied, another one loses half of its rows and repeats the rest; the run stops after each step in turn.
    day = pc.cast(events["__createdat"], pa.date32())
    emptied, changed = dt.date(2024, 3, 5), dt.date(2024, 3, 12)
    some = events.filter(pc.equal(day, changed))
    assert pc.sum(pc.equal(day, emptied)).as_py() and len(some) > 1
    deliver("tracking_events", pa.concat_tables([events.filter(pc.and_(pc.not_equal(day, emptied), pc.not_equal(day, changed))), *[some[: len(some) // 2]] * 2]))
    write = nightly.replace_parts
    for stop in ("quarantine", "report", "extracts"):
        with monkeypatch.context() as m:

            def stopping(df, path, keys, parts, stop=stop):
                if path.endswith(stop):
                    raise Stopped
                write(df, path, keys, parts)

            m.setattr(nightly, "replace_parts", stopping)
            with pytest.raises(Stopped):
                nightly.nightly_dashboard_run(spark, str(base), store)
    resumed = rows_of_spark(nightly.nightly_dashboard_run(spark, str(base), store))
    afresh = str(tmp_path / "afresh")
    assert resumed == rows_of_spark(nightly.nightly_dashboard_run(spark, str(base), afresh)) != first
    assert contents(spark, store) == contents(spark, afresh)
    assert not [r for r in resumed if r[1] == emptied and r[2]]
