"""Files that arrive late, twice or under another name, and a load that was stopped (all rows are made up)."""

import pytest
from rows import events

from skyfunnel.sources import arrivals

FIRST = [("2024-02-05 10:00:00", "v1", "m", "fsi", "10"), ("2024-02-05 10:00:00", "v1", "m", "fsi", "10"), ("2024-02-06 09:00:00", "v2", "m", "fsi", "10")]
LATE = [("2024-02-05 11:00:00", "v3", "m", "fsi", "10"), ("2024-02-05 12:00:00", "v4", "m", "fsi", "10", {"__raw__": "{broken"})]


def delivered(spark, rows, path):
    events(spark, rows).coalesce(1).write.parquet(str(path))
    return str(path)


def counts(spark, files, store):
    found = arrivals.load_arrivals(spark, files, store, "tracking_events").collect()
    return {str(r.row_date)[-2:]: (r.delivered, r.loaded, r.stored) for r in found}


def test_late_rows_join_their_day_and_repeats_load_once(spark, tmp_path):
    store, first, late = str(tmp_path / "store"), delivered(spark, FIRST, tmp_path / "a"), delivered(spark, LATE, tmp_path / "b")
    renamed = delivered(spark, FIRST, tmp_path / "c")
    assert counts(spark, [first], store) == {"05": (2, 2, 2), "06": (1, 1, 1)}
    assert counts(spark, [late, renamed], store) == {"05": (4, 2, 4), "06": (1, 0, 1)}
    assert counts(spark, [first], store) == {"05": (2, 0, 4), "06": (1, 0, 1)}
    assert [r.variables for r in spark.read.parquet(f"{store}/quarantine").collect()] == ["{broken"]


def test_a_stopped_load_is_repeated_without_doubling(spark, tmp_path, monkeypatch):
    store, first = str(tmp_path / "store"), delivered(spark, FIRST, tmp_path / "a")

    def stop(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(arrivals, "quarantined", stop)  # the events are written by then, the record isn't
        arrivals.load_arrivals(spark, [first], store, "tracking_events")
    assert spark.read.parquet(f"{store}/tracking_events").count() == 3
    assert counts(spark, [first, delivered(spark, LATE, tmp_path / "b")], store) == {"05": (4, 4, 4), "06": (1, 1, 1)}


def test_arriving_rows_are_written_where_they_are_read(spark, sf001, tmp_path, monkeypatch):
    plans, written = [], arrivals._written

    def seen(rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        written(rows, *rest)

    monkeypatch.setattr(arrivals, "_written", seen)
    arrivals.load_arrivals(spark, [f"{sf001}/booking_confirmations.parquet"], str(tmp_path), "booking_confirmations")
    assert plans and not [p for p in plans if "Exchange hashpartitioning" in p]
