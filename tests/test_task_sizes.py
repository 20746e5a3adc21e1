"""Larger tables are shared out over more tasks, so that a task's memory doesn't grow with them."""

import pytest

from skyfunnel import session
from skyfunnel.plans import journeys, profiles
from skyfunnel.sources import read_tracking


@pytest.mark.parametrize("job", [profiles.duplicate_event_rows, journeys.visitor_sessions])
def test_tasks_grow_with_the_table(spark, sf001, monkeypatch, job):
    base = sf001.replace("sf0.01", "sf0.001")
    monkeypatch.setattr(session, "ROWS_PER_TASK", read_tracking(spark, base).count() // 20)
    assert job(spark, base).rdd.getNumPartitions() >= 20
