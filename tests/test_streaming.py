"""Streaming jobs end equal to their batch counterparts, also across restarts."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from skyfunnel.plans import bookings, events, profiles, streams
from skyfunnel.plans import attribution
from skyfunnel.plans.common import DEFAULT
from skyfunnel.streaming import jobs as S

PAIRS = [
    (streams.stream_tracking_ingest, None),
    (streams.stream_booking_dedupe, bookings.dedupe_bookings),
    (streams.stream_passive_funnel, events.daily_passive_funnel),
    (streams.stream_payload_quality, profiles.payload_quality_profile),
    (streams.stream_airline_booking_totals, bookings.airline_booking_totals),
    (streams.stream_last_touch_credit, attribution.last_touch_credit),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, sf001, stream_job, batch_job):
    got = stream_job(spark, sf001)
    if batch_job is None:
        from skyfunnel.plans.storage import ingest_tracking_events

        want = ingest_tracking_events(spark, sf001)
    else:
        want = batch_job(spark, sf001)
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)


def _landing(src_file: str, parts: int):
    """Split a table into ``parts`` files in arrival order, to drop into a landing folder."""
    t = pq.read_table(src_file)
    n = t.num_rows
    return [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]


def test_restart_resumes_without_loss_or_double_count(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    slices = _landing(os.path.join(sf001, "booking_confirmations.parquet"), 3)
    # The last drop repeats the first one: every row of it arrives again later.
    drops = [slices[0], slices[1], slices[2], slices[0]]
    out, ck = os.path.join(work, "totals"), os.path.join(work, "ck")
    for i, part in enumerate(drops):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
        # each run starts, catches up and stops: a restart on the same checkpoint
        S.run_until_caught_up(S.stream_airline_booking_totals(S.booking_stream(spark, landing), DEFAULT.booking_totals_start, out, ck))
    got = rows_of_spark(S.booking_totals(spark, out))
    want = rows_of_spark(bookings.airline_booking_totals(spark, sf001))
    assert got == want

    out2, ck2 = os.path.join(work, "dedupe"), os.path.join(work, "ck2")
    for _ in range(2):
        S.run_until_caught_up(S.stream_dedupe_bookings(S.booking_stream(spark, landing), DEFAULT, out2, ck2))
    got = rows_of_spark(spark.read.parquet(out2))
    want = rows_of_spark(bookings.dedupe_bookings(spark, sf001))
    assert got == want


@pytest.mark.parametrize("stream_job", [p[0] for p in PAIRS], ids=[p[0].__name__ for p in PAIRS])
def test_registered_job_resumes_at_its_destination(spark, sf001, tmp_path, stream_job):
    """A second start at the same destination finds nothing new, so it returns the same rows without counting any twice."""
    base, out = sf001.replace("sf0.01", "sf0.001"), str(tmp_path)
    first = rows_of_spark(stream_job(spark, base, out=out))
    commits = {str(p) for p in tmp_path.rglob("commits/*") if p.name.isdigit()}
    assert first and commits
    assert rows_of_spark(stream_job(spark, base, out=out)) == first
    assert {str(p) for p in tmp_path.rglob("commits/*") if p.name.isdigit()} == commits


@pytest.mark.parametrize("stream_job", [p[0] for p in PAIRS], ids=[p[0].__name__ for p in PAIRS])
def test_table_may_be_a_folder_of_files(spark, sf001, tmp_path, stream_job):
    base = sf001.replace("sf0.01", "sf0.001")
    for table in ("tracking_events", "booking_confirmations"):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()
        for i, part in enumerate(_landing(f"{base}/{table}.parquet", 3)):
            pq.write_table(part, folder / f"part-{i}.parquet")
    want = rows_of_spark(stream_job(spark, base))
    assert want and rows_of_spark(stream_job(spark, str(tmp_path))) == want


def test_late_nearer_touch_replaces_credit_and_old_days_stay_unread(spark, sf001, tmp_path):
    """Rows arrive in drops of two weeks, each tenth touch a drop late; the first days are made unreadable before the last drops."""
    landing, days = tmp_path / "landing", 14
    landing.mkdir()
    con = duckdb.connect()
    for table in ("tracking_events", "booking_confirmations"):
        late = f"CASE WHEN hash(__createdat) % 10 = 0 AND '{table}' = 'tracking_events' THEN 1 ELSE 0 END"
        con.execute(f"CREATE TABLE {table} AS SELECT *, datediff('day', DATE '2024-01-01', CAST(__createdat AS DATE)) // {days} + {late} AS part FROM '{sf001}/{table}.parquet'")
    parts = [r[0] for r in con.execute("SELECT DISTINCT part FROM tracking_events UNION SELECT part FROM booking_confirmations ORDER BY 1").fetchall()]
    out, seen = str(tmp_path / "out"), []
    for part in parts:
        for table in ("tracking_events", "booking_confirmations"):
            con.execute(f"COPY (SELECT * EXCLUDE (part) FROM {table} WHERE part = {part}) TO '{landing}/{table}-{part}.parquet' (FORMAT parquet)")
        S.run_until_caught_up(
            S.stream_last_touch_credit(
                S.tracking_stream(spark, str(landing), "tracking_events-*.parquet"),
                S.booking_stream(spark, str(landing), "booking_confirmations-*.parquet"),
                DEFAULT, f"{out}/history", f"{out}/credits", f"{out}/checkpoint",
            )
        )
        seen.append(S.current_credits(spark, f"{out}/credits").agg({"gap_seconds": "sum"}).first()[0])
        if part == parts[-3]:  # the last drops can't look back as far as the first days
            for first_days in sorted((tmp_path / "out" / "history").glob("day=2024-01-*"))[:5]:
                for file in first_days.rglob("*.parquet"):
                    file.write_bytes(b"unreadable")
                for file in first_days.rglob(".*.crc"):
                    file.write_bytes(b"")
    want = attribution.last_touch_credit(spark, sf001)
    assert len(set(seen)) > 1
    assert rows_of_spark(S.current_credits(spark, f"{out}/credits").select(*want.columns)) == rows_of_spark(want)
