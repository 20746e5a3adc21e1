"""Jobs that use a parsed table several times read and parse it once."""

import pytest
from skyfunnel.sources import read_bookings, read_tracking
from skyfunnel.sources.erasure import erase_visitors


def counted(df, seen):
    """``df``, whose rows are added to the accumulator ``seen`` each time they are computed."""

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_erasure_reads_requests_once(spark, sf001, tmp_path):
    base, seen = sf001.replace("sf0.01", "sf0.001"), spark.sparkContext.accumulator(0)
    bookings = read_bookings(spark, base)
    requests = bookings.selectExpr("emcid as visitor").distinct().limit(20)
    wanted = requests.count()
    days = erase_visitors(read_tracking(spark, base), bookings, counted(requests, seen), str(tmp_path))
    assert days.agg({"kept": "sum"}).first()[0] > 0
    assert seen.value == wanted
