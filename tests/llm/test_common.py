"""Holding intermediate rows."""

import glob
import time

from skyfunnel.llm.common import stored


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in glob.glob(f"{folder}/**/shuffle_*", recursive=True)}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).repartition(3, "id"), "rows")
    until = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert rows.count() == 1000
