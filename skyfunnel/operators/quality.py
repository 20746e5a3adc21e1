"""Data-quality counts of typed tracking rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfunnel.config import TEST_HOST_PATTERNS
from skyfunnel.functions import cleaning as C


def payload_quality(ev: DataFrame) -> DataFrame:
    """Quality counts of typed tracking rows per airline and day."""
    fare_ok = F.replace(F.replace("fare_raw", F.lit("n/a"), F.lit("0")), F.lit("NaN"), F.lit("0")).try_cast(
        "decimal(10,2)"
    )
    return ev.groupBy("airline", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("variables").isNull(), 1)).alias("null_payload"),
        F.count(F.when(F.col("variables").isNotNull() & ~F.col("payload_ok"), 1)).alias("malformed_payload"),
        F.count(F.when(F.col("visitor").isin(*C.UNKNOWN_VISITORS), 1)).alias("no_visitor"),
        F.count(F.when((F.col("fare_raw") != "") & fare_ok.isNull(), 1)).alias("bad_fare"),
        F.count(F.when(F.col("action").isNull(), 1)).alias("null_action"),
        F.count(F.when(F.col("module").isNull(), 1)).alias("null_module"),
        F.count(F.when(C.test_host("url_raw", TEST_HOST_PATTERNS), 1)).alias("test_host"),
    )
