"""Readers for the three input tables.

Every reader passes an explicit schema, so a scan never infers types and
Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACKING = "tracking_events"
BOOKINGS = "booking_confirmations"
SETTINGS = "report_settings"

TRACKING_SCHEMA = T.StructType(
    [
        T.StructField("__createdat", T.TimestampNTZType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("event_action", T.StringType()),
        T.StructField("variables", T.StringType()),
    ]
)

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("__createdat", T.TimestampNTZType()),
        T.StructField("airlineiatacode", T.StringType()),
        T.StructField("emcid", T.StringType()),
        T.StructField("farenetconfirmationid", T.StringType()),
        T.StructField("departureairportiatacode", T.StringType()),
        T.StructField("arrivalairportiatacode", T.StringType()),
        T.StructField("passengercount", T.IntegerType()),
        T.StructField("totalpriceusd", T.DecimalType(18, 2)),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("airline_code", T.StringType()),
        T.StructField("report_start", T.DateType()),
        T.StructField("totals_start", T.DateType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("lookback_rows", T.IntegerType()),
        T.StructField("popup_modules", T.ArrayType(T.StringType())),
        T.StructField("keep_anonymous_views", T.BooleanType()),
        T.StructField("fare_precision", T.IntegerType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_tracking(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(TRACKING_SCHEMA).parquet(table_path(base, TRACKING))


def read_bookings(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(BOOKING_SCHEMA).parquet(table_path(base, BOOKINGS))


def read_settings(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(SETTINGS_SCHEMA).parquet(table_path(base, SETTINGS))
