"""Streaming jobs: ingest, de-duplication, incremental funnels and totals, attribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.attribution import VisitorTimeline
from skyfunnel.operators.prepare import dedupe_bookings, interactions, passive_events, typed_events
from skyfunnel.operators.quality import payload_quality
from skyfunnel.sources.ingest import quarantined, typed_tracking
from skyfunnel.sources.store import stored_rows
from skyfunnel.sources.tables import BOOKING_SCHEMA, TRACKING_SCHEMA

# Rows may arrive up to seven days after later-stamped rows; state is kept
# for one day more than that, so no promised row is ever treated as late.
LATENESS = "8 days"


def read_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder`` whose names match ``glob``."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def tracking_stream(spark, folder, glob="*.parquet", max_files=None) -> DataFrame:
    return read_stream(spark, folder, TRACKING_SCHEMA, glob, max_files)


def booking_stream(spark, folder, glob="*.parquet", max_files=None) -> DataFrame:
    return read_stream(spark, folder, BOOKING_SCHEMA, glob, max_files)


def table_stream(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """A file stream of table ``name`` under ``base``, whether it is one Parquet file or a folder of them."""
    # As a glob, the path may also be that of a single file.
    return spark.readStream.schema(schema).parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")


def run_until_caught_up(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    """Store one micro-batch's rows under its batch id (idempotent on replay)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .parquet(path)
    )


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_cols=()) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    return w.outputMode("append").trigger(availableNow=True).start()


def _batches(df: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    """Run ``fn`` on each micro-batch, which is computed once however often ``fn`` reads it."""

    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return df.writeStream.foreachBatch(kept).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# --- ingest -----------------------------------------------------------------


def stream_ingest_tracking(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> list[StreamingQuery]:
    """Append typed rows to a day-partitioned table and malformed rows to a quarantine folder."""
    good = _file_sink(typed_tracking(stream), table, f"{checkpoint}/table", ["event_date"])
    bad = _file_sink(quarantined(stream), quarantine, f"{checkpoint}/quarantine", ["event_date"])
    return [good, bad]


def _watermarked(df: DataFrame, ts: str) -> DataFrame:
    """Add the zoned copy of ``ts`` that streaming watermarks need and watermark it."""
    return df.withColumn("__wm", F.col(ts).cast("timestamp")).withWatermark("__wm", LATENESS)


def stream_dedupe_bookings(stream: DataFrame, cfg: ReportConfig, table: str, checkpoint: str) -> StreamingQuery:
    """Each distinct priced booking firing of one airline, emitted once.

    The de-duplication key contains the booking time, so state older than
    the watermark can be dropped: an exact repeat arriving later than that
    carries the same old time and is discarded as late, which is what a
    repeat should be.
    """
    rows = in_window_bookings(_watermarked(stream, "__createdat"), cfg).select(
        F.col("__createdat").alias("book_ts"),
        F.upper("airlineiatacode").alias("airline"),
        F.col("emcid").alias("visitor"),
        F.col("farenetconfirmationid").alias("booking_id"),
        F.col("passengercount").alias("passengers"),
        F.col("totalpriceusd").alias("price"),
        F.col("departureairportiatacode").alias("dep_raw"),
        F.col("arrivalairportiatacode").alias("arr_raw"),
        "__wm",
    )
    deduped = rows.dropDuplicates(rows.columns)
    out = deduped.select(
        "book_ts",
        "visitor",
        "booking_id",
        C.route_label("dep_raw", "arr_raw").alias("booked_route"),
        "passengers",
        "price",
        F.col("booking_id").isNotNull().cast("long").alias("conversions"),
    )
    return _file_sink(out, table, checkpoint)


# --- incremental aggregates ---------------------------------------------------


PASSIVE_KEYS = ("search_date", "page_type", "site_edition", "module", "device", "url")


def stream_passive_funnel(stream: DataFrame, cfg: ReportConfig, increments: str, published: str, checkpoint: str) -> StreamingQuery:
    """Daily distinct-instant impressions and page views, kept current.

    A streaming de-duplication on (day dimensions, action, instant) emits
    every distinct instant once; each micro-batch stores its per-group
    increments and republishes the days it touched.
    """
    pe = _watermarked(passive_events(stream, cfg), "event_ts").select(*PASSIVE_KEYS, "action", "event_ts", "__wm")
    distinct_instants = pe.dropDuplicates([*PASSIVE_KEYS, "action", "event_ts", "__wm"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        act = F.col("action")
        inc = batch.groupBy(*PASSIVE_KEYS).agg(
            F.count(F.when(act == C.IMPRESSION, 1)).alias("impressions"),
            F.count(F.when(act == C.PAGEVIEW, 1)).alias("pageviews"),
        )
        write_batch(inc, increments, batch_id, ["search_date"])
        days = [r.search_date for r in inc.select("search_date").distinct().collect()]
        if days:
            _republish(batch.sparkSession, increments, published, "search_date", days, PASSIVE_KEYS, ("impressions", "pageviews"))

    return _batches(distinct_instants, on_batch, checkpoint)


def _republish(spark, increments, published, day_col, days, keys, measures) -> None:
    """Recompute and replace the published rows of the given days from all increments."""
    inc = spark.read.parquet(increments).where(F.col(day_col).isin(days))
    totals = inc.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(published)
    )


QUALITY_MEASURES = (
    "rows",
    "null_payload",
    "malformed_payload",
    "no_visitor",
    "bad_fare",
    "null_action",
    "null_module",
    "test_host",
)


def stream_payload_quality(stream: DataFrame, increments: str, published: str, checkpoint: str) -> StreamingQuery:
    """Per-airline, per-day payload quality counts, kept current. Counts are additive, so no state."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        inc = payload_quality(typed_events(batch))
        write_batch(inc, increments, batch_id, ["event_date"])
        days = [r.event_date for r in inc.select("event_date").distinct().collect()]
        if days:
            _republish(batch.sparkSession, increments, published, "event_date", days, ("airline", "event_date"), QUALITY_MEASURES)

    return _batches(stream, on_batch, checkpoint)


def stream_airline_booking_totals(stream: DataFrame, totals_start, increments: str, checkpoint: str) -> StreamingQuery:
    """Exact distinct booking ids per airline, kept current.

    The de-duplication state holds every (airline, id) seen, because a
    re-fired id may come back at any time; it is partitioned across tasks
    like any shuffle. A NULL id keeps one row per airline so an airline
    with only NULL ids reports 0.
    """
    ids = stream.where(F.col("__createdat") >= C.ts_literal(totals_start)).select(
        F.upper("airlineiatacode").alias("airline"), F.col("farenetconfirmationid").alias("booking_id")
    )
    first_seen = ids.dropDuplicates(["airline", "booking_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("airline").agg(F.count("booking_id").alias("new_ids")), increments, batch_id)

    return _batches(first_seen, on_batch, checkpoint)


def booking_totals(spark: SparkSession, increments: str) -> DataFrame:
    inc = spark.read.parquet(increments)
    return inc.groupBy("airline").agg(F.sum("new_ids").cast("long").alias("total_bookings"))


# --- attribution ----------------------------------------------------------------

CREDIT_SCHEMA = """airline string, visitor string, booking_id string, gap_seconds long, event_ts timestamp_ntz, module string, action string,
    route string, book_ts timestamp_ntz, booked_route string, passengers int, price decimal(18,2)"""


def _as_history(events: DataFrame, bookings: DataFrame) -> DataFrame:
    none = lambda t: F.lit(None).cast(t)
    ev = events.select(
        F.lit("e").alias("kind"), "airline", "visitor", F.col("event_ts").alias("ts"), "module", "action", "route",
        none("string").alias("booking_id"), none("int").alias("passengers"), none("decimal(18,2)").alias("price"),
        none("string").alias("dep_raw"), none("string").alias("arr_raw"),
    )
    bk = bookings.select(
        F.lit("b").alias("kind"), F.upper("airlineiatacode").alias("airline"), F.col("emcid").alias("visitor"),
        F.col("__createdat").alias("ts"), none("string").alias("module"), none("string").alias("action"),
        none("string").alias("route"), F.col("farenetconfirmationid").alias("booking_id"),
        F.col("passengercount").alias("passengers"), F.col("totalpriceusd").alias("price"),
        F.col("departureairportiatacode").alias("dep_raw"), F.col("arrivalairportiatacode").alias("arr_raw"),
    )
    return ev.unionByName(bk)


def _credits_from_history(hist: DataFrame, cfg: ReportConfig) -> DataFrame:
    ev = hist.where(F.col("kind") == "e").select("airline", "visitor", F.col("ts").alias("event_ts"), "module", "action", "route")
    raw_bk = hist.where(F.col("kind") == "b").select(
        F.col("ts").alias("__createdat"), F.col("airline").alias("airlineiatacode"), F.col("visitor").alias("emcid"),
        F.col("booking_id").alias("farenetconfirmationid"), F.col("dep_raw").alias("departureairportiatacode"),
        F.col("arr_raw").alias("arrivalairportiatacode"), F.col("passengers").alias("passengercount"),
        F.col("price").alias("totalpriceusd"),
    )
    bk = dedupe_bookings(raw_bk, cfg)
    tl = VisitorTimeline(ev, bk, ("event_ts", "module", "action", "route"), cfg.window_days, cfg.bucket_seconds)
    c = tl.credited()
    return c.select(
        "airline", "visitor", "booking_id", "gap_seconds",
        *[F.col(f"event.{x}").alias(x) for x in ("event_ts", "module", "action", "route")],
        "book_ts", "booked_route", "passengers", "price",
    )


def stream_last_touch_credit(
    events: DataFrame, bookings: DataFrame, cfg: ReportConfig, history: str, credits: str, checkpoint: str
) -> StreamingQuery:
    """Last-touch credit kept current as interactions and bookings arrive, in any order.

    Each micro-batch adds its rows to a history partitioned by day, then works out the credit of the bookings it may
    change: those of its visitors from its first day until the attribution window after its last day. Only the days that such
    bookings can look back on are read, so a batch costs the same however long the history is; older days could be
    removed. What a batch finds is stored as one more candidate per visitor and booking id. A nearer touch that arrives
    late thus wins over the earlier credit when ``current_credits`` picks the best candidate.
    """
    both = _as_history(interactions(events, cfg), in_window_bookings(bookings, cfg)).withColumn("day", F.col("ts").cast("date"))
    window = dt.timedelta(days=cfg.window_days)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        write_batch(batch, history, batch_id, ["day"])
        touched = batch.select("airline", "visitor").where(F.col("visitor").isNotNull()).distinct()
        stored = batch.sparkSession.read.schema(batch.schema).parquet(history)
        near = stored.where(F.col("day").between(F.lit(first - window), F.lit(last + window)))
        open_rows = near.where((F.col("kind") == "e") | (F.col("day") >= F.lit(first)))
        write_batch(_credits_from_history(open_rows.join(touched, ["airline", "visitor"], "left_semi"), cfg), credits, batch_id)

    return _batches(both, on_batch, checkpoint)


def in_window_bookings(bookings: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Priced booking firings of one airline since the start day (not yet de-duplicated)."""
    return bookings.where(
        (F.col("__createdat") >= C.ts_literal(cfg.start))
        & (F.upper("airlineiatacode") == F.lit(cfg.airline))
        & F.col("totalpriceusd").isNotNull()
    )


def current_credits(spark: SparkSession, credits: str) -> DataFrame:
    """The best stored credit of every (airline, visitor, booking id), by the order of ``VisitorTimeline.credited``.

    NULL ids form one group. More touches can only improve a credit, so the best of all batches is the current one.
    """
    c = stored_rows(spark, credits, CREDIT_SCHEMA).drop("batch_id")
    keys = ["airline", "visitor", "booking_id"]
    order = [F.col("gap_seconds"), *C.nulls_last(F.col("module")), *C.nulls_last(F.col("route")), -F.col("price"), -C.epoch_micros("event_ts")]
    order += [*C.nulls_last(F.col("action")), F.col("book_ts"), *C.nulls_last(F.col("booked_route")), *C.nulls_last(F.col("passengers"))]
    rank = F.struct(*[x.alias(f"k{i}") for i, x in enumerate(order)], F.struct(*[x for x in c.columns if x not in keys]).alias("credit"))
    return c.groupBy(*keys).agg(F.min(rank).alias("best")).select(*keys, "best.credit.*")


__all__ = [
    "LATENESS",
    "booking_stream",
    "booking_totals",
    "current_credits",
    "read_stream",
    "run_until_caught_up",
    "stream_airline_booking_totals",
    "stream_dedupe_bookings",
    "stream_ingest_tracking",
    "stream_last_touch_credit",
    "stream_passive_funnel",
    "stream_payload_quality",
    "table_stream",
    "tracking_stream",
]
