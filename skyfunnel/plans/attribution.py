"""Attribution jobs over report interactions and de-duplicated bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig, all_sites, config_from_settings
from skyfunnel.functions import cleaning as C
from skyfunnel.functions import sites as S
from skyfunnel.operators.attribution import VisitorTimeline, touches_before, window_pairs
from skyfunnel.operators.prepare import dedupe_bookings, interactions
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.report import AS_OF
from skyfunnel.sources import read_bookings, read_settings, read_tracking

TOUCH_COLUMNS = ("event_ts", "module", "action", "route")
CREDIT_COLUMNS = (
    "visitor",
    "booking_id",
    "gap_seconds",
    "event_ts",
    "module",
    "action",
    "route",
    "book_ts",
    "booked_route",
    "passengers",
    "price",
)


def _inputs(spark, base, cfg):
    ie = interactions(read_tracking(spark, base), cfg).select("airline", "visitor", *TOUCH_COLUMNS)
    bk = dedupe_bookings(read_bookings(spark, base), cfg)
    return ie, bk


def timeline(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> VisitorTimeline:
    ie, bk = _inputs(spark, base, cfg)
    return VisitorTimeline(ie, bk, TOUCH_COLUMNS, S.window_days(cfg), cfg.bucket_seconds)


def credits(tl: VisitorTimeline) -> DataFrame:
    """Last-touch credit rows with the touch flattened into columns."""
    c = tl.credited()
    return c.select("airline", *[F.col(f"event.{x}").alias(x) if x in TOUCH_COLUMNS else F.col(x) for x in CREDIT_COLUMNS])


def last_touch_credit(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each booking credited to the visitor's nearest earlier interaction in the window."""
    return credits(timeline(spark, base, cfg)).select(*CREDIT_COLUMNS)


def last_touch_credit_all_airlines(spark: SparkSession, base: str) -> DataFrame:
    """Last-touch credit for every configured airline, each with its own start and window.

    The settings table is a short per-site configuration list, read on the
    driver; all sites then run in one attribution plan that looks up each
    row's start and window by its airline.
    """
    rows = sorted(read_settings(spark, base).collect(), key=lambda r: r["airline_code"])
    cfg = all_sites([config_from_settings(r).with_(as_of=AS_OF) for r in rows], DEFAULT)
    return credits(timeline(spark, base, cfg)).select("airline", *CREDIT_COLUMNS)


def attribution_window_pairs(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every interaction paired with each booking it may be credited for; unmatched ones kept."""
    ie, bk = _inputs(spark, base, cfg)
    p = window_pairs(ie, bk.select("airline", "visitor", "book_ts", "booking_id", "booked_route", "passengers", "price"), cfg.window_days)
    return p.select(
        "event_ts", "visitor", "module", "action", "route", "book_ts", "booking_id", "booked_route", "passengers", "price", "gap_seconds"
    )


def touch_rank(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per visitor and booking id: candidate touches, the smallest gap and how many tie at it.

    The smallest gap of a booking is that of its last touch, and the touches that tie are those of the same second up to it.
    """
    ie, bk = _inputs(spark, base, cfg)
    day, second = F.col("event_ts").cast("date").alias("day"), C.epoch_seconds("event_ts").alias("second")
    instants = ie.groupBy("airline", "visitor", day, second, "event_ts").agg(F.count("*").alias("n"))
    so_far = Window.partitionBy("airline", "visitor", "day", "second").orderBy("event_ts")
    instants = instants.withColumn("in_second", F.sum("n").over(so_far))
    key = ["airline", "visitor", "booking_id"]
    firings = touches_before(instants, bk.select(*key, "book_ts"), cfg.window_days, keep=("in_second",))
    gap = C.seconds_between("last.event_ts", "book_ts").alias("gap_seconds")
    per_gap = firings.groupBy(*key, gap).agg(F.sum("touches").alias("pairs"), F.sum("last.in_second").alias("n"))
    g = per_gap.groupBy(*key).agg(F.sum("pairs").alias("pairs"), F.min(F.struct("gap_seconds", "n")).alias("best"))
    return g.select(
        "visitor", "booking_id", "pairs", F.col("best.gap_seconds").alias("best_gap_seconds"), F.col("best.n").alias("best_pairs")
    )


def first_touch_credit(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each booking credited to the visitor's earliest interaction in the window.

    A booking meets only the first touch of each day in its window. Of touches at one instant, one with a module is taken.
    """
    ie, bk = _inputs(spark, base, cfg)
    first = F.min(F.struct("event_ts", F.col("module").isNull().alias("unnamed"), "module")).alias("first")
    days = ie.groupBy("airline", "visitor", F.col("event_ts").cast("date").alias("day")).agg(first)
    booked = F.col("book_ts").cast("date")
    window = F.explode(F.sequence(F.date_sub(booked, cfg.window_days), booked)).alias("day")
    firings = bk.where(F.col("visitor").isNotNull()).select("airline", "visitor", "book_ts", "booking_id", window)
    met = days.join(firings, ["airline", "visitor", "day"]).where(F.col("first.event_ts") < F.col("book_ts"))
    gap = C.seconds_between("first.event_ts", "book_ts")
    # Of equal gaps the earlier touch wins.
    best = F.min(F.struct((-gap).alias("minus_gap"), "first")).alias("best")
    g = met.groupBy("airline", "visitor", "booking_id").agg(best)
    return g.select("visitor", "booking_id", (-F.col("best.minus_gap")).alias("gap_seconds"), "best.first.event_ts", "best.first.module")


def unattributed_bookings(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Priced bookings that no interaction of the same visitor precedes within the window."""
    ie, bk = _inputs(spark, base, cfg)
    tl = VisitorTimeline(ie, bk, TOUCH_COLUMNS, cfg.window_days, cfg.bucket_seconds)
    cols = ("book_ts", "visitor", "booking_id", "booked_route", "price")
    missed = tl.booking_best.where(F.col("best").isNull()).select(*cols)
    anonymous = bk.where(F.col("visitor").isNull()).select(*cols)
    return missed.unionByName(anonymous)


def _credited_with_id(spark, base, cfg) -> DataFrame:
    return credits(timeline(spark, base, cfg)).where(F.col("booking_id").isNotNull())


def time_to_book_histogram(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Credited bookings by whole days from the credited touch to the booking."""
    c = _credited_with_id(spark, base, cfg)
    return c.groupBy(F.floor(F.col("gap_seconds") / 86400).cast("int").alias("gap_days")).agg(
        F.count(F.lit(1)).alias("credited")
    )


def credited_revenue_by_module(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Last-touch bookings, passengers and revenue per original module and interaction day."""
    c = _credited_with_id(spark, base, cfg)
    return c.groupBy(F.col("event_ts").cast("date").alias("search_date"), "module").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("passengers").cast("long").alias("passengers"),
        F.sum("price").cast("decimal(38,2)").alias("revenue"),
    )


def booked_vs_searched_route(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per interaction day, how often the credited booking's route equals the touch's searched route."""
    c = _credited_with_id(spark, base, cfg)
    g = c.groupBy(F.col("event_ts").cast("date").alias("search_date")).agg(
        F.count(F.lit(1)).alias("credited"),
        F.count(F.when(F.col("route") == F.col("booked_route"), 1)).alias("same_route"),
    )
    return g.withColumn("share", F.col("same_route") / F.col("credited"))


def attribution_window_sensitivity(
    spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, windows=(1, 7, 14, 31)
) -> DataFrame:
    """Bookings that get credit at each window length.

    One timeline at the longest window: each firing's best touch is its
    latest, which also has its smallest day difference, so a group is
    credited under window w exactly when one of its firings' best touches
    lies within w days.
    """
    ie, bk = _inputs(spark, base, cfg.with_(window_days=max(windows)))
    tl = VisitorTimeline(ie, bk, TOUCH_COLUMNS, max(windows), cfg.bucket_seconds)
    bb = tl.booking_best.where(F.col("best").isNotNull() & F.col("booking_id").isNotNull())
    diff = F.datediff(F.col("book_ts").cast("date"), F.col("best.ev.event_ts").cast("date"))
    g = bb.groupBy("airline", "visitor", "booking_id").agg(F.min(diff).alias("days"))
    w = F.explode(F.array(*[F.lit(x) for x in windows])).alias("window_days")
    return (
        g.select("days", w)
        .groupBy("window_days")
        .agg(F.count(F.when(F.col("days") <= F.col("window_days"), 1)).alias("credited"))
        .select(F.col("window_days").cast("int"), "credited")
    )


def module_conversion_rates(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per original module: interactions, last-touch credited bookings and their ratio."""
    ie, bk = _inputs(spark, base, cfg)
    tl = VisitorTimeline(ie, bk, TOUCH_COLUMNS, cfg.window_days, cfg.bucket_seconds)
    credited = credits(tl).where(F.col("booking_id").isNotNull()).select("module", F.lit(0).alias("i"), F.lit(1).alias("c"))
    both = ie.select("module", F.lit(1).alias("i"), F.lit(0).alias("c")).unionByName(credited)
    g = both.groupBy("module").agg(F.sum("i").cast("long").alias("interactions"), F.sum("c").cast("long").alias("credited"))
    return g.withColumn("rate", F.when(F.col("interactions") > 0, F.col("credited") / F.col("interactions")))
