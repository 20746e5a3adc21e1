"""What visitors do over time: visits, ways to a booking, weekly return, and routes searched together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.functions.payload import with_payload
from skyfunnel.operators.prepare import interactions
from skyfunnel.plans.attribution import last_touch_credit
from skyfunnel.plans.common import DEFAULT
from skyfunnel.session import checkpointed, tasks_for
from skyfunnel.sources import read_bookings, read_tracking

VISIT_GAP_SECONDS = 1800
#: A visitor's routes are paired in blocks of this many, each in a task of its own.
ROUTES_AT_ONCE = 500


def known_visitor_events(raw: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``ts``, upper-cased ``airline``, ``module``, ``action``, ``visitor`` and more payload keys of all events with a known visitor."""
    df = raw.select(
        F.col("__createdat").alias("ts"),
        F.upper("airline_code").alias("airline"),
        F.col("event_category").alias("module"),
        F.col("event_action").alias("action"),
        "variables",
    )
    df = with_payload(df, keys=("emcid", *keys), names={"emcid": "visitor"})
    return df.where(C.known_visitor("visitor")).drop("variables")


def sessions(events: DataFrame, bookings: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, tasks: int | None = None) -> DataFrame:
    """Visits of each ``visitor`` and ``airline``: runs of events at most ``gap_seconds`` apart, with the bookings made in them.

    Events are first summed up by slots as long as the gap, because two events in one slot always belong to one
    visit. Only these partial visits, at most one per slot, are put in order and merged, so the busiest visitor
    adds no more rows to a task than there are slots. A booking belongs to the visit it falls into or follows by at most the gap.
    The rows are shared out over ``tasks`` tasks, or as the session is set.
    """
    gap = gap_seconds * 1_000_000
    us = C.epoch_micros("ts")
    module = [F.col("module").isNull().alias("unnamed"), "module"]
    entry, leaving = F.struct(us.alias("at"), *module), F.struct((-us).alias("minus_at"), *module)
    who = ["visitor", "airline"]
    totals = ["events", "searches", "popup_opens"]

    def shared(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    slots = shared(events.withColumn("slot", F.floor(us / gap)), *who, "slot").groupBy(*who, "slot").agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.count("*").alias("events"),
        F.count(F.when(F.col("action") == C.SEARCH, 1)).alias("searches"),
        F.count(F.when(F.col("action") == C.POPUP_OPEN, 1)).alias("popup_opens"),
        F.min(entry).alias("entry"),
        F.min(leaving).alias("exit"),
    )
    in_order = Window.partitionBy(*who).orderBy("slot")
    begins = F.coalesce(F.col("entry.at") + F.lag("exit.minus_at").over(in_order) > gap, F.lit(True))
    numbered = shared(slots, *who).withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    visits = numbered.groupBy(*who, "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        *[F.sum(c).alias(c) for c in totals],
        F.min("entry").alias("entry"),
        F.min("exit").alias("exit"),
    )
    visits = visits.select(*who, "visit_start", "visit_end", *totals, F.col("entry.module").alias("entry_module"), F.col("exit.module").alias("exit_module"))

    # Each booking is given the latest visit that had begun; visits are further apart than a booking may follow one.
    whole = F.struct("visit_start", "visit_end", *totals, "entry_module", "exit_module").alias("visit")
    rows = visits.select(*who, F.col("visit_start").alias("ts"), whole, F.lit(None).cast("string").alias("booking_id"))
    made = bookings.where(F.col("booking_id").isNotNull() & F.col("visitor").isNotNull()).select(*who, "ts", F.lit(None).cast(rows.schema["visit"].dataType).alias("visit"), "booking_id").distinct()
    so_far = Window.partitionBy(*who).orderBy("ts", F.col("booking_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = shared(rows.unionByName(made), *who).withColumn("visit", F.last("visit", ignorenulls=True).over(so_far))
    inside = F.col("booking_id").isNull() | (us - C.epoch_micros("visit.visit_end") <= gap)
    counted = placed.where(F.col("visit").isNotNull() & inside).groupBy(*who, "visit").agg(F.count_distinct("booking_id").alias("bookings"))
    return counted.select(*who, "visit.*", "bookings")


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every visit with its entry and exit module, searches, popup opens and bookings."""
    bookings = read_bookings(spark, base).select(
        F.col("emcid").alias("visitor"), F.upper("airlineiatacode").alias("airline"), F.col("__createdat").alias("ts"), F.col("farenetconfirmationid").alias("booking_id")
    )
    events = read_tracking(spark, base)
    return sessions(known_visitor_events(events), bookings, tasks=tasks_for(events))


def visitor_return_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many of the visitors first seen in a week come back to the airline's site in each later week.

    Events are reduced to each visitor's active weeks first; those are all that the cohorts need.
    """
    events = known_visitor_events(read_tracking(spark, base))
    weeks = events.select("airline", "visitor", C.week_start(F.col("ts").cast("date")).alias("week")).distinct()
    placed = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("airline", "visitor")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counted = placed.groupBy("airline", "cohort_week", later).agg(F.count("*").alias("visitors"))
    size = F.max("visitors").over(Window.partitionBy("airline", "cohort_week"))  # the whole cohort is active in its first week
    return counted.select("airline", "cohort_week", "weeks_later", "visitors", (F.col("visitors") / size).alias("share"))


def together(held: DataFrame, who: str, item: str, at_once: int = ROUTES_AT_ONCE) -> DataFrame:
    """``item``, ``also`` and ``common``: how many of ``who`` hold both of two different items.

    ``held`` has distinct rows of ``who`` and ``item``. The items of one who holds very many are paired block by
    block, so that its pairs are spread over tasks.
    """
    sizes = held.groupBy(who).agg(F.ceil(F.count("*") / at_once).cast("int").alias("blocks"), F.count("*").alias("items")).where("items > 1").drop("items")
    sized = held.join(sizes, who)
    one = sized.select(who, F.pmod(F.xxhash64(item), "blocks").cast("int").alias("block"), item)
    other = sized.select(who, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col(item).alias("also"))
    return one.join(other, [who, "block"]).where(F.col(item) != F.col("also")).groupBy(item, "also").agg(F.count("*").alias("common"))


def route_recommendations(spark: SparkSession, base: str, best: int = 5, at_once: int = ROUTES_AT_ONCE) -> DataFrame:
    """For each searched route, the ``best`` other routes that most of its searchers searched too."""
    searches = known_visitor_events(read_tracking(spark, base).where(F.col("event_action") == C.SEARCH), ("r",)).where("r != ''")
    held = checkpointed(searches.select("visitor", F.upper("r").alias("route")).distinct())
    searchers = held.groupBy("route").agg(F.count("*").alias("searchers"))
    order = Window.partitionBy("route").orderBy(F.desc("common"), "also")
    ranked = together(held, "visitor", "route", at_once).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    share = (F.col("common") / F.col("searchers")).alias("share")
    return ranked.join(searchers, "route").select("route", "rank", F.col("also").alias("also_route"), F.col("common").alias("common_searchers"), share)


def paths_to_booking(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The sequences of page modules, by first touch, through which visitors reach a credited booking.

    A booking meets one row per module and day of its window; those of its own day are counted up to the booking by a running total.
    """
    credited = last_touch_credit(spark, base, cfg).where(F.col("booking_id").isNotNull())
    credited = checkpointed(credited.select(F.lit(cfg.airline).alias("airline"), "visitor", "booking_id", "book_ts", "price"))
    touches = interactions(read_tracking(spark, base), cfg).select("airline", "visitor", "event_ts", "module")
    first = [F.min("event_ts").alias("first_ts"), F.count("*").alias("touches")]
    days = touches.groupBy("airline", "visitor", F.col("event_ts").cast("date").alias("day"), "module").agg(*first)
    booked = F.col("book_ts").cast("date")
    window = F.sequence(F.date_sub(booked, cfg.window_days), F.date_sub(booked, 1))
    earlier = days.join(credited.withColumn("day", F.explode(window)), ["airline", "visitor", "day"])
    met_today = days.drop("touches").join(credited.withColumn("day", booked), ["airline", "visitor", "day"]).where("first_ts < book_ts")
    each = touches.select("airline", "visitor", "module", F.col("event_ts").cast("date").alias("day"), F.col("event_ts").alias("ts"), F.lit(1).alias("touches"))
    # A touch at the booking's own instant doesn't precede it, so the booking comes first.
    so_far = Window.partitionBy("airline", "visitor", "day", "module").orderBy("ts", F.col("book_ts").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = each.unionByName(met_today.withColumn("ts", F.col("book_ts")), allowMissingColumns=True)
    same_day = placed.withColumn("touches", F.sum("touches").over(so_far)).where("book_ts is not null")
    columns = ["visitor", "booking_id", "price", "module", "first_ts", "touches"]
    met = earlier.select(*columns).unionByName(same_day.select(*columns))
    modules = met.groupBy("visitor", "booking_id", "price", "module").agg(F.min("first_ts").alias("first_ts"), F.sum("touches").alias("touches"))
    named = F.when(F.col("module").isNotNull(), F.struct("first_ts", "module"))
    paths = modules.groupBy("visitor", "booking_id", "price").agg(F.sort_array(F.collect_list(named)).alias("steps"), F.sum("touches").alias("touches"))
    return paths.groupBy(F.array_join("steps.module", " > ").alias("path")).agg(
        F.count("*").alias("bookings"), F.sum("price").cast("decimal(38,2)").alias("revenue"), F.sum("touches").alias("touches")
    )
