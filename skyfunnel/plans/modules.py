"""How page modules do: outages, the way from a view to a booking, their effect on booking, other airlines, and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.config import V1, ReportConfig, all_sites
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.median import middle_values
from skyfunnel.operators.prepare import dedupe_bookings, interactions, passive_events
from skyfunnel.operators.report import daily_funnel
from skyfunnel.plans.attribution import credits, timeline
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.report import report_branches
from skyfunnel.plans.sequences import popup_origin_v2
from skyfunnel.session import checkpointed
from skyfunnel.sources import read_bookings, read_settings, read_tracking

#: A day is held against the same weekday of this many weeks before; the median leaves out the highest and the lowest.
WEEKS_BEFORE = 4
#: Trackers that usually fire less often than this a day are too quiet to tell an outage by.
LEAST_USUAL = 10
#: Bins for medians: a minute in microseconds, and ten dollars in cents.
MINUTE, TEN_DOLLARS = 60_000_000, 1000
#: The first day of the comparison between airlines.
PEERS_SINCE = dt.date(2024, 3, 1)


def outages(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Unbroken runs of days in [``start``, ``end``) on which a tracker fired less than half as often as usual.

    A tracker is a pair of ``airline`` and ``module``, each of which may be NULL; ``events`` has their ``day`` too. Usual is
    the median count of the same weekday over the four weeks before. Each day's count is handed on to the four
    days that it is usual for, so no calendar is joined, and days without any row are found too.
    """
    tracker = ["airline", "module"]
    counts = events.groupBy(*tracker, "day").agg(F.count("*").alias("n"))
    weeks = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE)), lambda week: F.date_add(F.col("day"), week * 7)))
    handed = counts.select(*tracker, "n", weeks.alias("week", "on"))
    before = F.when(F.col("week") > 0, F.col("n"))
    missing_week = F.count(before) < WEEKS_BEFORE
    days = handed.where((F.col("on") >= F.lit(start)) & (F.col("on") < F.lit(end))).groupBy(*tracker, F.col("on").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("week") == 0, F.col("n"))), F.lit(0)).alias("n"),
        ((F.sum(before) - F.max(before) - F.when(missing_week, 0).otherwise(F.min(before))) / (WEEKS_BEFORE - 2)).alias("usual"),
    )
    low = days.where((F.col("usual") >= LEAST_USUAL) & (F.col("n") < F.col("usual") / 2))
    # Days of one run are as far from a common day as their place in the tracker's order.
    place = F.row_number().over(Window.partitionBy(*tracker).orderBy("day"))
    return low.withColumn("run", F.date_sub("day", place)).groupBy(*tracker, "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        F.sum("n").alias("events"),
        F.sum(F.col("usual") - F.col("n")).alias("missing"),
    ).drop("run")


def tracking_outages(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Days on which a page module of an airline fell silent or fired far less than usual, as unbroken runs."""
    ts = F.col("__createdat")
    first = cfg.start - dt.timedelta(weeks=WEEKS_BEFORE)
    raw = read_tracking(spark, base).where((ts >= C.ts_literal(first)) & (ts < C.ts_literal(cfg.end)))
    rows = raw.select(F.upper("airline_code").alias("airline"), F.col("event_category").alias("module"), ts.cast("date").alias("day"))
    return outages(rows, cfg.start, cfg.end)


def _with_booked(cases: DataFrame, on: list[str], since: str, bookings: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``cases``, unique in ``on``, with ``booked``: whether a booking follows ``since`` within the window."""
    at, booked_at = F.col(f"c.{since}"), F.col("b.book_ts")
    same = [F.col(f"c.{k}") == F.col(f"b.{k}") for k in on]
    timely = (booked_at > at) & (F.datediff(booked_at.cast("date"), at.cast("date")) <= cfg.window_days)
    met = cases.alias("c").join(bookings.select(*on, "book_ts").alias("b"), [*same, timely], "left")
    return met.groupBy(*[F.col(f"c.{name}") for name in cases.columns]).agg((F.count(booked_at) > 0).alias("booked"))


def _with_id(spark: SparkSession, base: str, cfg: ReportConfig) -> DataFrame:
    return dedupe_bookings(read_bookings(spark, base), cfg).where("booking_id is not null and visitor is not null")


def module_journey_funnel(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per page module: visitors who saw it, of these who then searched from it, of these who then booked, and the time to the search.

    Popup searches count for the module that opened the popup. A visitor's searches of a module are summed up
    by day; single ones are looked at on the day of the first view only.
    """
    who = ["visitor", "module"]
    seen = passive_events(read_tracking(spark, base), cfg).where(C.known_visitor("visitor"))
    views = checkpointed(seen.groupBy(*who).agg(F.min("event_ts").alias("view_ts"))).withColumn("view_day", F.col("view_ts").cast("date"))

    found = popup_origin_v2(spark, base, cfg).where((F.col("action") == C.SEARCH) & F.col("origin_module").isNotNull())
    searches = checkpointed(found.select("visitor", F.col("origin_module").alias("module"), "event_ts", F.col("event_ts").cast("date").alias("day")))
    first = F.min("event_ts").alias("search_ts")
    later = searches.groupBy(*who, "day").agg(first).join(views, who).where("day > view_day")
    same_day = searches.join(views.withColumn("day", F.col("view_day")), [*who, "day"]).where("event_ts > view_ts").groupBy(*who, "day", "view_ts").agg(first)
    columns = [*who, "day", "view_ts", "search_ts"]
    after = checkpointed(later.select(*columns).unionByName(same_day.select(*columns)))

    waited = (C.epoch_micros(F.min("search_ts")) - C.epoch_micros("view_ts")).alias("waited")
    searchers = checkpointed(after.groupBy(*who, "view_ts").agg(waited))
    booked = F.col("book_ts").cast("date")
    window = F.explode(F.sequence(F.date_sub(booked, cfg.window_days), booked)).alias("day")
    bookers = after.join(_with_id(spark, base, cfg).select("visitor", "book_ts", window), ["visitor", "day"]).where("book_ts > search_ts").select(*who).distinct()

    steps = {"viewers": views, "searchers": searchers, "bookers": bookers}
    counted = None
    for name, rows in steps.items():
        one = rows.groupBy("module").agg(F.count("*").alias("n")).select("module", *[(F.col("n") if c == name else F.lit(0)).cast("long").alias(c) for c in steps])
        counted = one if counted is None else counted.unionByName(one)
    middle = middle_values(searchers.select("module", "waited"), ["module"], "waited", MINUTE)
    median = ((F.col("low") + F.col("high")) / 2_000_000).alias("median_seconds")
    return counted.groupBy("module").agg(*[F.sum(c).alias(c) for c in steps]).join(middle, "module", "left").select("module", *steps, median)


def module_exposure_lift(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per page module: how often visitors who saw it book, against equally active visitors who did not see it.

    Active alike are visitors whose numbers of events lie between the same powers of two. Where all or none of
    these saw the module there is nothing to compare, and they are left out.
    """
    raw = read_tracking(spark, base)
    # A module column of NULL stands for interactions, which show nothing; passive rows always have a module.
    acted = interactions(raw, cfg).select("visitor", F.lit(None).cast("string").alias("module"), "event_ts")
    shown = passive_events(raw, cfg).where(C.known_visitor("visitor")).select("visitor", "module", "event_ts")
    parts = checkpointed(acted.unionByName(shown).groupBy("visitor", "module").agg(F.count("*").alias("n"), F.min("event_ts").alias("first_ts")))

    active = parts.groupBy("visitor").agg(F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"))
    flagged = _with_booked(active, ["visitor"], "first_ts", _with_id(spark, base, cfg), cfg)
    visitors = checkpointed(flagged.select("visitor", F.length(F.bin("n")).alias("bracket"), F.col("booked").cast("long").alias("booked")))
    everyone = visitors.groupBy("bracket").agg(F.count("*").alias("all"), F.sum("booked").alias("all_booked"))  # at most 64 rows
    saw = parts.where("module is not null").join(visitors, "visitor").groupBy("module", "bracket").agg(F.count("*").alias("saw"), F.sum("booked").alias("saw_booked"))
    unseen = F.col("all") - F.col("saw")
    expected = F.col("saw") * (F.col("all_booked") - F.col("saw_booked")) / unseen
    totals = saw.join(F.broadcast(everyone), "bracket").where(unseen > 0).groupBy("module").agg(
        F.sum("saw").alias("visitors"), F.sum("saw_booked").alias("booked"), F.sum(expected).alias("expected")
    )
    booked_share, expected_share = F.col("booked") / F.col("visitors"), F.col("expected") / F.col("visitors")
    lift = F.when(F.col("expected") > 0, booked_share / expected_share)
    return totals.select("module", "visitors", booked_share.alias("booked_share"), expected_share.alias("expected_share"), lift.alias("lift"))


def _median_of(values: Column) -> Column:
    """The median of an array in ascending order; NULL if it is empty."""
    n = F.size(values)
    middle = (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2
    return F.when(n > 0, middle)


def airline_peer_benchmark(spark: SparkSession, base: str, start: dt.date = PEERS_SINCE, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """How well each configured airline's page modules bring bookings, and the same modules on the other airlines' sites.

    All airlines are counted over the same days, whatever their own report settings say.
    """
    airlines = [r.airline_code for r in read_settings(spark, base).select("airline_code").collect()]  # a short configuration list
    cfg = cfg.with_(start=start)
    cfg = all_sites([cfg.with_(airline=a) for a in airlines], cfg)
    key = ["airline", "module"]
    seen = passive_events(read_tracking(spark, base), cfg).where(C.known_visitor("visitor"))
    viewers = seen.select(*key, "visitor").distinct().groupBy(*key).agg(F.count("*").alias("viewers"))
    earned = credits(timeline(spark, base, cfg)).where("booking_id is not null").groupBy(*key).agg(F.count("*").alias("bookings"))
    bookings = F.coalesce("bookings", F.lit(0).cast("long"))
    rates = viewers.join(earned, key, "left").select(*key, "viewers", bookings.alias("bookings"), (bookings / F.col("viewers")).alias("rate"))
    # One module has at most one row per airline.
    module = Window.partitionBy("module")
    everyone = F.sort_array(F.collect_list(F.struct("rate", "airline")).over(module))
    peers = F.transform(F.filter("everyone", lambda x: x["airline"] != F.col("airline")), lambda x: x["rate"])
    ranked = rates.withColumn("everyone", everyone).withColumn("rank", F.rank().over(module.orderBy(F.desc("rate"))))
    return ranked.select(*key, "viewers", "bookings", "rate", _median_of(peers).alias("peer_rate"), "rank")


def first_fare_response(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """How often visitors book a route, by the first fare they saw for it in percent of what is usual for the route."""
    searches = interactions(read_tracking(spark, base).where(F.col("event_action") == C.SEARCH), cfg).where("route != '' and fare > 0")
    who = ["visitor", "route"]
    first = F.min(F.struct("event_ts", (F.col("fare") * 100).cast("long").alias("cents")))
    cases = searches.withColumn("route", F.upper("route")).groupBy(*who).agg(first.alias("first")).select(*who, "first.*")
    bookings = _with_id(spark, base, cfg).select("visitor", F.col("booked_route").alias("route"), "book_ts")
    flagged = checkpointed(_with_booked(cases, who, "event_ts", bookings, cfg))
    usual = middle_values(flagged.select("route", "cents"), ["route"], "cents", TEN_DOLLARS)
    # In whole numbers: the fare is cents, and usual is half of low and high together.
    band = F.least(F.expr("(cents * 20) div (low + high) * 10"), F.lit(200)).cast("int").alias("band")
    counted = flagged.join(usual, "route").groupBy(band).agg(F.count("*").alias("cases"), F.count(F.when(F.col("booked"), 1)).alias("booked"))
    return counted.withColumn("share", F.col("booked") / F.col("cases"))


#: What the two report versions are compared on.
COMPARED = ("avg_searched_fare", "impressions", "pageviews", "searches", "popup_opens", "other_events", "bookings", "passengers", "revenue_usd")


def report_version_comparison(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each measure of the earlier and the current report, per day and page module, over the days of the current one.

    Shows what moves when a dashboard changes version: popup searches credited to another module, anonymous views
    that now count, fares too large for the narrower type. ``change`` is the current value less the earlier one, where a
    module without rows on a day counts 0; a mean fare that one side lacks stays NULL, and so does its change.
    """
    raw, bookings, key = read_tracking(spark, base), read_bookings(spark, base), ["search_date", "module"]
    earlier = V1.with_(airline=cfg.airline, start=cfg.start, as_of=cfg.as_of)

    def measures(version: ReportConfig, name: str) -> DataFrame:
        daily = daily_funnel(*report_branches(raw, bookings, version), key)
        return daily.select(*key, F.posexplode(F.array(*[F.col(m).cast("double") for m in COMPARED])).alias("place", name))

    both = measures(earlier, "v1").withColumn("v2", F.lit(None).cast("double")).unionByName(measures(cfg, "v2").withColumn("v1", F.lit(None).cast("double")))
    measure = F.element_at(F.array(*map(F.lit, COMPARED)), F.col("place") + 1)
    values = [F.when(F.col("place") == 0, F.max(v)).otherwise(F.coalesce(F.max(v), F.lit(0.0))).alias(v) for v in ("v1", "v2")]
    return both.groupBy(*key, "place").agg(*values).select(*key, measure.alias("measure"), "v1", "v2", (F.col("v2") - F.col("v1")).alias("change"))
