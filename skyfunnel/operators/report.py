"""Assembling the daily funnel report.

Stages: credited interaction rows -> popup relabelling -> union with the
passive rows -> daily aggregate -> airline booking total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.functions import sites as S
from skyfunnel.operators.attribution import VisitorTimeline, content_order
from skyfunnel.operators.prepare import EVENT_COLUMNS
from skyfunnel.operators.sequence import ordered_lags, popup_origin, popup_origin_two_orders, popup_search
from skyfunnel.session import checkpointed

MEASURES = ("bookings", "passengers", "revenue")
ROW_COLUMNS = (*EVENT_COLUMNS, "booked_route", *MEASURES)
DIMENSIONS = ("search_date", "airline", "page_type", "site_edition", "module", "device", "url", "route", "booked_route")
REPORT_COLUMNS = (
    *DIMENSIONS,
    "avg_searched_fare",
    "impressions",
    "pageviews",
    "searches",
    "popup_opens",
    "other_events",
    "bookings",
    "passengers",
    "revenue_usd",
    "total_bookings",
)


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """Distinct interaction contents (the twelve event columns) with their copy count."""
    return interactions.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _label(route):
    return F.when(route != "", route).otherwise(F.lit(C.NA))


def credited_rows(interactions: DataFrame, bookings: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Interaction rows with the bookings credited to them (16 columns).

    Equivalent to pairing every interaction with every booking in its window,
    ranking the pairs of each visitor and booking id by gap, and grouping the
    ranked pairs by event content and credited route; but no pair is built:

    * every (visitor, booking id) group credits its last-touch event;
    * a visitor's bookings without an id form one group; when none of them
      is credited, one of the visitor's unmatched events takes that group's
      first rank and carries NULL measures;
    * an event gets one row per route it is credited with, plus an 'n/a' row
      when some of its pairs (or its unmatched copies) credit nothing. Its
      copies times its matching bookings is the number of pair rows.
    """
    contents = checkpointed(distinct_interactions(interactions))
    cols = (*EVENT_COLUMNS, "copies")
    tl = VisitorTimeline(contents, bookings, cols, S.window_days(cfg), cfg.bucket_seconds)
    wins = tl.credited()
    matches = tl.event_matches

    ev = F.col("event")
    order = content_order(lambda c: ev[c], cols)
    unmatched_rank = F.struct(*[x.alias(f"o{i}") for i, x in enumerate(order)], ev.alias("event"))
    first_unmatched = (
        matches.where(F.col("matches") == 0)
        .groupBy("airline", "visitor")
        .agg(F.min(unmatched_rank).alias("r"))
        .select("airline", "visitor", F.col("r.event").alias("event"))
    )
    null_id_credited = wins.where(F.col("booking_id").isNull()).select("airline", "visitor")
    q5 = first_unmatched.join(null_id_credited, ["airline", "visitor"], "left_anti")

    win_rows = wins.select(
        "event",
        _label(F.col("booked_route")).alias("label"),
        F.col("conversions").alias("conv"),
        F.col("passengers").cast("long").alias("pax"),
        F.col("price").alias("rev"),
    )
    q5_rows = q5.select(
        "event",
        F.lit(C.NA).alias("label"),
        F.lit(None).cast("long").alias("conv"),
        F.lit(None).cast("long").alias("pax"),
        F.lit(None).cast(win_rows.schema["rev"].dataType).alias("rev"),
    )
    all_wins = win_rows.unionByName(q5_rows)

    routed = (
        all_wins.where(F.col("label") != C.NA)
        .groupBy("event", "label")
        .agg(F.sum("conv").alias("bookings"), F.sum("pax").alias("passengers"), F.sum("rev").alias("revenue"))
    )

    # One 'n/a' row per event content whose pair rows are not all credited to a route.
    per_event = all_wins.select(
        "event",
        (F.col("label") != C.NA).cast("long").alias("routed"),
        F.when(F.col("label") == C.NA, 1).alias("na_win"),
        F.when(F.col("label") == C.NA, F.col("conv")).alias("conv"),
        F.when(F.col("label") == C.NA, F.col("pax")).alias("pax"),
        F.when(F.col("label") == C.NA, F.col("rev")).alias("rev"),
        F.lit(None).cast("long").alias("pair_rows"),
    ).unionByName(
        matches.select(
            "event",
            F.lit(0).cast("long").alias("routed"),
            F.lit(None).cast("int").alias("na_win"),
            F.lit(None).cast("long").alias("conv"),
            F.lit(None).cast("long").alias("pax"),
            F.lit(None).cast(win_rows.schema["rev"].dataType).alias("rev"),
            (F.col("event.copies") * F.greatest(F.col("matches"), F.lit(1))).alias("pair_rows"),
        )
    )
    g = per_event.groupBy("event").agg(
        F.sum("pair_rows").alias("pair_rows"),
        F.sum("routed").alias("routed"),
        F.count("na_win").alias("na_wins"),
        F.sum("conv").alias("conv"),
        F.sum("pax").alias("pax"),
        F.sum("rev").alias("rev"),
    )
    na_rows = F.col("pair_rows") - F.col("routed")
    zeros = na_rows - F.col("na_wins")

    def fill(c):
        return F.when(zeros > 0, F.coalesce(F.col(c), F.lit(0).cast(g.schema[c].dataType))).otherwise(F.col(c))

    na = g.where(na_rows > 0).select(
        "event",
        F.lit(C.NA).alias("label"),
        fill("conv").alias("bookings"),
        fill("pax").alias("passengers"),
        fill("rev").alias("revenue"),
    )
    out = routed.unionByName(na)
    return out.select(
        *[F.col(f"event.{c}").alias(c) for c in EVENT_COLUMNS],
        F.col("label").alias("booked_route"),
        F.col("bookings").cast("long").alias("bookings"),
        F.col("passengers").cast("long").alias("passengers"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


VISITOR_ORDER = ("visitor", "event_ts", "module", "action", "route", "booked_route", "page_type", "site_edition", "device", "url", "fare")
TIME_ORDER = ("event_ts", "visitor", "module", "action", "route", "booked_route", "page_type", "site_edition", "device", "url", "fare")


def relabel_popup_searches(rows: DataFrame, cfg: ReportConfig, **lag_options) -> DataFrame:
    """Replace the module of popup searches with the module that opened the popup.

    With many sites every site keeps its own sequence: the order starts with
    the airline and a look-back never crosses into another airline's rows.
    A site looks back only as many rows as it is configured for.
    """
    multi = bool(cfg.sites)
    lead = ["airline"] if multi else []
    if cfg.lag_scope == "visitor":
        scope = "__scope" if multi else "visitor"
    else:
        scope = "airline" if multi else None
    src = rows.withColumn("__scope", F.struct("airline", "visitor")) if scope == "__scope" else rows
    airline = F.col("airline")
    popup_modules = S.setting(cfg, "popup_modules", airline) if multi else cfg.popup_modules
    lag_options["wanted"] = popup_search(F.col("module"), F.col("action"), popup_modules)
    if cfg.relabel == "v1":
        depth = max(2, cfg.widest("lookback"))
        by_visitor = ordered_lags(src, [*lead, *VISITOR_ORDER], "module", depth, scope_col=scope, **lag_options)
        both = ordered_lags(
            by_visitor, [*lead, *TIME_ORDER], "module", 1, scope_col=scope, prefix_name="time_module", **lag_options
        )
        new = popup_origin_two_orders(
            F.col("module"),
            F.col("action"),
            F.col("time_module_lag_1"),
            F.col("module_lag_1"),
            F.col("module_lag_2"),
            popup_modules,
        )
        return both.withColumn("module", new).select(*rows.columns)
    depth = cfg.widest("lookback")
    lagged = ordered_lags(src, [*lead, *VISITOR_ORDER], "module", depth, scope_col=scope, **lag_options)
    lags = [F.col(f"module_lag_{k}") for k in range(1, depth + 1)]
    if multi:
        lookback = S.setting(cfg, "lookback", airline)
        lags = [F.when(F.lit(k) <= lookback, lag) for k, lag in enumerate(lags, start=1)]
    new = popup_origin(F.col("module"), F.col("action"), lags, popup_modules)
    return lagged.withColumn("module", new).select(*rows.columns)


def passive_rows(passive: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Passive events in the 16 report-row columns: no route, fare 0, no bookings."""
    return passive.select(
        *[c for c in EVENT_COLUMNS if c not in ("route", "fare")],
        F.lit(C.NA).alias("route"),
        F.lit(0).cast(S.fare_type(cfg)).alias("fare"),
        F.lit(C.NA).alias("booked_route"),
        F.lit(0).cast("long").alias("bookings"),
        F.lit(0).cast("long").alias("passengers"),
        F.lit(0).cast("decimal(38,2)").alias("revenue"),
    ).select(*ROW_COLUMNS)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Distinct report rows, hash-partitioned once on the day-level dimensions plus the
    timestamp; the first aggregation level of ``daily_funnel`` then reuses that partitioning."""
    return rows.select(*ROW_COLUMNS).repartition(*DIMENSIONS, "event_ts").distinct()


def union_rows(credited: DataFrame, passive: DataFrame) -> DataFrame:
    """Distinct union of interaction and passive rows."""
    return credited.select(*ROW_COLUMNS).unionByName(passive.select(*ROW_COLUMNS)).distinct()


def _instants(rows: DataFrame, dims) -> DataFrame:
    """One row per group and instant, telling which actions happened at it; part of the work is done before the shuffle."""
    act = F.col("action")
    positive = F.col("fare") > 0
    return rows.groupBy(*dims, "event_ts").agg(
        F.max((act == C.IMPRESSION).cast("int")).alias("imp"),
        F.max((act == C.PAGEVIEW).cast("int")).alias("pv"),
        F.max((act == C.SEARCH).cast("int")).alias("fsi"),
        F.max((act == C.POPUP_OPEN).cast("int")).alias("pop"),
        F.max((~act.isin(C.SEARCH, *C.PASSIVE_ACTIONS)).cast("int")).alias("oth"),
        F.try_sum(F.when(positive, F.col("fare"))).alias("fare_sum"),
        F.count(F.when(positive, F.lit(1))).alias("fares"),
        F.sum("bookings").alias("bookings"),
        F.sum("passengers").alias("passengers"),
        F.sum("revenue").alias("revenue"),
    )


def daily_funnel(credited: DataFrame, passive: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """The daily aggregate over the nine report dimensions (or over ``dims``).

    Counts are of distinct event instants per action, computed in two levels
    (per instant, then per group) instead of five distinct aggregates. The
    mean fare is over positive fares, as a double of their exact sum. The two branches have no action in
    common, so their instants are counted apart; repeated passive rows add nothing and need no de-duplication.
    """
    lvl1 = _instants(distinct_rows(credited), dims).unionByName(_instants(passive, dims))
    lvl2 = lvl1.groupBy(*dims).agg(
        F.try_sum("fare_sum").alias("fare_sum"),
        F.sum("fares").alias("fares"),
        F.coalesce(F.sum("imp"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.sum("pv"), F.lit(0)).cast("long").alias("pageviews"),
        F.coalesce(F.sum("fsi"), F.lit(0)).cast("long").alias("searches"),
        F.coalesce(F.sum("pop"), F.lit(0)).cast("long").alias("popup_opens"),
        F.coalesce(F.sum("oth"), F.lit(0)).cast("long").alias("other_events"),
        F.sum("bookings").cast("long").alias("bookings"),
        F.sum("passengers").cast("long").alias("passengers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue_usd"),
    )
    avg = F.when(F.col("fares") > 0, F.col("fare_sum").cast("double") / F.col("fares"))
    return lvl2.withColumn("avg_searched_fare", avg).drop("fare_sum", "fares")


def airline_totals(bookings_raw: DataFrame, totals_start, airline: str | None = None) -> DataFrame:
    """Distinct booking ids per upper-cased airline since ``totals_start``.

    Priced or not, attributed or not; NULL ids are not counted, so an
    airline whose rows all lack an id has 0. Airlines without rows are absent.
    """
    df = bookings_raw.where(F.col("__createdat") >= C.ts_literal(totals_start)).select(
        F.upper("airlineiatacode").alias("airline"), "farenetconfirmationid"
    )
    if airline is not None:
        df = df.where(F.col("airline") == F.lit(airline))
    return df.groupBy("airline").agg(F.count_distinct("farenetconfirmationid").alias("total_bookings"))


def site_totals(bookings_raw: DataFrame, cfg: ReportConfig) -> DataFrame:
    """``airline_totals`` of the run's airline(s), each counted from its site's totals start."""
    if not cfg.sites:
        return airline_totals(bookings_raw, cfg.booking_totals_start, cfg.airline)
    ts = F.col("__createdat")
    code = F.upper("airlineiatacode")
    mine = bookings_raw.where(S.of_sites(F.col("airlineiatacode"), cfg) & S.on_or_after(ts, cfg, "booking_totals_start", code))
    return airline_totals(mine, cfg.earliest("booking_totals_start"))


def with_totals(report: DataFrame, totals: DataFrame) -> DataFrame:
    """Repeat the airline booking total on every report row.

    ``totals`` holds at most one row per airline, so it is broadcast.
    """
    return report.join(F.broadcast(totals), "airline", "left")
