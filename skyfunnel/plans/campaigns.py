"""Marketing jobs: what tagged campaigns bring, whom to address again, and where booking credit is lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig, all_sites
from skyfunnel.functions import cleaning as C
from skyfunnel.functions import sites as S
from skyfunnel.operators.attribution import touches_before
from skyfunnel.operators.prepare import dedupe_bookings, interactions, passive_events
from skyfunnel.plans.attribution import last_touch_credit_all_airlines
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.storage import settings_configs
from skyfunnel.session import checkpointed
from skyfunnel.sources import read_bookings, read_tracking

#: URL parameters that name a campaign, in order of precedence.
CAMPAIGN_PARAMETERS = ("utm_source", "promo")


def _revenue(total: Column) -> Column:
    """A sum of prices, 0 if there is none."""
    return F.coalesce(total, F.lit(0)).cast("decimal(38,2)").alias("revenue")


def campaign(url: Column) -> Column:
    """The campaign that a raw page URL is tagged with, as written; NULL without one.

    Encoded question marks and hashes count like plain ones. Of each parameter the first value that isn't empty is taken.
    """
    plain = F.regexp_replace(F.regexp_replace(url, "%3[Ff]", "?"), "%23", "#")
    query = F.concat(F.lit("&"), F.regexp_extract(plain, r"\?([^#]*)", 1))
    return F.coalesce(*[F.nullif(F.regexp_extract(query, f"&{name}=([^&]+)", 1), F.lit("")) for name in CAMPAIGN_PARAMETERS])


def campaign_credit(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per day and campaign: visitors, searches, and the bookings and revenue credited to the visitor's latest tagged event.

    Of all tagged events only the last instant before a booking can win.
    """
    raw = read_tracking(spark, base)
    columns = ["airline", "visitor", "event_ts", "action", campaign(F.col("url_raw")).alias("campaign")]
    tagged = interactions(raw, cfg).select(*columns).unionByName(passive_events(raw, cfg).select(*columns))
    tagged = checkpointed(tagged.where(F.col("campaign").isNotNull() & C.known_visitor("visitor")))
    day = F.col("event_ts").cast("date")
    seen = tagged.groupBy(day.alias("search_date"), "campaign").agg(
        F.count_distinct("visitor").alias("visitors"), F.count(F.when(F.col("action") == C.SEARCH, 1)).alias("searches")
    )

    firings = dedupe_bookings(read_bookings(spark, base), cfg).where("booking_id is not null").select("airline", "visitor", "book_ts", "booking_id", "price")
    instants = tagged.groupBy("airline", "visitor", "event_ts").agg(F.count("*").alias("n"), F.min("campaign").alias("campaign"))
    met = touches_before(instants, firings, cfg.window_days, keep=("campaign",)).select("visitor", "booking_id", "book_ts", "price", "last.*")
    at = C.epoch_micros("event_ts")
    nearest = F.struct((C.epoch_micros("book_ts") - at).alias("gap"), (-at).alias("minus_at"), "campaign", (-F.col("price")).alias("minus_price"), "event_ts", "price")
    won = met.groupBy("visitor", "booking_id").agg(F.min(nearest).alias("won"))
    credited = won.groupBy(F.col("won.event_ts").cast("date").alias("search_date"), F.col("won.campaign").alias("campaign")).agg(
        F.count("*").alias("bookings"), F.sum("won.price").cast("decimal(38,2)").alias("revenue")
    )
    return seen.join(credited, ["search_date", "campaign"], "left").select(
        "search_date", "campaign", "visitors", "searches", F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"), _revenue(F.col("revenue"))
    )


def retargeting_audience(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Visitors who searched a route in the last ``window_days`` and have not booked since, with the lowest fare they saw."""
    cfg = cfg.with_(start=cfg.end - dt.timedelta(days=cfg.window_days))
    searches = interactions(read_tracking(spark, base).where(F.col("event_action") == C.SEARCH), cfg).where("route != ''")
    found = searches.groupBy("visitor", F.upper("route").alias("route")).agg(
        F.count("*").alias("searches"), F.max("event_ts").alias("last_search"), F.min(F.when(F.col("fare") > 0, F.col("fare"))).alias("lowest_fare")
    )
    ts = F.col("__createdat")
    booked = read_bookings(spark, base).where(S.of_sites(F.col("airlineiatacode"), cfg) & (ts >= C.ts_literal(cfg.start)) & (ts < C.ts_literal(cfg.end)))
    latest = booked.groupBy(F.col("emcid").alias("visitor")).agg(F.max(ts).alias("last_booking"))
    # Whether any booking is later than the last search is settled by the latest one.
    return found.join(latest, "visitor", "left").where("last_booking is null or last_booking <= last_search").drop("last_booking")


def booking_credit_losses(spark: SparkSession, base: str) -> DataFrame:
    """Per airline, one outcome for each confirmed booking id: credited, or the first reason why it is not.

    Reasons: no firing has a price (``unpriced``), none with a price has a known visitor (``unknown_visitor``), none of
    those visitors has a report interaction (``never_seen``), or none in time (``outside_window``).
    """
    cfg = all_sites(settings_configs(spark, base), DEFAULT)
    ts, code = F.col("__createdat"), F.col("airlineiatacode")
    rows = read_bookings(spark, base).where(S.of_sites(code, cfg) & S.on_or_after(ts, cfg, "start", F.upper(code)) & F.col("farenetconfirmationid").isNotNull())
    firings = rows.groupBy(F.upper(code).alias("airline"), F.col("farenetconfirmationid").alias("booking_id"), F.col("emcid").alias("visitor")).agg(F.max("totalpriceusd").alias("price"))
    seen = interactions(read_tracking(spark, base), cfg).select("airline", "visitor", F.lit(True).alias("seen")).distinct()
    priced = F.col("price").isNotNull()
    ids = firings.join(seen, ["airline", "visitor"], "left").groupBy("airline", "booking_id").agg(
        F.max("price").alias("price"), F.max(priced & C.known_visitor("visitor")).alias("known"), F.max(priced & F.col("seen").isNotNull()).alias("seen")
    )
    credited = last_touch_credit_all_airlines(spark, base).select("airline", "booking_id", F.lit(True).alias("credited")).distinct()
    outcome = (
        F.when(F.col("credited"), "credited")
        .when(F.col("price").isNull(), "unpriced")
        .when(~F.coalesce("known", F.lit(False)), "unknown_visitor")
        .when(~F.col("seen"), "never_seen")
        .otherwise("outside_window")
    )
    placed = ids.join(credited, ["airline", "booking_id"], "left").groupBy("airline", outcome.alias("outcome"))
    return placed.agg(F.count("*").alias("booking_ids"), _revenue(F.sum("price")))
