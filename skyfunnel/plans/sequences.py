"""Look-back jobs over the report interactions: lags, popup origins, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.config import POPUP, POPUP_ABSTRACT, V1, ReportConfig
from skyfunnel.functions import cleaning as C
from skyfunnel.operators.prepare import in_window, interactions, typed_events
from skyfunnel.operators.sequence import ordered_lags, origin_depth, popup_origin, popup_origin_two_orders, popup_search
from skyfunnel.plans.common import DEFAULT
from skyfunnel.plans.report import AS_OF
from skyfunnel.sources import read_tracking

VISITOR_ORDER = ["visitor", "event_ts", "module", "action", "route"]
TIME_ORDER = ["event_ts", "visitor", "module", "action", "route"]
OUT = ("event_ts", "visitor", "module", "action")


def _rows(spark, base, cfg) -> DataFrame:
    return interactions(read_tracking(spark, base), cfg).select(*OUT, "route")


def lag_module_visitor_order(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, **opts) -> DataFrame:
    """Modules 1, 2 and 10 rows back in the global visitor-then-time order."""
    lagged = ordered_lags(_rows(spark, base, cfg), VISITOR_ORDER, "module", 10, **opts)
    return lagged.select(*OUT, "module_lag_1", "module_lag_2", "module_lag_10")


def lag_module_time_order(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, **opts) -> DataFrame:
    """Module of the previous row in the global time order, across all visitors."""
    lagged = ordered_lags(_rows(spark, base, cfg), TIME_ORDER, "module", 1, **opts)
    return lagged.select(*OUT, F.col("module_lag_1").alias("prev_module"))


def _origin(spark, base, cfg, scope, opts) -> DataFrame:
    depth = cfg.lookback
    wanted = popup_search(F.col("module"), F.col("action"), cfg.popup_modules)
    lagged = ordered_lags(_rows(spark, base, cfg), VISITOR_ORDER, "module", depth, scope_col=scope, wanted=wanted, **opts)
    lags = [F.col(f"module_lag_{k}") for k in range(1, depth + 1)]
    return lagged.withColumn("origin_module", popup_origin(F.col("module"), F.col("action"), lags, cfg.popup_modules))


def popup_origin_v2(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, **opts) -> DataFrame:
    """Popup searches relabelled with their opener, up to ten rows back in global visitor order."""
    return _origin(spark, base, cfg, None, opts).select(*OUT, "origin_module")


def popup_origin_visitor_scope(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, **opts) -> DataFrame:
    """Popup searches relabelled with their opener among the same visitor's earlier rows."""
    return _origin(spark, base, cfg, "visitor", opts).select(*OUT, "origin_module")


def popup_origin_v1(spark: SparkSession, base: str, cfg: ReportConfig = V1.with_(as_of=AS_OF), **opts) -> DataFrame:
    """The earlier two-row rule over both popup modules, mixing time and visitor order."""
    rows = _rows(spark, base, cfg)
    wanted = popup_search(F.col("module"), F.col("action"), cfg.popup_modules)
    by_visitor = ordered_lags(rows, VISITOR_ORDER, "module", 2, wanted=wanted, **opts)
    # Repeated rows tie in both orders; ordering ties by their visitor-order
    # lags pairs each copy's time-order position with its visitor-order one.
    time_order = TIME_ORDER + ["module_lag_1", "module_lag_2"]
    both = ordered_lags(by_visitor, time_order, "module", 1, wanted=wanted, prefix_name="time_module", **opts)
    origin = popup_origin_two_orders(
        F.col("module"), F.col("action"), F.col("time_module_lag_1"), F.col("module_lag_1"), F.col("module_lag_2"), cfg.popup_modules
    )
    return both.select(*OUT, origin.alias("origin_module"))


def popup_origin_depth(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, **opts) -> DataFrame:
    """How many of the visitor's own rows back popup searches find their opener."""
    depth = cfg.lookback
    rows = _rows(spark, base, cfg)
    wanted = popup_search(F.col("module"), F.col("action"), [POPUP])
    lagged = ordered_lags(rows, VISITOR_ORDER, "module", depth, scope_col="visitor", wanted=wanted, **opts)
    lags = [F.col(f"module_lag_{k}") for k in range(1, depth + 1)]
    searches = lagged.where((F.col("action") == C.SEARCH) & (F.col("module") == POPUP))
    return searches.groupBy(origin_depth(F.col("module"), lags, POPUP).alias("depth")).agg(
        F.count(F.lit(1)).alias("searches")
    )


def module_transition_counts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, **opts) -> DataFrame:
    """How often a visitor's next row is in another (or the same) module.

    Exact repeated rows count once. The previous module is carried as a
    struct so that "no previous row" and "previous module NULL" differ.
    """
    raw = in_window(read_tracking(spark, base), cfg).distinct()
    ev = typed_events(raw, ok_name=None).where(C.known_visitor("visitor"))
    rows = ev.select("visitor", "event_ts", "module", "action", F.struct("module").alias("m"))
    lagged = ordered_lags(rows, ["visitor", "event_ts", "module", "action"], "m", 1, scope_col="visitor", **opts)
    pairs = lagged.where(F.col("m_lag_1").isNotNull())
    return pairs.groupBy(F.col("m_lag_1.module").alias("from_module"), F.col("module").alias("to_module")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


# Longest pause, in whole seconds, between a popup open and the search it leads to.
SESSION_GAP_SECONDS = 30 * 60


def popup_search_conversion(
    spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT, gap_seconds: int = SESSION_GAP_SECONDS, **opts
) -> DataFrame:
    """Per day and opening module: booking-popup opens, how many of them the same
    visitor followed with a search inside a booking popup as the very next
    interaction within ``gap_seconds``, and that share.

    Each search looks one row back in its visitor's own order (``ordered_lags``
    with visitor scope, so a hot visitor is split over many chunks). Opens and
    converting searches are then counted in one aggregation keyed by the open's
    day and module, with no join.
    """
    rows = _rows(spark, base, cfg).withColumn(
        "prev", F.struct(F.col("event_ts").alias("ts"), F.col("module").alias("module"), F.col("action").alias("action"))
    )
    wanted = popup_search(F.col("module"), F.col("action"), [POPUP, POPUP_ABSTRACT])
    lagged = ordered_lags(rows, VISITOR_ORDER, "prev", 1, scope_col="visitor", wanted=wanted, **opts)
    prev = F.col("prev_lag_1")
    converted = lagged.where(
        (F.col("action") == C.SEARCH)
        & F.col("module").isin(POPUP, POPUP_ABSTRACT)
        & (prev["action"] == C.POPUP_OPEN)
        & (C.seconds_between(prev["ts"], F.col("event_ts")) <= gap_seconds)
    ).select(prev["ts"].cast("date").alias("search_date"), prev["module"].alias("opener_module"), F.lit(0).alias("o"), F.lit(1).alias("c"))
    opens = rows.where(F.col("action") == C.POPUP_OPEN).select(
        F.col("event_ts").cast("date").alias("search_date"), F.col("module").alias("opener_module"), F.lit(1).alias("o"), F.lit(0).alias("c")
    )
    g = opens.unionByName(converted).groupBy("search_date", "opener_module").agg(
        F.sum("o").cast("long").alias("popup_opens"), F.sum("c").cast("long").alias("opens_with_search")
    )
    return g.withColumn("search_share", F.col("opens_with_search") / F.col("popup_opens"))
