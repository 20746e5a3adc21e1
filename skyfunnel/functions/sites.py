"""Per-site report settings as column expressions.

A run over one site uses plain literals, so filters on the time range stay
literal comparisons that the Parquet scan can push down. A run over many
sites looks each value up by the row's airline code in a map literal built
from the short settings list; every site then shares one scan and one set
of shuffles. The map holds one entry per configured site, so its size is
fixed by the configuration, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfunnel.config import ReportConfig
from skyfunnel.functions import cleaning as C


def _literal(v) -> Column:
    if isinstance(v, (tuple, list)):
        return F.array(*[F.lit(x) for x in v])
    return F.lit(v)


def setting(cfg: ReportConfig, name: str, airline: Column) -> Column:
    """The value of setting ``name`` for the site of ``airline`` (NULL for an unknown site)."""
    if not cfg.sites:
        return _literal(getattr(cfg, name))
    pairs = [x for s in cfg.sites for x in (F.lit(s.airline), _literal(getattr(s, name)))]
    return F.element_at(F.create_map(*pairs), airline)


def on_or_after(ts: Column, cfg: ReportConfig, name: str, airline: Column) -> Column:
    """``ts`` at or after the site's day ``name``.

    With many sites the earliest day is also compared as a literal, so the
    scan still skips row groups before every site's start.
    """
    first = cfg.earliest(name)
    cond = ts >= C.ts_literal(first)
    if cfg.sites:
        day = setting(cfg, name, airline)
        cond = cond & (ts >= day.cast("timestamp_ntz"))
    return cond


def of_sites(code: Column, cfg: ReportConfig) -> Column:
    """Upper-cased ``code`` is one of the run's airlines."""
    up = F.upper(code)
    return up == F.lit(cfg.airline) if not cfg.sites else up.isin(*cfg.airlines)


def fare(col, cfg: ReportConfig, airline: Column) -> Column:
    """Searched fare at the site's decimal precision (scale 2).

    With many sites the value is read at the widest precision and set to
    NULL where it does not fit the site's own precision, exactly as a read
    at that precision would.
    """
    widest = cfg.widest("fare_precision")
    value = C.clean_fare(col, widest)
    narrow = [s for s in cfg.sites if s.fare_precision < widest]
    if not narrow:
        return value
    # Exclusive upper bound of |fare| per narrower site: 10^(precision - 2).
    pairs = [x for s in narrow for x in (F.lit(s.airline), F.lit(10 ** (s.fare_precision - 2)).cast("decimal(38,0)"))]
    limit = F.element_at(F.create_map(*pairs), airline)
    return F.when(limit.isNull() | (F.abs(value) < limit), value)


def fare_type(cfg: ReportConfig) -> str:
    return f"decimal({cfg.widest('fare_precision')},2)"


def window_days(cfg: ReportConfig, airline: Column | None = None) -> int | Column:
    """The attribution window: an int for one site, a per-row lookup for many."""
    return cfg.window_days if not cfg.sites else setting(cfg, "window_days", F.col("airline") if airline is None else airline)

