"""Report parameters.

Both report versions share one pipeline; they differ only in the values
below. ``V2`` is the current dashboard report, ``V1`` its predecessor.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

POPUP = "em-booking-popup"
POPUP_ABSTRACT = "em-booking-popup-abstract"

# Host patterns of test sites, matched against the raw page URL. The final
# "." is a regex wildcard, exactly as the dashboards have always filtered.
TEST_HOST_PATTERNS = ("://[a-z]+-[a-z]+.", "://[a-z]+_[a-z]+.")
# The same patterns with a literal dot, so hosts like "dev-web2." are kept.
LITERAL_DOT_HOST_PATTERNS = (r"://[a-z]+-[a-z]+\.", r"://[a-z]+_[a-z]+\.")


@dataclass(frozen=True)
class ReportConfig:
    """Everything a daily funnel report run depends on.

    airline:               upper-case airline code of the site
    start:                 first event day reported (inclusive)
    as_of:                 first day not reported (exclusive); today by default
    totals_start:          first booking day counted in the airline booking total
    window_days:           attribution window in calendar days
    lookback:              rows a popup search may look back for its opener
    popup_modules:         modules whose searches are relabelled with their opener
    relabel:               "v2" (ordered look-back) or "v1" (two-row mixed order)
    keep_anonymous_views:  keep passive events without a known visitor id
    fare_precision:        decimal precision of the searched fare (scale 2)
    host_patterns:         regexes of test hosts, matched on the raw URL
    lag_scope:             "global" (one sequence over all visitors, the
                           dashboards' historical behaviour) or "visitor"
    zero_fill:             turn NULL booking measures into 0
    bucket_seconds:        time bucket used to split visitor timelines
    sites:                 when set, one config per airline site; the run
                           covers all of them in one plan, taking the
                           per-site values (airline, start, totals_start,
                           window_days, lookback, popup_modules,
                           keep_anonymous_views, fare_precision) from the
                           site of each row and the rest from this config
    """

    airline: str = "XX"
    start: dt.date = dt.date(2024, 1, 17)
    as_of: dt.date | None = None
    totals_start: dt.date | None = None
    window_days: int = 31
    lookback: int = 10
    popup_modules: tuple[str, ...] = (POPUP,)
    relabel: str = "v2"
    keep_anonymous_views: bool = True
    fare_precision: int = 10
    host_patterns: tuple[str, ...] = TEST_HOST_PATTERNS
    lag_scope: str = "global"
    zero_fill: bool = False
    bucket_seconds: int = 3600
    sites: tuple["ReportConfig", ...] = ()
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def end(self) -> dt.date:
        return self.as_of if self.as_of is not None else dt.date.today()

    @property
    def booking_totals_start(self) -> dt.date:
        return self.totals_start if self.totals_start is not None else self.start

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    @property
    def airlines(self) -> tuple[str, ...]:
        """Upper-case airline codes the run covers."""
        return tuple(s.airline for s in self.sites) if self.sites else (self.airline,)

    def widest(self, name: str):
        """Largest value of a per-site setting over the sites (the value itself for one site)."""
        return max(getattr(s, name) for s in self.sites) if self.sites else getattr(self, name)

    def earliest(self, name: str):
        """Smallest value of a per-site setting over the sites (the value itself for one site)."""
        return min(getattr(s, name) for s in self.sites) if self.sites else getattr(self, name)


V2 = ReportConfig()
V1 = ReportConfig(
    start=dt.date(2020, 5, 1),
    lookback=2,
    popup_modules=(POPUP_ABSTRACT, POPUP),
    relabel="v1",
    keep_anonymous_views=False,
    fare_precision=38,
)


def all_sites(configs, base: ReportConfig = V2) -> ReportConfig:
    """One config covering several airline sites, each with its own settings."""
    configs = tuple(sorted(configs, key=lambda c: c.airline))
    if len({c.airline for c in configs}) != len(configs):
        raise ValueError("each airline may be configured once")
    return base.with_(airline="*", sites=configs)


def config_from_settings(row, base: ReportConfig = V2) -> ReportConfig:
    """Build a config from one ``report_settings`` row (a Row or dict)."""
    get = row.asDict() if hasattr(row, "asDict") else dict(row)
    modules = tuple(get["popup_modules"])
    # Settings rows select the ordered look-back rule (over any number of
    # popup modules and rows); the two-row V1 rule exists only as a preset.
    return base.with_(
        airline=get["airline_code"],
        start=get["report_start"],
        totals_start=get["totals_start"],
        window_days=int(get["window_days"]),
        lookback=int(get["lookback_rows"]),
        popup_modules=modules,
        relabel="v2",
        keep_anonymous_views=bool(get["keep_anonymous_views"]),
        fare_precision=int(get["fare_precision"]),
    )
