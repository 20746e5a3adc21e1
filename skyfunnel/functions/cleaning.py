"""Cleaning rules for URLs, fares, codes and times.

These are the rules the dashboards rely on; several look odd but are kept
on purpose so historical numbers stay comparable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSIVE_ACTIONS = ("pageview", "viewable-impression")
SEARCH = "fsi"
POPUP_OPEN = "open-booking-popup"
IMPRESSION = "viewable-impression"
PAGEVIEW = "pageview"
UNKNOWN_VISITORS = ("", "n/a")
NA = "n/a"

# URL clean-up, applied in this order: delete "?", "#" and "'", turn "%3A"
# into ":" and "%2F" into "/", delete "%3F" and "%23". Case-sensitive, so a
# lower-case "%2f" stays as it is.
URL_REPLACEMENTS = (("?", ""), ("#", ""), ("'", ""), ("%3A", ":"), ("%2F", "/"), ("%3F", ""), ("%23", ""))

# Fare text sentinels that mean "no fare"; each becomes "0".
FARE_SENTINELS = ("n/a", "NaN")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_url(col) -> Column:
    out = _c(col)
    for old, new in URL_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def fare_text(col) -> Column:
    """Fare text with the sentinels made '0' and the empty string made '0'."""
    out = _c(col)
    for s in FARE_SENTINELS:
        out = F.replace(out, F.lit(s), F.lit("0"))
    return F.when(out == "", F.lit("0")).otherwise(out)


def clean_fare(col, precision: int = 10) -> Column:
    """Searched fare as decimal(precision, 2), rounded half up; NULL if unreadable or too large."""
    return fare_text(col).try_cast(f"decimal({precision},2)")


def route_label(dep, arr) -> Column:
    """'DEP>ARR' in upper case; NULL when either code is NULL."""
    return F.concat(F.upper(_c(dep)), F.lit(">"), F.upper(_c(arr)))


def test_host(url, patterns) -> Column:
    """True when the raw URL matches any test-host pattern; NULL for a NULL URL."""
    u = _c(url)
    out = None
    for p in patterns:
        m = u.rlike(p)
        out = m if out is None else (out | m)
    return out


def not_test_host(url, patterns) -> Column:
    """Keep-condition of the host filters: each pattern must fail; a NULL URL fails."""
    u = _c(url)
    out = None
    for p in patterns:
        m = ~u.rlike(p)
        out = m if out is None else (out & m)
    return out


def known_visitor(col) -> Column:
    """Visitor id present: not NULL, '' or 'n/a'."""
    c = _c(col)
    return c.isNotNull() & ~c.isin(*UNKNOWN_VISITORS)


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 (floor) of a timestamp_ntz, independent of the session zone.

    The difference of two such values counts the second boundaries crossed
    between them, so 00:00:00.9 to 00:00:01.1 is one second.
    """
    c = _c(col)
    days = F.unix_date(c.cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def epoch_micros(col) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, independent of the session zone."""
    c = _c(col)
    days = F.unix_date(c.cast("date")).cast("long")
    frac = (F.date_part(F.lit("SECOND"), c) * 1000000).cast("long")
    return days * 86_400_000_000 + F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000 + frac


def day_start_seconds(day) -> Column:
    """``epoch_seconds`` of midnight of a date."""
    return F.unix_date(_c(day)).cast("long") * 86400


def week_start(day) -> Column:
    """The Monday on or before a date."""
    d = _c(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def seconds_between(earlier, later) -> Column:
    return epoch_seconds(later) - epoch_seconds(earlier)


def ts_literal(d: dt.date | dt.datetime) -> Column:
    """A timestamp_ntz literal at midnight of ``d`` (or at ``d`` itself)."""
    if isinstance(d, dt.datetime):
        text = d.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = d.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def date_literal(d: dt.date) -> Column:
    return F.lit(d.strftime("%Y-%m-%d")).cast("date")


def nulls_last(col) -> list[Column]:
    """Sort-key pair that orders NULLs after every value inside a struct."""
    c = _c(col)
    return [c.isNull(), c]
