"""Small hand-made input tables for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from skyfunnel.sources.tables import BOOKING_SCHEMA, TRACKING_SCHEMA

DEFAULTS = {"ptc": "P", "se": "en", "dct": "web", "url": "https://www.example.com/f", "r": "MIA>JFK"}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def payload(visitor, tpu, **over) -> str:
    d = dict(DEFAULTS)
    d.update({"emcid": visitor, "tpu": tpu})
    d.update(over)
    return json.dumps({k: v for k, v in d.items() if v is not None}, separators=(",", ":"))


def events(spark, rows):
    """rows: (time, visitor, module, action, tpu[, overrides dict]) tuples, airline 'xx'."""
    out = []
    for r in rows:
        t, visitor, module, action, tpu = r[:5]
        over = dict(r[5]) if len(r) > 5 else {}
        airline = over.pop("__airline__", "xx")
        text = over.pop("__raw__") if "__raw__" in over else payload(visitor, tpu, **over)
        out.append((ts(t), airline, module, action, text))
    return spark.createDataFrame(out, TRACKING_SCHEMA)


def bookings(spark, rows):
    """rows: (id, time, visitor, from, to, passengers, price[, airline])."""
    from decimal import Decimal

    out = []
    for r in rows:
        bid, t, visitor, dep, arr, pax, price = r[:7]
        airline = r[7] if len(r) > 7 else "xx"
        out.append((ts(t), airline, visitor, bid, dep, arr, pax, None if price is None else Decimal(price)))
    return spark.createDataFrame(out, BOOKING_SCHEMA)
