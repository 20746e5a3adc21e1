"""Reading the JSON payload of a tracking event.

``variables`` holds a flat JSON object. Its keys are read as text with the
rules the reports have always applied:

* a key's top-level value as text;
* ``''`` for a missing key, a JSON ``null``, or a payload that is not a
  strict JSON object (truncated text, text after the object, an unquoted
  ``NaN``, single quotes, a bare array or string, the empty string);
* ``NULL`` when the payload itself is NULL.

A number keeps the characters it is written with.

``from_json`` parses each payload once for all keys, in the JVM. Jackson's
lenient extensions are switched off so only strict JSON objects parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON keys of the tracking payload, in the order the reports read them:
# page type, site edition, device, visitor id, page URL, searched route,
# searched fare in USD.
PAYLOAD_KEYS = ("ptc", "se", "dct", "emcid", "url", "r", "tpu")

_STRICT = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
}


# A number outside strings, after whole strings and other characters since the last number.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
_END = "end of payload"


def _closing(c: Column) -> Column:
    """A mark of this very payload, which the payload cannot hold itself."""
    return F.xxhash64(c).cast("string")


def parsed_payload(col: str | Column = "variables", keys=PAYLOAD_KEYS) -> Column:
    """The payload's string fields, as the first of two elements of an array.

    The text is read between a bracket and a closing mark, so whatever follows the object breaks the array, adds to it
    or hides the mark.
    """
    c = F.col(col) if isinstance(col, str) else col
    fields = T.StructType([T.StructField(k, T.StringType()) for k in (*keys, _END)])
    return F.from_json(F.concat(F.lit("["), c, F.lit(f',{{"{_END}":"'), _closing(c), F.lit('"}]')), T.ArrayType(fields), _STRICT)


def payload_ok(raw: str | Column, parsed: Column) -> Column:
    """True when the raw payload is a strict JSON object; False otherwise, NULL included."""
    r = F.col(raw) if isinstance(raw, str) else raw
    closed = F.get(parsed, F.lit(1))[_END] == _closing(r)
    return F.coalesce(r.isNotNull() & (F.size(parsed) == 2) & closed & F.get(parsed, F.lit(0)).isNotNull() & r.rlike(r"^\s*\{"), F.lit(False))


def payload_value(raw: str | Column, parsed: Column, key: str) -> Column:
    """Text of ``key``: '' when missing, null or unparseable; NULL for a NULL payload."""
    r = F.col(raw) if isinstance(raw, str) else raw
    ok = payload_ok(r, parsed)
    value = F.get(parsed, F.lit(0))[key]
    # The parser rewrites unquoted numbers (120.50 as 120.5). Where the value may be one, the payload is read again with
    # its numbers between quotes.
    quoted = F.from_json(F.regexp_replace(r, _NUMBER, '$1"$2"'), T.StructType([T.StructField(key, T.StringType())]), _STRICT)[key]
    number = value.rlike("^-?[0-9]") & r.rlike(f'"{key}"\\s*:\\s*-?[0-9]')
    value = F.when(number, quoted).otherwise(value)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(
        ok, F.coalesce(value, F.lit(""))
    ).otherwise(F.lit(""))


def with_payload(df, raw: str = "variables", keys=PAYLOAD_KEYS, names: dict | None = None, ok_name: str | None = None):
    """Add one column per payload key (renamed by ``names``) and optionally ``payload_ok``.

    The payload is parsed once into a temporary struct column, which is
    dropped again, so the JSON text is scanned once per row.
    """
    names = names or {}
    tmp = "__payload"
    # A one-element explode keeps the parsed struct in its own plan node:
    # filters on payload values then stay above it instead of being pushed
    # into the scan with one copy of the parser per referenced key.
    out = df.select("*", F.explode(F.array(parsed_payload(raw, keys))).alias(tmp))
    cols = {names.get(k, k): payload_value(raw, F.col(tmp), k) for k in keys}
    if ok_name:
        cols[ok_name] = payload_ok(raw, F.col(tmp))
    return out.withColumns(cols).drop(tmp)
