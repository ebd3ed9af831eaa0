"""Validation and typing of one quote line.

A quote line is ``date,open,high,low,close,adjusted_close,volume,symbol``.
Rules, checked in this order (the first broken rule is the reject reason):

``field_count``  after removing every comma at the very end, splitting at
                 each comma must give exactly eight fields (no CSV quoting);
``empty_field``  no field may be empty;
``bad_number``   fields 2-7 must be finite decimals (sign, point and exponent
                 allowed, surrounding white space ignored; NaN, infinities
                 and values beyond DOUBLE, or BIGINT for volume, fail);
``bad_date``     field 1 must match ``yyyy-MM-ddTHH:mm:ss.SSSZ`` exactly and
                 be a real calendar date and time, read as UTC.

The symbol is kept verbatim: case and white space count.  Volume is
truncated toward zero.  In the literal mode prices are 32-bit floats (a
price overflowing a float is ``bad_number``) and volume is rounded to a
float, truncated and saturated to a 32-bit int.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import PRICE_FIELDS
from . import numbers as N

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
# The trailing Z is read as a zero offset, so parsing does not depend on the session time zone.
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

REASONS = ["field_count", "empty_field", "bad_number", "bad_date"]


def tokens(line: Column | str) -> Column:
    """Fields of a line after dropping every trailing comma."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def parse_date(text: Column) -> Column:
    """UTC timestamp of a strictly formatted date, else NULL."""
    return F.when(
        F.coalesce(text.rlike(DATE_PATTERN), F.lit(False)),
        F.try_to_timestamp(text, F.lit(DATE_FORMAT)),
    )


def typed_fields(t: Column, literal: bool = False) -> dict[str, Column]:
    """Typed value of each field of a token array (NULL where invalid)."""
    out: dict[str, Column] = {"date": parse_date(F.get(t, 0))}
    for i, name in enumerate(PRICE_FIELDS, start=1):
        raw = F.get(t, i)
        out[name] = N.decimal_to_float(raw) if literal else N.decimal_to_double(raw)
    raw_volume = F.get(t, 6)
    long_volume = N.truncate_to_long(N.decimal_to_double(raw_volume))
    if literal:
        out["volume"] = F.when(long_volume.isNotNull(), N.saturate_to_int(raw_volume.try_cast("float")))
    else:
        out["volume"] = long_volume
    out["stock_id"] = F.get(t, 7)
    return out


def reject_reason(t: Column, typed: dict[str, Column]) -> Column:
    """First broken rule for a token array, NULL when the line is accepted."""
    numbers_ok = typed["volume"].isNotNull()
    for name in PRICE_FIELDS:
        numbers_ok = numbers_ok & typed[name].isNotNull()
    return (
        F.when(F.size(t) != 8, F.lit("field_count"))
        .when(F.array_contains(t, ""), F.lit("empty_field"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(typed["date"].isNull(), F.lit("bad_date"))
    )
