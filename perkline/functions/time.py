"""Date and time helpers with warehouse semantics on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units a duration can be counted in, as boundaries crossed.
BOUNDARY_UNITS = {
    "days": "DAY",
    "hours": "HOUR",
    "mins": "MINUTE",
    "seconds": "SECOND",
    "milliseconds": "MILLISECOND",
}


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_start_ts(ts: Column | str) -> Column:
    """Midnight of the first day of the month, as a zone-less timestamp."""
    return month_start(ts).cast("timestamp_ntz")


_UNIT_MICROS = {"HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000, "MILLISECOND": 1_000}
_EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, as wall-clock time.

    Built from the date and the time-of-day fields, so no session time zone
    is involved (a wall-clock time inside a daylight-saving gap stays as it is).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(col), F.lit(_EPOCH.date())).cast("long")
    second_us = (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long")
    return (days * F.lit(86_400_000_000) + F.hour(col).cast("long") * F.lit(3_600_000_000)
            + F.minute(col).cast("long") * F.lit(60_000_000) + second_us)


def _floor_div(value: Column, divisor: int) -> Column:
    # value - pmod(value, d) is an exact multiple of d, so the rounded quotient is exact
    return F.round((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end``.

    Counted on wall-clock values, independent of the session time zone: one
    millisecond across midnight is one day, one hour, one minute and so on.
    NULL if either end is NULL.
    """
    spark_unit = BOUNDARY_UNITS.get(unit, unit).upper()
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    if spark_unit == "DAY":
        return F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    size = _UNIT_MICROS[spark_unit]
    return _floor_div(epoch_micros(e), size) - _floor_div(epoch_micros(s), size)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps) as a long."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")
