"""Time parsing and elapsed-time arithmetic.

Raw business times arrive as text in mixed forms. ``parse_time`` accepts
exactly these, after trimming surrounding white space:

* ``YYYY-MM-DD``
* ``YYYY-MM-DD HH:MM:SS`` with ``' '`` or ``'T'`` between date and time, an
  optional fraction of a second and an optional ``Z`` or ``+HH:MM`` /
  ``-HH:MM`` offset, which is converted to UTC
* ``MM/DD/YYYY HH:MM:SS``

Anything else, including impossible calendar dates such as ``0000-00-00``,
parses to null and the row is kept. Results are ``TIMESTAMP_NTZ`` holding UTC
wall-clock time, so nothing depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The instant every report is computed "as of": 2026-01-01 00:00:00 UTC.
AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Accepted shapes, after the US form is rewritten to the ISO one.
_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{_CLOCK}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_CLOCK})?)?$"
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
_WHITESPACE = " \t\n\r\f\v"
_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _int(text: Column) -> Column:
    return text.cast("int")


def parse_time(col: Column | str) -> Column:
    """Parse raw time text by the rule in the module docstring (TIMESTAMP_NTZ).

    Two regular expressions run per value (one rewrite, one match); the parts
    are then cut at fixed positions, so the parse stays cheap at scale.
    """
    trimmed = F.trim(_c(col).cast("string"), F.lit(_WHITESPACE))
    s = F.regexp_replace(trimmed, _US, "$3-$1-$2 $4")
    valid = s.rlike(_ISO)
    n = F.length(s)
    rest = F.substring(s, 20, 64)  # fraction and zone after "YYYY-MM-DD HH:MM:SS"
    rest_len = F.length(rest)
    zone_len = (
        F.when(rest.endswith("Z"), F.lit(1))
        .when((rest_len >= 6) & F.substring(rest, -6, 1).isin("+", "-"), F.lit(6))
        .otherwise(F.lit(0))
    )
    zone = F.substring(rest, -6, 6)
    frac = F.substring(rest, 2, 6)  # digits after the '.', first six (micro-seconds)
    frac_digits = F.when(rest.startswith("."), F.substring(frac, 1, F.least(rest_len - zone_len - 1, F.lit(6))))
    has_time = n > 10
    seconds = F.concat(
        F.when(has_time, F.substring(s, 18, 2)).otherwise(F.lit("00")),
        F.lit("."),
        F.rpad(F.coalesce(frac_digits, F.lit("")), 6, "0"),
    ).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(
        _int(F.substring(s, 1, 4)),
        _int(F.substring(s, 6, 2)),
        _int(F.substring(s, 9, 2)),
        F.when(has_time, _int(F.substring(s, 12, 2))).otherwise(F.lit(0)),
        F.when(has_time, _int(F.substring(s, 15, 2))).otherwise(F.lit(0)),
        seconds,
    )
    offset_minutes = F.when(
        zone_len == 6,
        (_int(F.substring(zone, 2, 2)) * 60 + _int(F.substring(zone, 5, 2)))
        * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    parsed = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(valid & (_int(F.substring(s, 1, 4)) >= 1), parsed)


def as_of_timestamp(as_of: _dt.datetime = AS_OF) -> Column:
    """The as-of instant as a TIMESTAMP_NTZ literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_date(as_of: _dt.datetime = AS_OF, minus_days: int = 0) -> Column:
    """The as-of calendar date minus ``minus_days``, as a DATE literal."""
    d = as_of.date() - _dt.timedelta(days=minus_days)
    return F.lit(d.isoformat()).cast("date")


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from start to end, floored (23:00 -> 01:00 is 0).

    Negative spans floor away from zero, as a timedelta's day count does.
    """
    micros = _micros_between(start, end)
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("int")


def elapsed_days_trunc(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, truncated toward zero (SQL day difference)."""
    micros = _micros_between(start, end)
    return (micros / F.lit(float(_MICROS_PER_DAY))).cast("bigint")


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a UTC TIMESTAMP_NTZ, as a double."""
    return _micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col)) / F.lit(1e6)


def utc_ntz(col: Column | str) -> Column:
    """A zoned TIMESTAMP as UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(_c(col)),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )
