"""Rounding, ratios and money sums with explicit, engine-independent rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly in decimal and converted back to double once, so the
# result does not depend on how rows are split across tasks.
MONEY_DECIMAL = "decimal(29,9)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Scale by 10**places, round to the nearest integer with halves to even.

    This is the rounding pandas applies to a double, e.g. 0.125 -> 0.12.
    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_away(col: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves away from zero, e.g. 0.125 -> 0.13.

    This is the rounding SQL engines apply to a double: the value is scaled,
    rounded, then scaled back.
    """
    c = _c(col)
    scale = float(10**places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is null or zero (never raises)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def money_sum(col: Column | str) -> Column:
    """Exact sum of a double money column, returned as a double.

    The sum runs in decimal so partial aggregates combine without floating
    point drift; it is null over no rows, like ``sum``.
    """
    return F.sum(_c(col).cast(MONEY_DECIMAL)).cast("double")
