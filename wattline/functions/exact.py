"""Exact decimal arithmetic for thresholds and rounding.

Readings carry at most six decimals, so each value is held as a whole number
of micro-kWh (``bigint``).  Sums of them are exact and independent of row
order, thresholds compare exact integers, and rounding half away from zero is
done by integer division.  Squares and products that could pass the ``bigint``
range are taken as ``decimal(38,0)``, which Spark multiplies without rounding.

A reading may also be far larger or finer than that.  Whatever the whole
number cannot hold is kept beside it as a double, the rest, which is 0 for
ordinary readings.  Totals add both; comparisons are exact where the rest is 0
and use doubles elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000

#: From so many kWh on a value is all rest, so that exact products always fit.
EXACT_KWH = 1e9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_micro(col: Column | str) -> Column:
    """kWh double -> whole micro-kWh; 0 for finite values that are all rest, NULL for others."""
    c = _c(col)
    exact = F.when(F.abs(c) < EXACT_KWH, (c.try_cast("decimal(18,6)") * F.lit(MICRO)).try_cast("bigint"))
    return F.coalesce(exact, F.when(F.abs(c) < float("inf"), F.lit(0).cast("bigint")))


def rest_of(col: Column | str, micro: Column | str) -> Column:
    """The part of a kWh value that its whole micro-kWh do not hold."""
    return _c(col) - micro_to_kwh(micro)


def wide(col: Column | str) -> Column:
    """Widen an integer column to ``decimal(38,0)`` for exact products."""
    return _c(col).cast("decimal(38,0)")


def micro_to_kwh(col: Column | str, rest: Column | str | None = None) -> Column:
    """Whole micro-kWh -> kWh double (one correctly rounded division), plus the rest if there is one."""
    kwh = _c(col).cast("double") / F.lit(float(MICRO))
    return kwh if rest is None else kwh + _c(rest)


def energy(name: str, micro: str = "_micro", rest: str = "_rest", where: Column | None = None) -> tuple[Column, Column]:
    """Two aggregates that make up a total: ``name``, the whole micro-kWh, and ``name_rest``; see ``kwh``."""
    chosen = (lambda c: F.col(c)) if where is None else (lambda c: F.when(where, F.col(c)))
    return F.sum(chosen(micro)).alias(name), F.sum(chosen(rest)).alias(f"{name}_rest")


def kwh(name: str, count: Column | str | None = None) -> Column:
    """A total of ``energy`` in kWh, or its mean over ``count``."""
    whole, rest = F.col(name).cast("double"), F.col(f"{name}_rest")
    if count is None:
        return whole / F.lit(float(MICRO)) + rest
    return whole / _c(count) / F.lit(float(MICRO)) + rest / _c(count)


def int_div(a: Column, b: Column) -> Column:
    """Truncating integer division of exact integers (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are exact integers (``bigint`` or ``decimal(38,0)``);
    the result is NULL unless ``den`` is positive.
    """
    scale = F.lit(10**places).cast("decimal(38,0)")
    n = wide(num)
    d = wide(den)
    units = int_div(F.abs(n) * scale * 2 + d, d * 2)
    signed = F.when(n < 0, -units).otherwise(units)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**places)))


def round_micro(total_micro: Column, count: Column | int, places: int, rest: Column | str | None = None) -> Column:
    """Mean ``total_micro / count`` of micro-kWh values in kWh, rounded half away from zero."""
    cnt = count if isinstance(count, Column) else F.lit(count)
    exact = round_ratio(total_micro, wide(cnt) * F.lit(MICRO), places)
    if rest is None:
        return exact
    return F.when(_c(rest) == 0, exact).otherwise(F.round(micro_to_kwh(total_micro, rest) / cnt, places))
