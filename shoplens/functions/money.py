"""Exact money and rounding.

Money arrives as floats with at most two decimals and is held as
DECIMAL(18, 2) from the first read, so sums are exact. Ratios are rounded
half up (away from zero) from exact integer arithmetic: a decimal average
rounded at six digits first and at two digits second can move a cent once a
group holds millions of rows, so averages are built from their exact sum and
count here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """A float amount as an exact DECIMAL(18, 2)."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount as DECIMAL(18, 2); null when every input is null."""
    return F.sum(_col(c)).cast(MONEY)


def floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` of longs with ``a >= 0`` and ``b > 0``, exact at any size."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def _half_up(num: Column, den: Column) -> Column:
    """``num / den`` of longs rounded half away from zero, as a long; ``den > 0``."""
    magnitude = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def money_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half up to cents; null when count is 0 or total is null."""
    total, count = _col(total), _col(count).cast("long")
    cents = (total * 100).cast("decimal(38,0)").cast("long")
    return F.when(count > 0, (_half_up(cents, count) / 100).cast(MONEY))


def ratio_half_up(num: Column | str, den: Column | str, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` of integers, rounded half up to ``digits`` decimals, as a double.

    Null when ``den`` is 0 or null.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    units = _half_up(num * (scale * 10**digits), den)
    return F.when(den > 0, units / F.lit(float(10**digits)))


def money_times(quantity: Column | str, price: Column | str) -> Column:
    """Exact ``quantity * price`` as DECIMAL(18, 2), null factors counting 0."""
    q = F.coalesce(_col(quantity).cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    p = F.coalesce(_col(price).cast(MONEY), F.lit(0).cast(MONEY))
    return (q * p).cast(MONEY)
