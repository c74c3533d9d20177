"""Exact money arithmetic on columns.

Prices are whole cents stored as doubles. Means and shares are computed from integer
sums, so the result never depends on how rows are split across partitions, and are
rounded half to even at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_price(price: Column) -> Column:
    """A price takes part in price measures when it is neither NULL nor NaN."""
    return price.isNotNull() & ~F.isnan(price)


def to_cents(price: Column) -> Column:
    """Whole cents of a valid price as a long; NULL for NULL or NaN prices."""
    return F.when(is_valid_price(price), F.round(price * 100).try_cast("long"))


def to_units(value: Column, decimals: int) -> Column:
    """A value already rounded to ``decimals`` places, as a long count of those units."""
    return F.when(is_valid_price(value), F.round(value * (10**decimals)).try_cast("long"))


def half_even_div(num: Column, den: Column) -> Column:
    """Integer quotient ``num / den`` rounded half to even, for integral ``num`` and ``den > 0``.

    NULL when ``den`` is NULL or not positive. The remainder test is done in exact long
    arithmetic; only the already-exact quotient passes through a double.
    """
    rem = F.pmod(num, den)
    quot = F.round((num - rem) / den).cast("long")
    twice = rem * 2
    bump = (
        F.when(twice > den, F.lit(1))
        .when((twice == den) & (F.pmod(quot, F.lit(2)) == 1), F.lit(1))
        .otherwise(F.lit(0))
    )
    return F.when(den > 0, quot + bump)


def mean_half_even(total_units: Column, n: Column, decimals: int = 2) -> Column:
    """Exact mean of values summed as integer units of 10^-decimals, rounded half to even."""
    return half_even_div(total_units, n) / float(10**decimals)


def pct_half_even(part: Column, whole: Column, decimals: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even to ``decimals`` places; NULL when whole is 0."""
    scale = 10**decimals
    return half_even_div(part * (100 * scale), whole) / float(scale)
