"""Display text of the dashboard's KPI cards, built with integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_label(n: Column) -> Column:
    """A count in thousands with exactly 3 decimals and a K suffix: 2371 -> '2.371K'."""
    n = n.cast("long")
    whole = F.floor(n / 1000).cast("long")
    frac = F.pmod(n, F.lit(1000))
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 3, "0"), F.lit("K"))


def money_label(x: Column) -> Column:
    """A money amount with comma thousands separators and 2 decimals: 1234.5 -> '1,234.50'."""
    return F.format_number(x, 2)


def floored_thousands_label(n: Column) -> Column:
    """A count divided by 1000, rounded down, with a K suffix: 1999 -> '1K'."""
    n = n.cast("long")
    return F.concat(((n - F.pmod(n, F.lit(1000))) / 1000).cast("long").cast("string"), F.lit("K"))
