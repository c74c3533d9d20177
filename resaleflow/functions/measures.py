"""Additive listing measures.

Every price report is built from the same four additive measures, so that a fine
pre-aggregate can be rolled up to any coarser grain without touching listing rows again:

* ``listings``: row count
* ``price_n``: rows with a valid price
* ``price_cents``: sum of valid prices in cents
* ``units_sold``: sum of sold units (NULL counts as 0)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .money import is_valid_price, mean_half_even, to_cents

MEASURES = ("listings", "price_n", "price_cents", "units_sold")


def measure_aggs(price: str = "price", sold: str = "sold") -> list[Column]:
    """Aggregate expressions of the four measures over listing rows."""
    p = F.col(price)
    return [
        F.count(F.lit(1)).alias("listings"),
        F.count_if(is_valid_price(p)).alias("price_n"),
        F.sum(to_cents(p)).alias("price_cents"),
        F.sum(F.coalesce(F.col(sold).cast("long"), F.lit(0))).alias("units_sold"),
    ]


def rollup_aggs() -> list[Column]:
    """Aggregate expressions that combine already-aggregated measures."""
    return [F.sum(F.col(m)).alias(m) for m in MEASURES]


def avg_price(listings: Column | None = None) -> Column:
    """Mean valid price rounded half-even to cents; 0 on no rows, NULL without valid prices."""
    listings = F.col("listings") if listings is None else listings
    mean = mean_half_even(F.col("price_cents"), F.col("price_n"))
    return F.when(F.col("price_n") > 0, mean).when(F.coalesce(listings, F.lit(0)) == 0, F.lit(0.0))


def finish(df: DataFrame, *keys: str) -> DataFrame:
    """Turn measure columns into report columns ``listings, avg_price, sum_sold``."""
    return df.select(
        *keys,
        F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        avg_price().alias("avg_price"),
        F.coalesce(F.col("units_sold"), F.lit(0)).cast("long").alias("sum_sold"),
    )
