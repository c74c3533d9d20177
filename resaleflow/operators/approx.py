"""Approximate aggregates for very large listing tables, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import is_valid_price

# Greenwald-Khanna accuracy of percentile_approx: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation of approx_count_distinct.
SELLER_RSD = 0.01


def approx_median_price_by_model(df: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per non-NULL model with valid prices: their count and an approximate median price.

    ``percentile_approx`` returns one of the observed prices whose rank is within
    n / accuracy of the middle, from a fixed-size sketch per model merged map-side.
    """
    valid = df.where(F.col("model_family").isNotNull() & is_valid_price(F.col("price")))
    return valid.groupBy("model_family").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median_price"),
    )


def approx_seller_count(df: DataFrame, rsd: float = SELLER_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL sellers, compared exactly, from a HyperLogLog++ sketch."""
    return df.agg(F.approx_count_distinct("seller", rsd).cast("long").alias("distinct_sellers"))
