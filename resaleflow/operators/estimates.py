"""Price estimates from comparable listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .snapshots import latest_listings

# Groups of comparable listings, from wide to narrow.
LEVELS = (("model_family",), ("model_family", "condition_group"), ("model_family", "storage_gb_numeric", "condition"))
# Logarithms are summed as whole millionths, so that sums don't depend on the order of rows.
_SCALE = 1_000_000


def price_estimates(cleaned: DataFrame, weight: float = 3.0, usual_price: float = 400.0) -> DataFrame:
    """Each listing's latest price beside the price that other listings suggest, and the gap in percent.

    The estimate is a geometric mean of the other listings' prices, first of all of them, then of ever
    closer ones (see ``LEVELS``). A group's mean is drawn towards that of the wider group as if
    ``weight`` listings had the wider group's price. ``usual_price`` stands in for the mean of all
    where no other listing has a price. The listing's own price is taken out of every sum.
    """
    rows = latest_listings(cleaned.select("listing_id", "scraped_at", "price", *dict.fromkeys(c for level in LEVELS for c in level)))
    rows = rows.withColumn("price", F.when(~F.isnan("price"), F.col("price")))
    rows = rows.withColumn("own", F.when(F.col("price") > 0, F.round(F.log("price") * _SCALE).cast("long")))
    sums = lambda i: (F.count("own").alias(f"n{i}"), F.coalesce(F.sum("own"), F.lit(0)).alias(f"sum{i}"))
    totals = rows.agg(F.struct(*sums(0)).alias("total")).scalar()
    joined = rows.withColumn("total", totals).select("*", "total.*")
    for i, level in enumerate(LEVELS, 1):
        group = rows.groupBy(*[F.col(c).alias(f"{c}_{i}") for c in level]).agg(*sums(i))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_{i}")) for c in level])
        joined = joined.join(group, same, "left")
    mean = F.log(F.lit(usual_price))
    for i in range(len(LEVELS) + 1):
        others = F.col(f"n{i}") - F.col("own").isNotNull().cast("int")
        total = (F.col(f"sum{i}") - F.coalesce("own", F.lit(0))) / _SCALE
        pull = weight if i else 1e-6
        mean = (total + pull * mean) / (others + pull)
    estimate = F.round(F.exp(mean), 2)
    return joined.select("listing_id", "price", F.greatest(estimate, F.lit(0.01)).alias("estimated_price")).withColumn(
        "gap_pct", 100 * (F.col("price") - F.col("estimated_price")) / F.col("estimated_price")
    )
