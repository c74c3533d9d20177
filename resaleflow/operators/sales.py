"""How long listings stay unsold, also counting those that haven't sold when they are seen last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import clean_listings


def listing_durations(raw: DataFrame) -> DataFrame:
    """model_family of each listing's earliest scrape, the days until its first sale or its latest scrape, and whether it sold.

    A listing has sold at the first scrape with more units sold than at the earliest one. Days are begun periods of 24 hours.
    """
    scrapes = clean_listings(raw.where("scraped_at is not null")).select("listing_id", "scraped_at", "model_family", "sold")
    first = scrapes.groupBy("listing_id").agg(F.min_by(F.struct("scraped_at", "model_family", "sold"), "scraped_at").alias("first"))
    sold_at = F.min(F.when(F.col("sold") > F.col("first.sold"), F.col("scraped_at")))
    spans = scrapes.join(first, "listing_id").groupBy("listing_id", "first").agg(sold_at.alias("sold_at"), F.max("scraped_at").alias("last_seen"))
    length = F.unix_micros(F.coalesce("sold_at", "last_seen")) - F.unix_micros("first.scraped_at")
    return spans.select("first.model_family", F.ceil(length / 86_400_000_000).cast("int").alias("days"), F.col("sold_at").isNotNull().alias("sold"))


def time_to_sale_by_model(raw: DataFrame) -> DataFrame:
    """For each model and number of days after which listings sold: sales, listings at risk, and the share still unsold then.

    The share is the product-limit estimate: listings that were seen last before they sold count as at risk until then.
    """
    per_day = listing_durations(raw).where("model_family is not null").groupBy("model_family", "days").agg(
        F.count_if("sold").alias("sales"), F.count(F.lit(1)).alias("ended")
    )
    later = Window.partitionBy("model_family").orderBy(F.desc("days"))
    at_risk = per_day.withColumn("at_risk", F.sum("ended").over(later)).where("sales > 0")
    so_far = Window.partitionBy("model_family").orderBy("days")
    # A product has no running form, so the shares are multiplied in a fold over the model's days, of which there are few.
    shares = F.transform(F.collect_list(F.struct("days", "sales", "at_risk")).over(so_far), lambda x: 1 - x["sales"] / x["at_risk"])
    return at_risk.select("model_family", "days", "sales", "at_risk", F.aggregate(shares, F.lit(1.0), lambda a, b: a * b).alias("unsold_share"))
