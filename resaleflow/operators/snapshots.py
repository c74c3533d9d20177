"""Current state of each listing from repeated scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import mean_half_even, to_cents
from ..functions.sqltext import ident
from ..schema import RAW_SCHEMA
from .cleaning import clean_listings


def latest_listings(df: DataFrame) -> DataFrame:
    """One row per listing_id: its most recent scrape, all columns kept.

    Rows equal in listing_id and scraped_at are copies, so any one of them stands for the
    scrape. ``max_by`` is combined map-side, so a listing scraped very often still sends
    at most one row per partition through the shuffle.
    """
    others = [c for c in df.columns if c != "listing_id"]
    latest = df.groupBy("listing_id").agg(
        F.max_by(F.struct(*[F.col(ident(c)) for c in others]), F.col("scraped_at")).alias("latest")
    )
    return latest.select("listing_id", *[F.col("latest").getField(c).alias(c) for c in others])


def latest_of_feeds(listings: DataFrame, records: DataFrame, *groups: Column) -> DataFrame:
    """One row per listing_id of either source, the one scraped last, taken whole, with file_name and line_no.

    At equal times a feed record (with file_name and line_no) beats a row of ``listings`` that comes
    from no feed, and among feed records the greatest file name, then the greatest line number wins. A missing
    time counts as oldest. So feeds can be merged in any order, and again.

    ``groups`` are named functions of the listing_id. The result has them as columns and comes sorted and
    dealt out by them, so that it can be written by group without another shuffle.
    """
    names, order = RAW_SCHEMA.names, ("scraped_at", "file_name", "line_no")
    source = [F.col(c) if c in listings.columns else F.lit(None).cast(t).alias(c) for c, t in (("file_name", "string"), ("line_no", "long"))]
    rows = listings.select(*names, *source).unionByName(records.select(*names, *order[1:])).where("listing_id is not null")
    grouped = rows.select("*", *groups)
    keys = grouped.columns[len(rows.columns) :]
    if keys:
        grouped = grouped.repartition(*keys)
    # In comparisons of structs NULL comes first.
    latest = grouped.groupBy(*keys, "listing_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "listing_id"]), F.struct(*order)).alias("latest"))
    return latest.select("listing_id", "latest.*", *keys)


def latest_inventory_by_model(df: DataFrame) -> DataFrame:
    """Per non-NULL model, over each listing's latest scrape: listings, units still
    available and units sold so far. Built on :func:`latest_listings`, whose map-side
    combine keeps often-scraped listings cheap; the per-model rollup is a second small
    aggregate.
    """
    latest = latest_listings(df.select("listing_id", "scraped_at", "model_family", "available", "sold"))
    return (
        latest.where(F.col("model_family").isNotNull())
        .groupBy("model_family")
        .agg(
            F.count(F.lit(1)).cast("long").alias("listings"),
            F.sum(F.coalesce(F.col("available").cast("long"), F.lit(0))).alias("units_available"),
            F.sum(F.coalesce(F.col("sold").cast("long"), F.lit(0))).alias("units_sold"),
        )
    )


def price_history(raw: DataFrame) -> DataFrame:
    """Each re-scrape of a listing with the price of the scrape before it, and the change in dollars and percent.

    Rows equal in listing_id and scraped_at are copies of one scrape. Models are cleaned, prices
    are as scraped, with NaN as NULL.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    cleaned = clean_listings(raw.select("*", price.alias("scraped_price")))
    scrapes = cleaned.groupBy("listing_id", "scraped_at").agg(F.first("model_family").alias("model_family"), F.first("scraped_price").alias("price"))
    order = Window.partitionBy("listing_id").orderBy("scraped_at")
    before = scrapes.withColumns({"previous_scraped_at": F.lag("scraped_at").over(order), "previous_price": F.lag("price").over(order)})
    change = F.col("price") - F.col("previous_price")
    return before.where("previous_scraped_at is not null").select(
        "listing_id", "scraped_at", "previous_scraped_at", "model_family", "price", "previous_price",
        F.round(change, 2).alias("price_change"),
        F.when(F.col("previous_price") != 0, 100 * change / F.col("previous_price")).alias("pct_change"),
    )


def seller_concentration(raw: DataFrame) -> DataFrame:
    """Sellers by units sold, with their share of all listings and units, alone and together with those before them.

    A listing counts by its latest scrape. Sellers are ranked within their number of units, and these
    numbers among each other, so that no task has to sort all sellers.
    """
    latest = latest_listings(raw.select("listing_id", "scraped_at", "seller", "sold"))
    per_seller = latest.groupBy("seller").agg(F.count(F.lit(1)).alias("listings"), F.sum(F.coalesce(F.col("sold").cast("long"), F.lit(0))).alias("units_sold"))
    totals = per_seller.agg(F.struct(F.sum("listings").alias("listings"), F.sum("units_sold").alias("units"))).scalar()
    known = per_seller.where("seller is not null")
    above = Window.orderBy(F.desc("units_sold")).rowsBetween(Window.unboundedPreceding, -1)
    levels = known.groupBy("units_sold").agg(F.count(F.lit(1)).alias("sellers"), F.sum("listings").alias("level_listings"))
    levels = levels.select(
        "units_sold",
        *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(n) for c, n in (
            ("sellers", "sellers_above"), ("level_listings", "listings_above"), (F.col("sellers") * F.col("units_sold"), "units_above"),
        )],
    )
    within = Window.partitionBy("units_sold").orderBy("seller").rowsBetween(Window.unboundedPreceding, 0)
    ranked = known.withColumns({"place": F.count(F.lit(1)).over(within), "listings_here": F.sum("listings").over(within)})
    percent = lambda part, total: F.when(F.col("totals")[total] != 0, 100 * part / F.col("totals")[total])
    return ranked.join(levels, "units_sold").withColumn("totals", totals).select(
        "seller", (F.col("sellers_above") + F.col("place")).alias("rank"), "listings", "units_sold",
        percent(F.col("listings"), "listings").alias("pct_of_listings"),
        percent(F.col("units_sold"), "units").alias("pct_of_units"),
        percent(F.col("listings_above") + F.col("listings_here"), "listings").alias("top_pct_of_listings"),
        percent(F.col("units_above") + F.col("place") * F.col("units_sold"), "units").alias("top_pct_of_units"),
    )


def weekly_price_trend(cleaned: DataFrame) -> DataFrame:
    """Mean asking price of each model in each week from Monday, UTC, and its change from the week before in percent.

    A listing counts once a week, by its latest scrape in it.
    """
    # Day 0 of Unix time was a Thursday.
    day = F.floor(F.unix_micros("scraped_at") / F.lit(86_400_000_000)).cast("int")
    dated = cleaned.select("listing_id", "scraped_at", "model_family", "price", F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7))).alias("week_start"))
    latest = dated.groupBy("listing_id", "week_start").agg(F.max_by(F.struct("model_family", "price"), "scraped_at").alias("latest"))
    cents = to_cents(F.col("latest.price"))
    weeks = latest.where("latest.model_family is not null").groupBy("latest.model_family", "week_start").agg(
        F.count(F.lit(1)).alias("listings"), mean_half_even(F.sum(cents), F.count(cents)).alias("avg_price")
    )
    order = Window.partitionBy("model_family").orderBy("week_start")
    before = F.when(F.lag("week_start").over(order) == F.date_sub("week_start", 7), F.lag("avg_price").over(order))
    return weeks.withColumn("before", before).select(
        "model_family", "week_start", "listings", "avg_price",
        F.when(F.col("before") != 0, 100 * (F.col("avg_price") - F.col("before")) / F.col("before")).alias("change_pct"),
    )
