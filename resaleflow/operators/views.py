"""Reporting views over cleaned listings and the published headline findings.

Each view is a DataFrame function of the cleaned listings; ``register_reporting_views``
publishes all six as named SQL views over the ``cleaned_listings`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import avg_price as avg_price_col
from ..functions.measures import measure_aggs
from ..functions.money import is_valid_price, mean_half_even, pct_half_even, to_cents, to_units


def _valid_price():
    return F.when(is_valid_price(F.col("price")), F.col("price"))


def vw_price_by_model(df: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and exact median valid price per non-NULL model.

    The median is taken over whole cents, so the mean of the two middle values is exact.
    Spark's percentile keeps one counter per distinct price per model and combines them
    map-side, so its state is bounded by the number of distinct prices, not rows.
    """
    return (
        df.where(F.col("model_family").isNotNull())
        .groupBy("model_family")
        .agg(
            *measure_aggs(),
            F.min(_valid_price()).alias("min_price"),
            F.max(_valid_price()).alias("max_price"),
            F.median(to_cents(F.col("price"))).alias("median_cents"),
        )
        .select(
            "model_family",
            avg_price_col().alias("avg_price"),
            "min_price",
            "max_price",
            (F.col("median_cents") / 100.0).alias("median_price"),
        )
    )


def vw_listings_by_state(df: DataFrame) -> DataFrame:
    """Listing count and mean valid price per state, 'Unknown' included."""
    return (
        df.groupBy("us_state")
        .agg(*measure_aggs())
        .select("us_state", F.col("listings").cast("long"), avg_price_col().alias("avg_price"))
    )


def vw_condition_breakdown(df: DataFrame) -> DataFrame:
    """Listings per condition group and its percent of all listings."""
    counts = df.groupBy("condition_group").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    # A window over the whole result is fine here: it holds at most four aggregated rows.
    everything = F.sum("listings").over(Window.partitionBy())
    return counts.select("condition_group", "listings", pct_half_even(F.col("listings"), everything).alias("pct_of_total"))


def vw_storage_vs_price(df: DataFrame) -> DataFrame:
    """Mean price and mean price per GB by model and storage size, for known storage."""
    valid = is_valid_price(F.col("price"))
    return (
        df.where(F.col("model_family").isNotNull() & (F.col("storage_gb_numeric") > 0))
        .groupBy("model_family", "storage_gb_numeric")
        .agg(
            *measure_aggs(),
            F.sum(F.when(valid, to_units(F.col("price_per_gb"), 4))).alias("ppg_units"),
        )
        .select(
            "model_family",
            "storage_gb_numeric",
            F.col("listings").cast("long"),
            avg_price_col().alias("avg_price"),
            mean_half_even(F.col("ppg_units"), F.col("price_n"), 4).alias("avg_price_per_gb"),
        )
    )


def vw_top_sellers(df: DataFrame, k: int = 20) -> DataFrame:
    """The k non-NULL sellers with most units sold, ties by seller, with rank 1..k."""
    totals = (
        df.where(F.col("seller").isNotNull())
        .groupBy("seller")
        .agg(F.sum(F.coalesce(F.col("sold").cast("long"), F.lit(0))).alias("units_sold"))
        .orderBy(F.desc("units_sold"), F.asc("seller"))
        .limit(k)
    )
    # The limit runs first, so the rank window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("units_sold"), F.asc("seller")))
    return totals.select("seller", F.col("units_sold").cast("long"), rank.cast("int").alias("rank"))


def vw_kpi_summary(df: DataFrame) -> DataFrame:
    """One-row KPI card: listings, mean price, units sold and price range."""
    return df.agg(
        *measure_aggs(),
        F.min(_valid_price()).alias("min_price"),
        F.max(_valid_price()).alias("max_price"),
    ).select(
        F.col("listings").cast("long").alias("total"),
        avg_price_col().alias("avg_price"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("sum_sold"),
        "min_price",
        "max_price",
    )


def discount_coverage(df: DataFrame) -> DataFrame:
    """Share of listings without a previous price (not discounted)."""
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(~F.col("is_discounted")).cast("long").alias("without_was_price"),
    )
    return agg.select("total", "without_was_price", pct_half_even(F.col("without_was_price"), F.col("total")).alias("pct_without"))


_GROUP_SHARES = (
    ("pct_used", "Used"),
    ("pct_new_open_box", "New / Open Box"),
    ("pct_refurbished", "Refurbished"),
    ("pct_for_parts", "For Parts"),
)


def key_findings(df: DataFrame, k_states: int = 4) -> DataFrame:
    """The headline findings in one record, from one scan of the listings.

    The listings are aggregated once to (model, state, condition group); one grouping-sets
    rollup of that small result gives the per-model, per-state, per-group and overall
    figures, a window ranks models and states within their set, and a global aggregate
    assembles the record.
    """
    fine = df.groupBy("model_family", "us_state", "condition_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_valid_price()).alias("lo"),
        F.max(_valid_price()).alias("hi"),
        F.count_if(~F.col("is_discounted")).alias("without"),
    )
    sets = fine.groupingSets(
        [["model_family"], ["us_state"], ["condition_group"], []], "model_family", "us_state", "condition_group"
    ).agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("without").alias("without"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits follow (model_family, us_state, condition_group).
    part = (
        F.when(F.col("gid") == 3, F.lit("model")).when(F.col("gid") == 5, F.lit("state"))
        .when(F.col("gid") == 6, F.lit("group")).otherwise(F.lit("total"))
    )
    key = F.coalesce(F.col("model_family"), F.col("us_state"), F.col("condition_group"))
    tagged = sets.select(part.alias("part"), key.alias("key"), "n", "lo", "hi", "without").where(
        ~((F.col("part") == "model") & F.col("key").isNull())
    )
    ranked = tagged.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), F.asc("key"))))
    p = F.col("part")
    agg = ranked.agg(
        F.max(F.when((p == "model") & (F.col("rank") == 1), F.col("key"))).alias("most_listed_model"),
        F.max(F.when(p == "total", F.col("lo"))).alias("min_price"),
        F.max(F.when(p == "total", F.col("hi"))).alias("max_price"),
        F.coalesce(F.max(F.when(p == "total", F.col("n"))), F.lit(0)).alias("total"),
        F.coalesce(F.max(F.when(p == "total", F.col("without"))), F.lit(0)).alias("without"),
        *[F.coalesce(F.sum(F.when((p == "group") & (F.col("key") == g), F.col("n"))), F.lit(0)).alias(f"n_{name}") for name, g in _GROUP_SHARES],
        F.array_sort(F.collect_list(F.when((p == "state") & (F.col("rank") <= k_states), F.struct("rank", "key")))).alias("ranked_states"),
    )
    return agg.select(
        "most_listed_model",
        "min_price",
        "max_price",
        *[F.coalesce(pct_half_even(F.col(f"n_{name}"), F.col("total")), F.lit(0.0)).alias(name) for name, _ in _GROUP_SHARES],
        F.transform("ranked_states", lambda s: s["key"]).alias("top_states"),
        pct_half_even(F.col("without"), F.col("total")).alias("pct_without_was_price"),
    )


REPORTING_VIEWS = {
    "vw_price_by_model": vw_price_by_model,
    "vw_listings_by_state": vw_listings_by_state,
    "vw_condition_breakdown": vw_condition_breakdown,
    "vw_storage_vs_price": vw_storage_vs_price,
    "vw_top_sellers": vw_top_sellers,
    "vw_kpi_summary": vw_kpi_summary,
}


def register_reporting_views(spark: SparkSession, cleaned_view: str = "cleaned_listings") -> list[str]:
    """Register the six reporting views as SQL views over the named cleaned view."""
    cleaned = spark.table(cleaned_view)
    for name, fn in REPORTING_VIEWS.items():
        fn(cleaned).createOrReplaceTempView(name)
    return list(REPORTING_VIEWS)


def reporting_view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each named view, one row per view."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
