"""Dashboard reports over cleaned listings: headline figures, breakdowns, filter choices, top-k.

Every report is a lazy DataFrame. Grouped reports aggregate with a map-side partial
aggregate before their one shuffle, so a hot seller, model or state costs no more than
any other key; sorts and top-k run on the small aggregated result only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import floored_thousands_label, money_label, thousands_label
from ..functions.measures import avg_price as avg_price_col
from ..functions.measures import finish, measure_aggs
from ..functions.money import is_valid_price, pct_half_even


def _valid_price():
    return F.when(is_valid_price(F.col("price")), F.col("price"))


def total_listings(df: DataFrame) -> DataFrame:
    """Row count of the table, NULL prices and repeated rows included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("total"))


def avg_price(df: DataFrame) -> DataFrame:
    """Mean valid price rounded half-even to cents; 0 without rows, NULL without valid prices."""
    return df.agg(*measure_aggs()).select(avg_price_col().alias("avg_price"))


def sum_sold(df: DataFrame) -> DataFrame:
    """Total units sold, NULL counting as 0; 0 without rows."""
    return df.agg(*measure_aggs()).select(F.coalesce("units_sold", F.lit(0)).cast("long").alias("sum_sold"))


def price_range(df: DataFrame) -> DataFrame:
    """Smallest and largest valid price; both NULL when there is none."""
    return df.agg(F.min(_valid_price()).alias("min_price"), F.max(_valid_price()).alias("max_price"))


def avg_price_by_model(df: DataFrame) -> DataFrame:
    """Mean valid price per non-NULL model, sorted ascending as in the bar chart."""
    out = finish(df.where(F.col("model_family").isNotNull()).groupBy("model_family").agg(*measure_aggs()), "model_family")
    return out.select("model_family", "avg_price").orderBy(F.col("avg_price").asc_nulls_last(), "model_family")


def condition_counts(df: DataFrame) -> DataFrame:
    """Listings per condition group that occurs, largest first."""
    return (
        df.groupBy("condition_group")
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
        .orderBy(F.desc("listings"), "condition_group")
    )


def state_counts(df: DataFrame) -> DataFrame:
    """Listings per state after filling, largest first."""
    return (
        df.groupBy("us_state")
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
        .orderBy(F.desc("listings"), "us_state")
    )


def state_markers(df: DataFrame) -> DataFrame:
    """Per-state map markers: count, size 3 * sqrt(count) and a hover label such as 'TX: 3 listings'."""
    counts = df.groupBy("us_state").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    return counts.select(
        "us_state",
        "listings",
        (F.sqrt(F.col("listings")) * 3).alias("marker_size"),
        F.concat(F.col("us_state"), F.lit(": "), F.col("listings").cast("string"), F.lit(" listings")).alias("label"),
    )


def filter_options(df: DataFrame) -> DataFrame:
    """Distinct non-NULL models and states offered by the dashboard's filters."""
    pairs = F.array(
        F.struct(F.lit("model").alias("dimension"), F.col("model_family").alias("value")),
        F.struct(F.lit("state").alias("dimension"), F.col("us_state").alias("value")),
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent values of a column, ties to the smaller value, with rank 1..k."""
    counts = (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
        .orderBy(F.desc("listings"), F.col(column).asc())
        .limit(k)
    )
    # The limit runs first (a top-k per partition, then a merge), so the rank window sees k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("listings"), F.col(column).asc()))
    return counts.select(column, "listings", rank.cast("int").alias("rank"))


def top_states(df: DataFrame, k: int = 4) -> DataFrame:
    """The k states with most listings; 'Unknown' can win."""
    return top_values(df, "us_state", k)


def most_listed_model(df: DataFrame) -> DataFrame:
    """The non-NULL model with most listings; no row without models."""
    return top_values(df.where(F.col("model_family").isNotNull()), "model_family", 1).drop("rank")


def kpi_bundle(df: DataFrame) -> DataFrame:
    """Listings, mean price, units sold and the leading state, in one record.

    Aggregates per state first (one small shuffle), then once more globally; the leading
    state is the most frequent one, ties to the smaller value.
    """
    per_state = df.groupBy("us_state").agg(*measure_aggs())
    return kpi_from_state_measures(per_state)


def kpi_from_state_measures(per_state: DataFrame) -> DataFrame:
    """The KPI record from per-state additive measures."""
    agg = per_state.agg(
        F.sum("listings").alias("listings"),
        F.sum("price_n").alias("price_n"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("units_sold").alias("units_sold"),
        F.min_by("us_state", F.struct((-F.col("listings")).alias("n"), F.col("us_state").alias("s"))).alias("top_state"),
    )
    return agg.select(
        F.coalesce("listings", F.lit(0)).cast("long").alias("total"),
        avg_price_col().alias("avg_price"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("sum_sold"),
        F.col("top_state"),
    )


def labels_from_figures(figures: DataFrame, total: str = "total") -> DataFrame:
    """KPI card text from a figures record with total, avg_price and sum_sold."""
    return figures.select(
        thousands_label(F.col(total)).alias("total_label"),
        money_label(F.col("avg_price")).alias("avg_price_label"),
        floored_thousands_label(F.col("sum_sold")).alias("sum_sold_label"),
    )


def kpi_labels(df: DataFrame) -> DataFrame:
    """The unfiltered KPI cards as display text."""
    return labels_from_figures(kpi_bundle(df))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of model, price and derived columns, in ascending order of those columns."""
    cols = ["model_family", "price", "condition_group", "price_per_gb", "is_discounted"]
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def condition_mix_by_model(df: DataFrame) -> DataFrame:
    """Condition-group mix of each non-NULL model, with its percent of the model's listings."""
    counts = (
        df.where(F.col("model_family").isNotNull())
        .groupBy("model_family", "condition_group")
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
    )
    model_total = F.sum("listings").over(Window.partitionBy("model_family"))
    return counts.select(
        "model_family", "condition_group", "listings",
        pct_half_even(F.col("listings"), model_total).alias("pct_of_model"),
    )
