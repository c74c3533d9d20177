"""Checks of the published output: it exists with the right shape, and its figures match the source.

Both sides are reduced to one small aggregate each; the two aggregates are tagged, unioned
and compared by a final global aggregate, so no listing rows meet in a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import is_valid_price, mean_half_even, to_cents
from ..sources.csv_files import read_csv
from ..sources.storage import latest_version
from .quality import RESULT_SCHEMA
from .slicing import ALL, slice_predicate

# The slices compared by reconciliation: name, model filter, state filter.
DEFAULT_SLICES: tuple[tuple[str, str, str], ...] = (
    ("all", ALL, ALL),
    ("model=iPhone 12 Pro", "iPhone 12 Pro", ALL),
    ("state=TX", ALL, "TX"),
    ("model=iPhone 14 Pro Max", "iPhone 14 Pro Max", ALL),
    ("reset", ALL, ALL),
)


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def check_output(spark: SparkSession, published_root: str, expected_rows: DataFrame, expected_columns: int = 19) -> DataFrame:
    """Whether the newest published version exists, read by its own header, with the expected counts.

    ``expected_rows`` is a one-column DataFrame whose single row holds the expected row
    count (for example the source's ``count``). A missing output gives three failed rows.
    """
    path = latest_version(spark, published_root)
    if path is None:
        return _rows(
            spark,
            [
                ("output_exists", "published", "missing", "exists", False),
                ("output_row_count", "published", None, None, False),
                ("output_column_count", "published", None, str(expected_columns), False),
            ],
        )
    published = read_csv(spark, path)
    n_columns = len(published.columns)
    counts = published.agg(F.count(F.lit(1)).alias("n")).select(F.lit("published").alias("side"), "n").unionByName(
        expected_rows.select(F.lit("expected").alias("side"), F.col(expected_rows.columns[0]).cast("long").alias("n"))
    )
    got = counts.agg(
        F.max(F.when(F.col("side") == "published", F.col("n"))).alias("got"),
        F.max(F.when(F.col("side") == "expected", F.col("n"))).alias("want"),
    )
    rows = F.array(
        F.struct(F.lit("output_exists").alias("check_name"), F.lit("published").alias("target"),
                 F.lit("exists").alias("observed"), F.lit("exists").alias("expected"), F.lit(True).alias("passed")),
        F.struct(F.lit("output_row_count").alias("check_name"), F.lit("published").alias("target"),
                 F.col("got").cast("string").alias("observed"), F.col("want").cast("string").alias("expected"),
                 F.coalesce(F.col("got") == F.col("want"), F.lit(False)).alias("passed")),
        F.struct(F.lit("output_column_count").alias("check_name"), F.lit("published").alias("target"),
                 F.lit(str(n_columns)).alias("observed"), F.lit(str(expected_columns)).alias("expected"),
                 F.lit(n_columns == expected_columns).alias("passed")),
    )
    return got.select(F.inline(rows)).toDF(*RESULT_SCHEMA.names)


def _slice_aggs(slices: Sequence[tuple[str, str, str]]) -> list[Column]:
    price = F.col("price")
    out = []
    for i, (_, model, state) in enumerate(slices):
        pred = slice_predicate(model, state)
        keep = F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))
        out += [
            F.count_if(keep).alias(f"n{i}"),
            F.count_if(keep & is_valid_price(price)).alias(f"v{i}"),
            F.sum(F.when(keep, to_cents(price))).alias(f"c{i}"),
            F.sum(F.when(keep, F.coalesce(F.col("sold").cast("long"), F.lit(0)))).alias(f"s{i}"),
        ]
    return out


def _figures(df: DataFrame, side: str, slices: Sequence[tuple[str, str, str]]) -> DataFrame:
    agg = df.agg(*_slice_aggs(slices))
    per_slice = []
    for i, (name, _, _) in enumerate(slices):
        n, v = F.col(f"n{i}"), F.col(f"v{i}")
        avg = F.when(v > 0, mean_half_even(F.col(f"c{i}"), v)).when(n == 0, F.lit(0.0))
        per_slice += [
            F.struct(F.lit(name).alias("target"), F.lit("listings").alias("check_name"), n.cast("double").alias("value")),
            F.struct(F.lit(name).alias("target"), F.lit("avg_price").alias("check_name"), avg.cast("double").alias("value")),
            F.struct(F.lit(name).alias("target"), F.lit("sum_sold").alias("check_name"),
                     F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("double").alias("value")),
        ]
    return agg.select(F.inline(F.array(*per_slice))).toDF("target", "check_name", "value").withColumn("side", F.lit(side))


def reconcile_kpis(published: DataFrame, source: DataFrame, slices: Sequence[tuple[str, str, str]] = DEFAULT_SLICES) -> DataFrame:
    """Compare count, mean price and units of each slice between published and source rows."""
    both = _figures(published, "published", slices).unionByName(_figures(source, "source", slices))
    order = {name: i for i, (name, _, _) in enumerate(slices)}
    paired = both.groupBy("target", "check_name").agg(
        F.max(F.when(F.col("side") == "published", F.col("value"))).alias("observed_value"),
        F.max(F.when(F.col("side") == "source", F.col("value"))).alias("expected_value"),
    )

    def text(c: Column) -> Column:
        return F.when(F.col("check_name") == "avg_price", F.format_string("%.2f", c)).otherwise(c.cast("long").cast("string"))

    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return paired.select(
        "check_name",
        "target",
        text(F.col("observed_value")).alias("observed"),
        text(F.col("expected_value")).alias("expected"),
        F.col("observed_value").eqNullSafe(F.col("expected_value")).alias("passed"),
        rank[F.col("target")].alias("_order"),
    ).orderBy("_order", "check_name").drop("_order")
