"""Missing-value profile of a table, from one aggregate over its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import pct_half_even
from ..functions.sqltext import ident


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULL rows and their percent (half-even, 2 decimals; 0 without rows).

    NaN and empty text are values, not NULL.
    """
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(ident(n)).isNull()).alias(f"n{i}") for i, n in enumerate(names)],
    )
    per_column = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.lit(i).alias("position"), F.col(f"n{i}").alias("null_rows")) for i, n in enumerate(names)]
    )
    return agg.select(F.col("rows").cast("long"), F.inline(per_column)).select(
        "column_name",
        "rows",
        F.col("null_rows").cast("long"),
        F.coalesce(pct_half_even(F.col("null_rows"), F.col("rows")), F.lit(0.0)).alias("null_pct"),
    )


SECONDS_PER_DAY = 86_400
EXPORT_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def export_lateness(df: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per export file: rows, rows scraped more than ``late_after_days`` before the file's
    date (midnight UTC, taken from the file name), the largest delay in whole days and the
    oldest and newest scrape. Computed on epoch seconds, so the session time zone plays no part.
    """
    day = F.regexp_extract(F.col("export_file"), EXPORT_DATE_PATTERN, 1)
    file_start = F.unix_seconds(F.try_to_timestamp(F.concat(day, F.lit(" 00:00:00Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    delay = file_start - F.unix_seconds(F.col("scraped_at"))
    return (
        df.select("export_file", "scraped_at", delay.alias("delay_s"))
        .groupBy("export_file")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.col("delay_s") > late_after_days * SECONDS_PER_DAY).cast("long").alias("late_rows"),
            F.floor(F.max("delay_s") / SECONDS_PER_DAY).cast("long").alias("max_days_late"),
            F.min("scraped_at").alias("oldest_scrape"),
            F.max("scraped_at").alias("newest_scrape"),
        )
    )
