"""Models and storage sizes recovered from listing titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import price_per_gb_expr

_ALNUM = r"[\p{L}\p{N}]"
_STORAGE = r"(?i)([0-9]+) ?GB(?![\p{L}\p{N}])"


def known_models(cleaned: DataFrame) -> DataFrame:
    """Every model in use as (folded, model): without edge spaces, spelled as most rows spell it."""
    spellings = cleaned.select(F.trim("model_family").alias("model")).where("model <> ''").groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    # min_by over (-n, model) takes the most frequent spelling, then the smallest.
    return spellings.groupBy(F.lower("model").alias("folded")).agg(F.min_by("model", F.struct(-F.col("n"), F.col("model"))).alias("model"))


def _phrases(title: Column, longest: Column) -> Column:
    """(start, phrase) of every part of ``title`` up to ``longest`` characters that no letter or digit touches."""
    places = F.sequence(F.lit(1), F.char_length(title))
    is_word = lambda at: F.substring(title, at, F.lit(1)).rlike(_ALNUM)
    starts = F.filter(places, lambda i: (i == 1) | ~is_word(F.greatest(i - 1, F.lit(1))))
    ends = F.filter(places, lambda i: (i == F.char_length(title)) | ~is_word(i + 1))
    from_start = lambda s: F.transform(
        F.filter(ends, lambda e: (e >= s) & (e < s + longest)), lambda e: F.struct(s.alias("start"), F.substring(title, s, e - s + 1).alias("phrase"))
    )
    return F.flatten(F.transform(starts, from_start))


def models_in_titles(titles: DataFrame, models: DataFrame) -> DataFrame:
    """(title, found): the longest known model in each distinct title, the leftmost if equally long.

    Phrases meet models in an equi-join, so that neither the titles nor the catalog of models has to fit one task.
    """
    longest = models.agg(F.coalesce(F.max(F.char_length("model")), F.lit(0))).scalar()
    distinct = titles.select("title").where("title <> ''").distinct().withColumn("longest", longest)
    phrases = distinct.select("title", F.inline(_phrases(F.col("title"), F.col("longest"))))
    hits = phrases.withColumn("folded", F.lower("phrase")).join(models, "folded")
    return hits.groupBy("title").agg(F.max_by("model", F.struct(F.char_length("phrase"), -F.col("start"))).alias("found"))


def fill_from_titles(cleaned: DataFrame) -> DataFrame:
    """Cleaned listings with a missing model or storage size taken from the title, and the price per gigabyte that follows.

    A given model or a storage size above 0 stays. Where the title has none either, the model
    stays NULL and the storage size 0.
    """
    rows = cleaned.select("listing_id", "scraped_at", "title", "model_family", "storage_gb_numeric", "price")
    unnamed = rows.where("model_family is null")
    found = models_in_titles(unnamed, known_models(cleaned))
    named = unnamed.join(found, "title", "left").withColumn("model_family", F.col("found")).select(rows.columns)
    in_title = F.regexp_extract("title", _STORAGE, 1).try_cast("int")
    storage = F.when(F.col("storage_gb_numeric") > 0, F.col("storage_gb_numeric")).otherwise(F.coalesce(in_title, F.lit(0)))
    filled = rows.where("model_family is not null").unionByName(named).withColumn("storage_gb_numeric", storage)
    return filled.select(
        "listing_id", "scraped_at", "model_family", "storage_gb_numeric", F.expr(price_per_gb_expr("price", "storage_gb_numeric")).alias("price_per_gb")
    )
