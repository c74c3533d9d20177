"""Misspelt values of text columns, found by comparing the values with each other.

Two values one edit apart become equal when a character is left out of one of them or of both. So every value
is listed under itself and under what remains of it without each of its characters, and
only values that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A usual spelling has at least that many times the rows of the other one.
TIMES_AS_COMMON = 4


def spelling_suggestions(raw: DataFrame, columns: list[str]) -> DataFrame:
    """For each value of the columns that has a usual spelling: column_name, value, suggestion and the rows of both.

    White space and case don't count as edits, but every value is given as written. The digits of both
    must be the same in the same order, so that no model is taken for another. The closest usual spelling
    is suggested, then the most common one, then the first. Rows are counted before anything else,
    so that what follows grows with the number of distinct values.
    """
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = raw.select(F.inline(named)).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_rows"))
    plain = F.lower(F.regexp_replace("value", r"[\s\p{Z}]+", ""))
    values = values.withColumns({"plain": plain, "digits": F.regexp_replace("value", "[^0-9]+", "")})
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("plain"), F.lit(1))), lambda i: F.concat(F.substr("plain", F.lit(1), i - 1), F.substr("plain", i + 1)))
    listed = values.select("*", F.explode(F.array_distinct(F.concat(F.array("plain"), shorter))).alias("key"))
    # Only a value that is common enough for some other one can be a suggestion.
    usual = listed.where(F.col("value_rows") >= TIMES_AS_COMMON).select(
        "column_name", "digits", "key", F.col("value").alias("suggestion"), F.col("value_rows").alias("suggestion_rows"), F.col("plain").alias("usual_plain")
    )
    met = listed.join(usual, ["column_name", "digits", "key"]).where(F.col("suggestion_rows") >= TIMES_AS_COMMON * F.col("value_rows"))
    near = met.withColumn("distance", F.levenshtein("plain", "usual_plain")).where((F.col("distance") <= 1) & (F.col("value") != F.col("suggestion")))
    best = F.min_by(F.struct("suggestion", "suggestion_rows"), F.struct("distance", -F.col("suggestion_rows"), "suggestion"))
    found = near.groupBy("column_name", "value", "value_rows").agg(best.alias("best"))
    return found.select("column_name", "value", "best.suggestion", "value_rows", "best.suggestion_rows")
