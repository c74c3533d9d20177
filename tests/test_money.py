"""Exact half-even division and percentages agree with rational arithmetic."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resaleflow.functions.labels import floored_thousands_label, thousands_label
from resaleflow.functions.money import half_even_div, pct_half_even


def _half_even(num: int, den: int) -> int:
    return round(Fraction(num, den))  # Python rounds Fractions half to even


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**15), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_half_even_div_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r.q for r in df.select(half_even_div(F.col("num"), F.col("den")).alias("q")).collect()]
    assert got == [_half_even(n, d) for n, d in pairs]


def test_exact_halves_and_shares(spark):
    pairs = [(5, 2), (7, 2), (1, 3), (2, 3), (0, 5), (3, 0), (1, 8), (3, 8)]
    df = spark.createDataFrame(pairs, "num long, den long")
    rows = df.select(half_even_div(F.col("num"), F.col("den")).alias("q"), pct_half_even(F.col("num"), F.col("den")).alias("p")).collect()
    assert [r.q for r in rows] == [2, 4, 0, 1, 0, None, 0, 0]
    assert [r.p for r in rows] == [250.0, 350.0, 33.33, 66.67, 0.0, None, 12.5, 37.5]


def test_count_labels(spark):
    df = spark.createDataFrame([(0,), (9,), (999,), (1999,), (2371,), (1000000,)], "n long")
    rows = df.select(thousands_label(F.col("n")).alias("a"), floored_thousands_label(F.col("n")).alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [
        ("0.000K", "0K"), ("0.009K", "0K"), ("0.999K", "0K"), ("1.999K", "1K"), ("2.371K", "2K"), ("1000.000K", "1000K"),
    ]
