"""Cleaning rules on the edge listings, odd values, idempotence and plan shape."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from resaleflow.operators import cleaning
from resaleflow.schema import CLEANED_SCHEMA, RAW_SCHEMA

from .fixtures import EDGE, edge_listings, full_row


def _by_id(df):
    return {r.listing_id: r for r in df.collect()}


def test_derived_columns(spark):
    rows = _by_id(cleaning.clean_listings(edge_listings(spark)))
    assert {i: r.condition_group for i, r in rows.items()} == {
        1: "Used", 2: "New / Open Box", 3: "New / Open Box", 4: "Refurbished", 5: "Refurbished",
        6: "Refurbished", 7: "For Parts", 8: "For Parts", 9: "For Parts",
    }
    assert {i: r.price_per_gb for i, r in rows.items()} == {
        1: 3.125, 2: 2.3438, 3: 0.7813, 4: 0.7838, 5: 1.3672, 6: None, 7: None, 8: 5.8594, 9: 3.5166,
    }
    assert [i for i, r in sorted(rows.items()) if r.is_discounted] == [2, 5]


def test_corrections_and_defaults(spark):
    rows = _by_id(cleaning.clean_listings(edge_listings(spark)))
    assert rows[1].model_family == "iPhone 12 Pro Max"
    assert rows[4].us_state == "Unknown"
    assert (rows[3].available, rows[3].sold, rows[6].storage_gb_numeric, rows[1].wasPrice) == (0, 0, 0, 0.0)
    assert rows[9].condition == "used" and rows[8].condition is None


def test_schema_and_idempotence(spark):
    raw = edge_listings(spark)
    once = cleaning.clean_listings(raw)
    assert once.schema.simpleString() == CLEANED_SCHEMA.simpleString()
    twice = cleaning.clean_listings(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_odd_values(spark):
    # Made-up odd rows: padded and lower-case labels, NaN and NULL prices, NULL storage.
    odd = [
        full_row((10, " iPhone 12Pro Max", "Used ", float("nan"), float("nan"), float("nan"), 128, None, None, "tx", None)),
        full_row((11, "iphone 12pro max", "Open box", None, 5.0, None, 64, None, None, None, "s7 ")),
        full_row((12, None, "Refurbished", 99.99, float("nan"), None, None, None, 3, None, "s7")),
    ]
    df = spark.createDataFrame(odd * 2, RAW_SCHEMA)  # every row twice: repeats are kept
    out = cleaning.clean_listings(df).collect()
    assert len(out) == 6
    r = {x.listing_id: x for x in out}
    assert r[10].model_family == " iPhone 12Pro Max" and r[11].model_family == "iphone 12pro max"
    assert math.isnan(r[10].price) and math.isnan(r[10].price_per_gb)
    assert r[10].wasPrice == 0.0 and r[10].price_discount_pct == 0.0 and not r[10].is_discounted
    assert r[10].us_state == "tx" and r[11].us_state == "Unknown"
    assert r[11].price_per_gb is None and r[11].is_discounted
    assert r[12].price_per_gb is None and r[12].condition_group == "For Parts" and not r[12].is_discounted
    assert {x.condition_group for x in out} == {"For Parts"}


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert cleaning.clean_listings(empty).count() == 0


def test_cleaning_is_one_projection(spark):
    plan = cleaning.clean_listings(edge_listings(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sql_view_matches_dataframe(spark):
    raw = edge_listings(spark)
    raw.createOrReplaceTempView("edge_raw")
    view = cleaning.register_cleaned_view(spark, "edge_raw", "edge_clean")
    assert view.schema.simpleString() == CLEANED_SCHEMA.simpleString()
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, cleaning.clean_listings(raw).collect()))


def test_view_reflects_source_at_query_time(spark):
    edge_listings(spark, EDGE[:2]).createOrReplaceTempView("edge_src")
    cleaning.register_cleaned_view(spark, "edge_src", "edge_src_clean")
    assert spark.table("edge_src_clean").count() == 2
    edge_listings(spark).createOrReplaceTempView("edge_src")
    assert spark.sql("SELECT * FROM edge_src_clean").count() == len(EDGE)


def test_audit_counts(spark):
    audit = {r.rule: r.rows_affected for r in cleaning.cleaning_audit(edge_listings(spark)).collect()}
    assert audit == {
        "typo_fixed": 1, "storage_filled": 1, "was_price_filled": 6, "discount_pct_filled": 7,
        "available_filled": 2, "sold_filled": 3, "state_filled": 1, "condition_catch_all": 3,
        "price_per_gb_null": 2, "discounted": 2,
    }


def test_single_column_operators(spark):
    raw = edge_listings(spark)
    ppg = _by_id(cleaning.price_per_gb(raw))
    assert ppg[6].storage_gb_numeric is None and ppg[6].price_per_gb is None
    disc = _by_id(cleaning.is_discounted(raw))
    assert disc[4].wasPrice == 0.0 and disc[4].is_discounted is False
    groups = cleaning.condition_group(raw).where(F.col("condition_group") == "For Parts")
    assert sorted(r.listing_id for r in groups.collect()) == [7, 8, 9]
