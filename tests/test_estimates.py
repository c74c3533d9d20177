"""Price estimates, values found in titles, weekly prices and rows that break rules, on made-up listings."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from resaleflow.operators.cleaning import clean_listings
from resaleflow.operators.estimates import price_estimates
from resaleflow.operators.quality import Rule, quality_report, rule_violations
from resaleflow.operators.snapshots import weekly_price_trend
from resaleflow.operators.titles import fill_from_titles
from resaleflow.plans import jobs
from resaleflow.schema import RAW_SCHEMA

from .conftest import data_dir
from .fixtures import edge_listings


def _cleaned(spark, *rows):
    defaults = dict.fromkeys(RAW_SCHEMA.names) | {"scraped_at": datetime(2026, 1, 5), "title": ""}
    return clean_listings(spark.createDataFrame([tuple((defaults | r)[n] for n in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA))


def test_estimates_are_close_and_ignore_the_own_price(spark):
    cleaned = jobs.cleaned_listings(spark, data_dir("sf0.01"))
    estimates = price_estimates(cleaned)
    error = estimates.where("price between 50 and 6000").agg(F.expr("percentile(abs(estimated_price - price) / price, 0.5)")).first()[0]
    assert error < 0.18
    some = cleaned.where("price > 100").agg(F.min("listing_id")).first()[0]
    own = F.col("listing_id") == some
    found = []
    for price in (F.col("price"), F.lit(1.0), F.lit(None).cast("double"), F.lit(float("nan"))):
        changed = cleaned.withColumn("price", F.when(own, price).otherwise(F.col("price")))
        found.append(price_estimates(changed).where(own).first().estimated_price)
    assert len(set(found)) == 1


def test_estimates_without_other_prices(spark):
    got = price_estimates(_cleaned(spark, {"listing_id": 1, "price": 100.0}, {"listing_id": 2})).orderBy("listing_id").collect()
    assert [(r.price, r.estimated_price) for r in got] == [(100.0, 400.0), (None, pytest.approx(100.0, rel=0.01))]
    assert got[0].gap_pct == -75 and got[1].gap_pct is None


def test_fill_from_titles(spark):
    models = ["iPhone 14", "iPhone 14", "IPHONE 14", " iPhone 14 Pro ", "", "Pixel 8"]
    known = [{"listing_id": -i, "model_family": m, "storage_gb_numeric": 64} for i, m in enumerate(models, 1)]
    titles = {
        1: ("New iphone 14 PRO, 128 gb", "iPhone 14 Pro", 128), 2: ("iPhone 14 Process 1TB", "iPhone 14", 0), 3: ("xiPhone 14 256GBs 32GB", None, 32),
        4: ("pixel 8 or iPhone 14", "iPhone 14", 0), 5: ("", None, 0), 6: ("(iPhone 14)512GB/8GB", "iPhone 14", 512), 7: ("64  GB 99999999999GB", None, 0),
    }
    rows = [*known, *[{"listing_id": i, "title": t, "price": 64.0} for i, (t, _, _) in titles.items()]]
    got = {r.listing_id: r for r in fill_from_titles(_cleaned(spark, *rows, {"listing_id": 8, "model_family": "x", "title": "iPhone 14 8GB"})).collect()}
    assert {i: (got[i].model_family, got[i].storage_gb_numeric) for i in titles} == {i: t[1:] for i, t in titles.items()}
    assert got[1].price_per_gb == 0.5 and got[5].price_per_gb is None
    assert [got[-i].model_family for i in range(1, 7)] == models and (got[8].model_family, got[8].storage_gb_numeric) == ("x", 8)


def test_weekly_price_trend(spark):
    row = lambda i, day, price, model="m": {"listing_id": i, "scraped_at": day, "price": price, "model_family": model}
    rows = [
        row(1, datetime(2026, 1, 4, 23, 59, 59), 100.0), row(1, datetime(2026, 1, 5), 50.0), row(1, datetime(2026, 1, 11, 23), 110.0), row(2, datetime(2026, 1, 6), 110.01),
        row(3, datetime(2026, 1, 6), float("nan")), row(1, datetime(2026, 1, 20), 90.0), row(4, datetime(2026, 1, 27), None), row(5, datetime(2026, 1, 6), 1.0, None),
    ]
    got = [tuple(r) for r in weekly_price_trend(_cleaned(spark, *rows)).orderBy("week_start").collect()]
    assert got == [
        ("m", date(2025, 12, 29), 1, 100.0, None), ("m", date(2026, 1, 5), 3, 110.0, 10.0), ("m", date(2026, 1, 19), 1, 90.0, None), ("m", date(2026, 1, 26), 1, None, None)
    ]


def test_rule_violations_name_the_rows_behind_failed_rules(spark):
    rules = [
        Rule("storage", "not_null", "raw", column="storage_gb_numeric"), Rule("prices", "range", "cleaned", column="price", lo=60.0, hi=5000.0),
        Rule("typo", "forbidden_value", "raw", column="model_family", expected_values=("iPhone 12Pro Max",)), Rule("rows", "row_count", "cleaned"),
        Rule("typo gone", "forbidden_value", "cleaned", column="model_family", expected_values=("iPhone 12Pro Max",)),
        Rule("labels", "value_set", "raw", column="condition", expected_values=("Used", "New", "Open Box")), Rule("absent", "not_null", "raw", column="nothing"),
    ]
    raw = edge_listings(spark)
    found = sorted((r.rule_name, r.listing_id) for r in rule_violations(raw, rules).collect())
    assert found == [("labels", i) for i in (4, 5, 6, 7, 8, 9)] + [("prices", i) for i in (4, 7, 8)] + [("storage", 6), ("typo", 1)]
    failed = {r.check_name for r in quality_report(raw, rules).where("not passed").collect()}
    assert failed == {name for name, _ in found} | {"absent"}
    assert rule_violations(raw, []).count() == 0
