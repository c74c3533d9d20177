"""Price changes between scrapes and the sellers' shares, on a few made-up listings."""

from __future__ import annotations

from datetime import datetime

import pytest

from resaleflow.operators.snapshots import price_history, seller_concentration
from resaleflow.plans import jobs
from resaleflow.schema import RAW_SCHEMA


def _listings(spark, rows):
    names = ("listing_id", "scraped_at", "model_family", "price", "seller", "sold")
    return spark.createDataFrame([{n: None for n in RAW_SCHEMA.names} | dict(zip(names, r, strict=True)) for r in rows], RAW_SCHEMA)


def _day(n):
    return datetime(2026, 1, n)


ROWS = [
    (1, _day(1), "iPhone 12Pro Max", 200.0, "a", 1), (1, _day(3), "iPhone 12Pro Max", 150.0, "a", 5), (1, _day(3), "iPhone 12Pro Max", 150.0, "a", 5),
    (1, _day(9), None, float("nan"), "a", 6), (1, _day(10), None, 10.0, "a", 6), (2, _day(1), "x", 5.0, "b", 6), (3, _day(1), "x", 0.0, "b", None),
    (3, _day(2), "x", 7.5, "b", None), (4, _day(1), "x", 1.0, None, 8), (5, _day(1), "x", 1.0, "c", 0),
]


def test_price_history(spark):
    got = {(r.listing_id, r.scraped_at.day): tuple(r)[2:] for r in price_history(_listings(spark, ROWS)).collect()}
    assert got == {
        (1, 3): (_day(1), "iPhone 12 Pro Max", 150.0, 200.0, -50.0, -25.0),
        (1, 9): (_day(3), None, None, 150.0, None, None),
        (1, 10): (_day(9), None, 10.0, None, None, None),
        (3, 2): (_day(1), "x", 7.5, 0.0, 7.5, None),
    }


def test_seller_concentration(spark):
    rows = sorted(seller_concentration(_listings(spark, ROWS)).collect(), key=lambda r: r["rank"])
    assert [tuple(r)[:4] for r in rows] == [("a", 1, 1, 6), ("b", 2, 2, 6), ("c", 3, 1, 0)]
    assert [tuple(r)[4:] for r in rows] == [pytest.approx(x) for x in [(20, 30, 20, 30), (40, 30, 60, 60), (20, 0, 80, 60)]]


def test_view_and_published_tables_follow_the_listings(spark, tmp_path):
    path = str(tmp_path / "listings.parquet")
    for rows in (3, 10):
        _listings(spark, ROWS).limit(rows).coalesce(1).write.mode("append").parquet(path)
        if rows == 3:
            view = jobs.cleaned_view(spark, str(tmp_path))
            assert view.count() == 3
    assert spark.sql("SELECT * FROM cleaned_listings").count() == 13
    roots = {jobs.published_scan(spark, str(tmp_path)).inputFiles()[0].rpartition("/version=")[0] for _ in range(2)}
    assert len(roots) == 1 and jobs.published_scan(spark, str(tmp_path)).count() == 13
