"""Relisted phones against a comparison of all pairs; all listings are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from resaleflow.operators import relistings
from resaleflow.schema import RAW_SCHEMA

from .fixtures import EDGE, full_row

START = datetime(2026, 1, 1)


def _listings(n: int) -> list[dict]:
    """Listings of two sellers and two models, with titles of 1 to 12 words out of 16 and some long ones."""
    dice = random.Random(7)
    words = [f"w{i}" for i in range(16)]
    rows = []
    for i in range(n):
        size = dice.choice([1, 2, 5, 9, 10, 11, 12, 12, 12])
        title = words[:size] if dice.random() < 0.5 else dice.sample(words, size)
        title = [dice.choice(words) if dice.random() < 0.05 else w for w in title] + [f"long{j}" for j in range(40 * (i % 50 == 0))]
        seller, model = dice.choice(["Bulk ", "bulk", "bulk", "other"]), dice.choice(["A", "A", "B"])
        rows.append({"listing_id": i, "title": " ".join(title), "seller": seller, "model_family": model, "scraped_at": START + timedelta(hours=dice.randrange(200))})
    return rows


def _all_pairs(rows: list[dict]) -> dict[int, tuple[int, float]]:
    found = {}
    for b in rows:
        for a in rows:
            if a["scraped_at"] < b["scraped_at"] and a["model_family"] == b["model_family"] and a["seller"].strip().lower() == b["seller"].strip().lower():
                x, y = set(a["title"].split()), set(b["title"].split())
                if 10 * len(x & y) >= 8 * len(x | y):
                    found[b["listing_id"]] = max(found.get(b["listing_id"], ()), (a["scraped_at"], a["listing_id"], len(x & y) / len(x | y)))
    return {i: latest[1:] for i, latest in found.items()}


@pytest.mark.parametrize("bulk_rows", [10_000, 20])
def test_latest_similar_listing_is_found(spark, monkeypatch, bulk_rows):
    monkeypatch.setattr(relistings, "BULK_ROWS", bulk_rows)
    rows = _listings(600)
    raw = spark.createDataFrame([full_row(EDGE[0], **r) for r in rows], RAW_SCHEMA)
    found = {r.listing_id: (r.relisted_from, r.title_overlap) for r in relistings.relisted_phones(raw).collect()}
    assert found == _all_pairs(rows) and len(found) > 100


def test_listings_are_not_shuffled_to_the_few_bulk_phones(spark, monkeypatch):
    monkeypatch.setattr(relistings, "BULK_ROWS", 20)
    rows = [full_row(EDGE[0], **r) for r in _listings(200)]
    raw = spark.createDataFrame([*rows, *rows], RAW_SCHEMA)
    plans, found = [], []
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for most in (before, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
        try:
            frame = relistings.relisted_phones(raw)
            found.append(sorted(frame.collect()))
            plans.append(frame._jdf.queryExecution().sparkPlan().toString())
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0] and "SortMergeJoin" in plans[1]
    assert found[0] == found[1] and len(found[0]) > 30


def test_rows_that_belong_to_no_phone_match_nothing(spark):
    at = lambda day: {"scraped_at": START + timedelta(days=day)}
    kinds = [{"seller": None}, {"model_family": None}, {"storage_gb_numeric": 0}, {"storage_gb_numeric": None}, {"title": "- !"}, {"title": ""}, {"seller": "known"}]
    rows = [full_row(EDGE[0], **{"seller": "s", "title": "Phone, as new"} | kind | at(day) | {"listing_id": 10 * i + day}) for i, kind in enumerate(kinds) for day in (1, 2)]
    rows.append(full_row(EDGE[0], **{"seller": "known", "title": "phone AS new", "scraped_at": None, "listing_id": 99}))
    found = relistings.relisted_phones(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(62, 61, 1.0)]


def test_a_bulk_seller_whose_titles_are_all_similar(spark):
    # 15,000 titles that differ in one word: more than 200 million similar pairs.
    row = dict(zip(RAW_SCHEMA.names, full_row(EDGE[0]), strict=True))
    made = {"listing_id": F.col("id"), "title": F.concat(F.lit("a b c d e f g h i j k l number"), "id"), "scraped_at": F.timestamp_seconds(F.col("id") * 60)}
    raw = spark.range(15_000).select(*[made.get(f.name, F.lit(row[f.name])).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    found = relistings.relisted_phones(raw).agg(F.count("*"), F.count_if(F.col("relisted_from") == F.col("listing_id") - 1)).first()
    assert tuple(found) == (14_999, 14_999)
