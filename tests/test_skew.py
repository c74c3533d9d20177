"""Hot keys: one seller, model and state hold a third or more of all rows.

The table is made up for the test and built by Spark from a range, so no rows pass
through Python; results are checked against pandas over the same rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from resaleflow.operators import dashboard, reports, views
from resaleflow.operators.cleaning import clean_listings
from resaleflow.schema import RAW_SCHEMA

ROWS = 90_000


@pytest.fixture(scope="module")
def skewed(spark):
    i = F.col("id")
    hot = (i % 3) == 0
    cols = {
        "listing_id": i,
        "title": F.concat(F.lit("made-up listing "), i.cast("string")),
        "model_family": F.when(hot, F.lit("iPhone 14 Pro Max")).otherwise(F.concat(F.lit("iPhone "), (12 + i % 6).cast("string"))),
        "condition": F.element_at(F.array(*[F.lit(c) for c in ("New", "Used", "Open Box", "Good - Refurbished", "used")]), (i % 5 + 1).cast("int")),
        "price": F.when(i % 1000 == 7, F.lit(None)).otherwise(((i * 37) % 500000 + 5000) / 100.0),
        "wasPrice": F.when(i % 17 == 0, F.lit(999.0)),
        "price_discount_pct": F.lit(None).cast("double"),
        "storage_gb_numeric": F.element_at(F.array(*[F.lit(x) for x in (64, 128, 256, 512, 0)]), (i % 5 + 1).cast("int")),
        "available": (i % 4).cast("int"),
        "sold": F.when(i % 11 == 0, F.lit(None)).otherwise((i % 9).cast("int")),
        "us_state": F.when((i % 2) == 0, F.lit("CA")).when(i % 7 == 1, F.lit(None)).otherwise(F.lit("TX")),
        "seller": F.when(hot, F.lit("bulk_seller")).otherwise(F.concat(F.lit("s"), (i % 97).cast("string"))),
        "shipping_cost": F.lit(0.0),
        "listing_url": F.lit("https://listings.invalid/"),
        "scraped_at": F.timestamp_seconds(F.lit(1_767_600_000) + i),
        "export_file": F.lit("export_2026-01-06.csv"),
    }
    raw = spark.range(ROWS, numPartitions=8).select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    return clean_listings(raw)


def test_hot_seller_units(skewed):
    pdf = skewed.select("seller", "sold").toPandas()
    expected = pdf.groupby("seller")["sold"].sum().sort_values(ascending=False)
    top = views.vw_top_sellers(skewed, 5).collect()
    assert top[0].seller == "bulk_seller" and top[0].units_sold == int(expected["bulk_seller"])
    assert sum(r.units_sold for r in views.vw_top_sellers(skewed, 1000).collect()) == int(pdf["sold"].sum())


def test_hot_state_kpis(skewed):
    pdf = skewed.select("us_state", "price", "sold").toPandas()
    kpi = reports.kpi_bundle(skewed).first()
    assert kpi.total == ROWS and kpi.top_state == "CA" and kpi.sum_sold == int(pdf["sold"].sum())
    cents = (pdf["price"].dropna() * 100).round().astype("int64")
    assert abs(kpi.avg_price - cents.sum() / len(cents) / 100) < 0.006


def test_hot_slice_requests(spark, skewed):
    # Made-up request log: a third of the requests ask for the unfiltered page.
    requests = spark.range(3000).select(
        F.col("id").alias("request_id"),
        F.when(F.col("id") % 3 == 0, F.lit("All")).otherwise(F.lit("iPhone 14 Pro Max")).alias("model"),
        F.when(F.col("id") % 2 == 0, F.lit("All")).otherwise(F.lit("CA")).alias("state"),
    )
    totals = {r.request_id: r.listings for r in dashboard.kpi_cards_for_requests(requests, skewed).collect()}
    pdf = skewed.select("model_family", "us_state").toPandas()
    everything, hot_model = len(pdf), int((pdf.model_family == "iPhone 14 Pro Max").sum())
    hot_ca = int(((pdf.model_family == "iPhone 14 Pro Max") & (pdf.us_state == "CA")).sum())
    all_ca = int((pdf.us_state == "CA").sum())
    assert len(totals) == 3000
    assert totals[0] == everything and totals[3] == all_ca and totals[2] == hot_model and totals[1] == hot_ca


def test_requests_of_one_slice_are_spread_over_tasks(spark, skewed):
    # Made-up request log: everyone asks for the unfiltered page.
    requests = spark.range(500).select(F.col("id").alias("request_id"), F.lit("All").alias("model"), F.lit("All").alias("state"))
    page = sorted(map(tuple, dashboard.dashboard_dataset(skewed).collect()), key=repr)
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(name) for name in limits]
    spark.conf.set(limits[0], "-1"), spark.conf.set(limits[1], "false")
    try:
        answers = dashboard.dashboard_for_requests(requests, skewed).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in zip(limits, before, strict=True):
            spark.conf.set(name, value)
    assert len({r.task for r in answers}) > 3
    assert len(answers) == 500 * len(page)
    assert sorted((tuple(r)[1:-1] for r in answers if r.request_id == 7), key=repr) == page


def test_aggregates_combine_before_the_shuffle(skewed):
    plan = views.vw_top_sellers(skewed, 20)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    plan = dashboard.kpi_cards_for_requests(
        skewed.sparkSession.createDataFrame([(1, "All", "All")], "request_id bigint, model string, state string"), skewed
    )._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
