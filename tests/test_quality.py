"""Quality rules pass and fail where they should, the suite scans once, and output checks catch damage."""

from __future__ import annotations

from pyspark.sql import functions as F

from resaleflow.operators import quality, reconcile
from resaleflow.operators.cleaning import clean_listings
from resaleflow.plans import jobs
from resaleflow.schema import CLEANED_SCHEMA, RAW_SCHEMA
from resaleflow.sources.csv_files import publish_csv, read_published_csv
from resaleflow.sources.storage import run_folder

from .conftest import data_dir
from .fixtures import EDGE, edge_listings


def _passed(df):
    return {(r.check_name, r.target): r.passed for r in df.collect()}


def test_individual_checks_on_edge_rows(spark):
    raw = edge_listings(spark)
    assert _passed(quality.check_forbidden_value(raw)) == {
        ("forbidden:model_family", "raw"): False,
        ("forbidden:model_family", "cleaned"): True,
    }
    assert all(_passed(quality.check_not_null(raw)).values())
    assert all(_passed(quality.check_range(raw)).values())
    assert all(_passed(quality.check_value_set(raw)).values())
    assert all(_passed(quality.check_schema(raw)).values())
    row = quality.check_row_count(raw).first()
    assert (row.observed, row.expected, row.passed) == ("9", "9", True)


def test_checks_fail_on_bad_rows(spark):
    # Made-up damage: drop the only Used row, add a NaN price, add a NULL price.
    without_used = edge_listings(spark, EDGE[1:])
    assert not any(_passed(quality.check_value_set(without_used)).values())
    bad_price = edge_listings(spark, EDGE + [(10, "iPhone 17", "New", float("nan"), None, None, 64, 1, 1, "CA", "s9")])
    assert not any(_passed(quality.check_range(bad_price)).values())
    null_price = edge_listings(spark, EDGE + [(11, "iPhone 17", "New", None, None, None, 64, 1, 1, "CA", "s9")])
    nn = _passed(quality.check_not_null(null_price))
    assert nn[("not_null:price", "raw")] is False and nn[("not_null:condition_group", "cleaned")] is True
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert not any(_passed(quality.check_range(empty)).values())


def test_rule_suite_from_table(spark):
    folder = data_dir("sf0.01")
    result = jobs.quality_report(spark, folder)
    rules = spark.read.parquet(f"{folder}/quality_rules.parquet")
    assert sorted(r.check_name for r in result.collect()) == sorted(r.rule_name for r in rules.collect())
    passed = _passed(result)
    # The raw export has NULL prices, and NaN or out-of-range prices survive cleaning.
    assert passed[("raw_price_not_null", "raw")] is False
    assert passed[("cleaned_price_range", "cleaned")] is False
    assert passed[("cleaned_model_typo_gone", "cleaned")] is True
    assert passed[("cleaned_row_count", "cleaned")] is True
    assert passed[("cleaned_group_set", "cleaned")] is True
    assert passed[("raw_column_count", "raw")] and passed[("cleaned_column_count", "cleaned")]


def test_suite_reads_the_table_once_for_each_target(spark, tmp_path):
    path = str(tmp_path / "listings")
    edge_listings(spark).write.parquet(path)
    raw = spark.read.parquet(path)
    rules = [
        quality.Rule("a", "not_null", "raw", column="price"),
        quality.Rule("b", "not_null", "cleaned", column="condition_group"),
        quality.Rule("c", "row_count", "cleaned"),
        quality.Rule("d", "range", "cleaned", column="price", lo=50.0, hi=6000.0),
    ]
    plan = quality.quality_report(raw, rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_lost_rows_and_other_columns_fail(spark, tmp_path):
    raw = edge_listings(spark)
    lossy = quality.listing_targets(raw, clean=lambda df, rules: clean_listings(df, rules).where("listing_id > 2"))
    row = quality.evaluate([quality.Rule("rows", "row_count", "cleaned")], lossy).first()
    assert (row.expected, row.passed) == ("9", False) and int(row.observed) < 9
    one_more = _passed(quality.check_schema(raw.withColumn("extra", F.lit(1))))
    assert one_more[("column_count", "raw")] is False and one_more[("column_count", "cleaned")] is False
    one_less = quality.check_schema(raw.drop("title")).collect()
    assert not any(r.passed for r in one_less) and "title" in one_less[-1].observed
    assert not quality.quality_report(raw, [quality.Rule("x", "not_null", "nowhere", column="price")]).first().passed


def test_output_checks(spark):
    raw = edge_listings(spark)
    root = run_folder(spark, "test_output") + "/published"
    expected = raw.agg(F.count(F.lit(1)).alias("n"))
    missing = reconcile.check_output(spark, root, expected)
    assert [r.passed for r in missing.collect()] == [False, False, False]
    publish_csv(clean_listings(raw), root)
    assert all(r.passed for r in reconcile.check_output(spark, root, expected).collect())
    # A newer version that lost a row and a column is caught.
    publish_csv(clean_listings(raw).limit(8).drop("is_discounted"), root)
    got = {r.check_name: r.passed for r in reconcile.check_output(spark, root, expected).collect()}
    assert got == {"output_exists": True, "output_row_count": False, "output_column_count": False}


def test_reconcile_catches_changed_numbers(spark):
    raw = edge_listings(spark)
    cleaned = clean_listings(raw)
    root = run_folder(spark, "test_reconcile") + "/published"
    publish_csv(cleaned, root)
    published = read_published_csv(spark, root, CLEANED_SCHEMA)
    assert all(r.passed for r in reconcile.reconcile_kpis(published, cleaned).collect())
    tampered = published.withColumn("sold", F.when(F.col("listing_id") == 2, F.lit(1201)).otherwise(F.col("sold")))
    failed = {(r.check_name, r.target) for r in reconcile.reconcile_kpis(tampered, cleaned).collect() if not r.passed}
    assert failed == {("sum_sold", "all"), ("sum_sold", "reset")}


def test_unknown_rule_kind_fails_its_row_only(spark):
    raw = edge_listings(spark)
    rules = [quality.Rule("odd", "no_such_kind", "raw"), quality.Rule("c", "row_count", "cleaned")]
    got = _passed(quality.quality_report(raw, rules))
    assert got == {("odd", "raw"): False, ("c", "cleaned"): True}
