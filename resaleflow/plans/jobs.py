"""Runnable jobs: each takes a SparkSession and the folder holding the tables as
``<name>.parquet`` (``listings``, ``export_lines``, ``slice_requests``, ``quality_rules``)
and returns its result as a DataFrame.

Jobs that publish files have one folder each, for every folder of tables, under the session's
shared ``spark.checkpoint.dir``. A run adds a version there, which replaces earlier ones for
readers, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, cleaning, dashboard, estimates, history, profiling, quality, reconcile, relistings, reports, sales, slicing, snapshots, spelling, titles, views
from ..schema import CLEANED_SCHEMA, RAW_SCHEMA
from ..sources.catalog import import_listings_table
from ..sources.csv_files import read_csv, read_published_csv, replace_csv
from ..sources.export_lines import parse_export_lines
from ..sources.inferred import import_inferred
from ..sources.inventory import create_inventory, read_inventory
from ..sources.listings import read_listings, read_table, register_raw_view, table_path
from ..sources.storage import job_folder, latest_version, publish_parquet, run_folder
from . import etl
from .etl import etl_report_frame, ingest_exports, run_etl


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, "listings"))


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings(raw_listings(spark, data_dir))


# Cleaning


def clean_listings(spark, data_dir):
    return cleaned_listings(spark, data_dir)


def fix_model_typo(spark, data_dir):
    return cleaning.fix_model_typo(raw_listings(spark, data_dir))


def fill_defaults(spark, data_dir):
    return cleaning.fill_defaults(raw_listings(spark, data_dir))


def condition_group(spark, data_dir):
    return cleaning.condition_group(raw_listings(spark, data_dir))


def price_per_gb(spark, data_dir):
    return cleaning.price_per_gb(raw_listings(spark, data_dir))


def is_discounted(spark, data_dir):
    return cleaning.is_discounted(raw_listings(spark, data_dir))


def cleaning_audit(spark, data_dir):
    return cleaning.cleaning_audit(raw_listings(spark, data_dir))


def null_profile(spark, data_dir):
    return profiling.null_profile(raw_listings(spark, data_dir))


def preview_rows(spark, data_dir):
    return reports.preview_rows(cleaned_listings(spark, data_dir), 5)


# Sources, sinks and whole jobs


def _publish_listings(spark, data_dir) -> tuple[str, object]:
    root = job_folder(spark, "etl_run", data_dir) + "/published_listings"
    return root, run_etl(raw_listings(spark, data_dir), root)


def etl_run(spark, data_dir):
    _, report = _publish_listings(spark, data_dir)
    return etl_report_frame(spark, report)


def published_scan(spark, data_dir):
    _, report = _publish_listings(spark, data_dir)
    return read_csv(spark, report.published_path, CLEANED_SCHEMA)


def csv_sink(spark, data_dir):
    folder = job_folder(spark, "csv_sink", data_dir) + "/listings"
    replace_csv(raw_listings(spark, data_dir), folder)
    return read_csv(spark, folder, RAW_SCHEMA)


def csv_scan(spark, data_dir):
    return parse_export_lines(read_table(spark, data_dir, "export_lines")).records


def csv_export_etl(spark, data_dir):
    folder = job_folder(spark, "csv_export_etl", data_dir)
    report = ingest_exports(read_table(spark, data_dir, "export_lines"), f"{folder}/published_listings", f"{folder}/quarantine")
    counts = [(report.lines_read, report.records_quarantined, report.rows_written)]
    publish_parquet(spark.createDataFrame(counts, "lines_read long, records_quarantined long, rows_written long"), f"{folder}/report")
    return read_csv(spark, report.published_path, CLEANED_SCHEMA)


def csv_import_inferred(spark, data_dir):
    folder = job_folder(spark, "csv_import_inferred", data_dir)
    report, _, _ = import_inferred(read_table(spark, data_dir, "export_lines"), f"{folder}/table", f"{folder}/quarantine")
    return report


def merge_feeds(spark, data_dir):
    """Makes the inventory of ``listings`` in a folder of this run, then merges the feeds of ``export_lines`` into it."""
    folder = run_folder(spark, "merge_feeds")
    create_inventory(raw_listings(spark, data_dir), f"{folder}/inventory")
    etl.merge_feeds(read_table(spark, data_dir, "export_lines"), f"{folder}/inventory", f"{folder}/quarantine")
    return read_inventory(spark, f"{folder}/inventory").select(*CLEANED_SCHEMA.names)


def table_import(spark, data_dir):
    root = run_folder(spark, "table_import") + "/raw_listings"
    return import_listings_table(spark, raw_listings(spark, data_dir), "raw_listings_import", root)


def cleaned_view(spark, data_dir):
    register_raw_view(spark, table_path(data_dir, "listings"), "raw_listings")
    cleaning.register_cleaned_view(spark, "raw_listings", "cleaned_listings")
    return spark.sql("SELECT * FROM cleaned_listings")


def reporting_views_refresh(spark, data_dir):
    cleaned_view(spark, data_dir)
    names = views.register_reporting_views(spark, "cleaned_listings")
    return views.reporting_view_row_counts(spark, names)


# Quality


def quality_report(spark, data_dir):
    rules = quality.rules_from_table(read_table(spark, data_dir, "quality_rules"))
    return quality.quality_report(read_table(spark, data_dir, "listings"), rules)


def rule_violations(spark, data_dir):
    rules = quality.rules_from_table(read_table(spark, data_dir, "quality_rules"))
    return quality.rule_violations(read_table(spark, data_dir, "listings"), rules)


def check_row_count(spark, data_dir):
    return quality.check_row_count(read_table(spark, data_dir, "listings"))


def check_schema(spark, data_dir):
    return quality.check_schema(read_table(spark, data_dir, "listings"))


def check_not_null(spark, data_dir):
    return quality.check_not_null(read_table(spark, data_dir, "listings"))


def check_forbidden_value(spark, data_dir):
    return quality.check_forbidden_value(read_table(spark, data_dir, "listings"))


def check_range(spark, data_dir):
    return quality.check_range(read_table(spark, data_dir, "listings"))


def check_value_set(spark, data_dir):
    return quality.check_value_set(read_table(spark, data_dir, "listings"))


def check_output(spark, data_dir):
    root, _ = _publish_listings(spark, data_dir)
    expected = read_table(spark, data_dir, "listings").agg(F.count(F.lit(1)).alias("rows"))
    return reconcile.check_output(spark, root, expected, len(CLEANED_SCHEMA.fields))


def reconcile_kpis(spark, data_dir):
    root, _ = _publish_listings(spark, data_dir)
    published = read_csv(spark, latest_version(spark, root), CLEANED_SCHEMA)
    return reconcile.reconcile_kpis(published, cleaned_listings(spark, data_dir))


# Dashboard


def avg_price_by_model(spark, data_dir):
    return reports.avg_price_by_model(cleaned_listings(spark, data_dir))


def condition_counts(spark, data_dir):
    return reports.condition_counts(cleaned_listings(spark, data_dir))


def state_counts(spark, data_dir):
    return reports.state_counts(cleaned_listings(spark, data_dir))


def state_markers(spark, data_dir):
    return reports.state_markers(cleaned_listings(spark, data_dir))


def filter_options(spark, data_dir):
    return reports.filter_options(cleaned_listings(spark, data_dir))


def top_states(spark, data_dir):
    return reports.top_states(cleaned_listings(spark, data_dir), 4)


def most_listed_model(spark, data_dir):
    return reports.most_listed_model(cleaned_listings(spark, data_dir))


def total_listings(spark, data_dir):
    return reports.total_listings(cleaned_listings(spark, data_dir))


def avg_price(spark, data_dir):
    return reports.avg_price(cleaned_listings(spark, data_dir))


def sum_sold(spark, data_dir):
    return reports.sum_sold(cleaned_listings(spark, data_dir))


def price_range(spark, data_dir):
    return reports.price_range(cleaned_listings(spark, data_dir))


def kpi_bundle(spark, data_dir):
    return reports.kpi_bundle(cleaned_listings(spark, data_dir))


def kpi_labels(spark, data_dir):
    return reports.kpi_labels(cleaned_listings(spark, data_dir))


def condition_mix_by_model(spark, data_dir):
    return reports.condition_mix_by_model(cleaned_listings(spark, data_dir))


def filter_by_model(spark, data_dir):
    return slicing.slice_raw_listings(raw_listings(spark, data_dir), "iPhone 12 Pro", slicing.ALL)


def filter_by_state(spark, data_dir):
    return slicing.slice_raw_listings(raw_listings(spark, data_dir), slicing.ALL, "TX")


def slice_listings(spark, data_dir):
    return slicing.slice_raw_listings(raw_listings(spark, data_dir), "iPhone 14 Pro Max", "CA")


def dashboard_dataset(spark, data_dir):
    return dashboard.dashboard_dataset(cleaned_listings(spark, data_dir), slicing.ALL, slicing.ALL)


def slice_kpi_cube(spark, data_dir):
    return dashboard.slice_kpi_cube(cleaned_listings(spark, data_dir))


def dashboard_for_requests(spark, data_dir):
    requests = read_table(spark, data_dir, "slice_requests")
    return dashboard.dashboard_for_requests(requests, cleaned_listings(spark, data_dir))


def dashboard_as_of_requests(spark, data_dir):
    return history.dashboard_as_of_requests(read_table(spark, data_dir, "slice_requests"), raw_listings(spark, data_dir))


def kpi_cards_for_requests(spark, data_dir):
    requests = read_table(spark, data_dir, "slice_requests")
    return dashboard.kpi_cards_for_requests(requests, cleaned_listings(spark, data_dir))


# Reporting views and findings


def vw_price_by_model(spark, data_dir):
    return views.vw_price_by_model(cleaned_listings(spark, data_dir))


def vw_listings_by_state(spark, data_dir):
    return views.vw_listings_by_state(cleaned_listings(spark, data_dir))


def vw_condition_breakdown(spark, data_dir):
    return views.vw_condition_breakdown(cleaned_listings(spark, data_dir))


def vw_storage_vs_price(spark, data_dir):
    return views.vw_storage_vs_price(cleaned_listings(spark, data_dir))


def vw_top_sellers(spark, data_dir):
    return views.vw_top_sellers(cleaned_listings(spark, data_dir), 20)


def vw_kpi_summary(spark, data_dir):
    return views.vw_kpi_summary(cleaned_listings(spark, data_dir))


def discount_coverage(spark, data_dir):
    return views.discount_coverage(cleaned_listings(spark, data_dir))


def key_findings(spark, data_dir):
    return views.key_findings(cleaned_listings(spark, data_dir))


# Approximate aggregates


def approx_median_price_by_model(spark, data_dir):
    return approx.approx_median_price_by_model(cleaned_listings(spark, data_dir))


def approx_seller_count(spark, data_dir):
    return approx.approx_seller_count(raw_listings(spark, data_dir))


# Listing snapshots and export monitoring


def latest_listings(spark, data_dir):
    return snapshots.latest_listings(cleaned_listings(spark, data_dir))


def export_lateness(spark, data_dir):
    return profiling.export_lateness(raw_listings(spark, data_dir))


def quarantine_summary(spark, data_dir):
    from ..sources.export_lines import quarantine_summary as summarise

    return summarise(parse_export_lines(read_table(spark, data_dir, "export_lines")).quarantine)


def latest_inventory_by_model(spark, data_dir):
    return snapshots.latest_inventory_by_model(cleaned_listings(spark, data_dir))


def price_history(spark, data_dir):
    return snapshots.price_history(raw_listings(spark, data_dir))


def seller_concentration(spark, data_dir):
    return snapshots.seller_concentration(raw_listings(spark, data_dir))


def weekly_price_trend(spark, data_dir):
    return snapshots.weekly_price_trend(cleaned_listings(spark, data_dir))


def price_estimates(spark, data_dir):
    return estimates.price_estimates(cleaned_listings(spark, data_dir))


def fill_from_titles(spark, data_dir):
    return titles.fill_from_titles(cleaned_listings(spark, data_dir))


def relisted_phones(spark, data_dir):
    return relistings.relisted_phones(raw_listings(spark, data_dir))


def spelling_suggestions(spark, data_dir):
    return spelling.spelling_suggestions(raw_listings(spark, data_dir), ["model_family", "condition", "seller"])


def time_to_sale_by_model(spark, data_dir):
    return sales.time_to_sale_by_model(raw_listings(spark, data_dir))
