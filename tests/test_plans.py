"""Plan shape: scans read only the needed columns, and no job runs Python per row."""

from __future__ import annotations

import re

import pytest

from resaleflow.plans import jobs

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return {field.split(":")[0] for s in schemas for field in s.split(",") if field}


@pytest.mark.parametrize(
    "name, columns",
    [
        ("avg_price_by_model", {"model_family", "price"}),
        ("kpi_bundle", {"price", "sold", "us_state"}),
        ("vw_top_sellers", {"seller", "sold"}),
        ("condition_counts", {"condition"}),
        ("approx_seller_count", {"seller"}),
        ("quality_report", {"model_family", "condition", "price"}),
        ("check_not_null", {"price"}),  # a condition group is never NULL, so Spark drops that check from the scan
    ],
)
def test_scans_read_only_needed_columns(spark, name, columns):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert _read_columns(plan) == columns


@pytest.mark.parametrize(
    "name",
    ["clean_listings", "dashboard_for_requests", "kpi_cards_for_requests", "key_findings", "quality_report",
     "vw_price_by_model", "csv_scan", "latest_listings", "slice_kpi_cube", "null_profile"],
)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
