"""Dashboards as they stood when they were requested, on a few made-up scrapes."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from resaleflow.operators.cleaning import clean_listings
from resaleflow.operators.dashboard import dashboard_dataset
from resaleflow.operators.history import dashboard_as_of_requests
from resaleflow.operators.snapshots import latest_listings
from resaleflow.schema import RAW_SCHEMA

START = datetime(2026, 1, 5)
ASKED = [(1, 0, "All", None), (2, 30, None, "All"), (3, 55, "iPhone 17", "All"), (4, 55, "All", "TX"), (5, 90, "iPhone 17", "TX"), (6, 200, "All", "All"), (7, 90, "no such", "TX")]


def _scrapes(spark):
    """120 scrapes of 25 listings within 100 minutes; listings change their model, state, condition and price."""
    pick, rows = Random(1), []
    for _ in range(120):
        row = {
            "listing_id": pick.randrange(25), "model_family": pick.choice(["iPhone 17", "iPhone 12Pro Max", None]), "us_state": pick.choice(["TX", "CA", None]),
            "condition": pick.choice(["New", "Used", None]), "price": pick.choice([100.0, 250.25, None, float("nan")]), "sold": pick.choice([None, 3, 40]),
            "scraped_at": START + timedelta(minutes=len(rows) * 5 / 6),
        }
        rows.append({n: None for n in RAW_SCHEMA.names} | row)
    return spark.createDataFrame(rows + rows[:9], RAW_SCHEMA)


def _requests(spark):
    rows = [(i, START + timedelta(minutes=m), model, state) for i, m, model, state in ASKED]
    return spark.createDataFrame([*rows, (8, None, None, None)], "request_id long, requested_at timestamp, model string, state string")


def test_each_request_sees_the_inventory_of_its_time(spark):
    raw = _scrapes(spark).cache()
    got = {i: set() for i in range(1, 9)}
    for row in dashboard_as_of_requests(_requests(spark), raw).collect():
        got[row.request_id].add(tuple(row)[1:])
    for i, minutes, model, state in ASKED:
        known = clean_listings(latest_listings(raw.where(raw.scraped_at <= START + timedelta(minutes=minutes))).select(*RAW_SCHEMA.names))
        assert got[i] == {tuple(r) for r in dashboard_dataset(known, model, state).collect()}
    assert got[7] == got[8] == {("total", None, 0, 0.0, 0)}


def test_changes_are_not_copied_for_each_slice(spark):
    plan = dashboard_as_of_requests(_requests(spark), _scrapes(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(period") == 1 and "Join" not in plan
