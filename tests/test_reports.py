"""Reports, slices, dashboard panels and views on the edge listings and on empty input."""

from __future__ import annotations

from resaleflow.operators import approx, dashboard, reports, slicing, views
from resaleflow.operators.cleaning import clean_listings
from resaleflow.schema import RAW_SCHEMA

from .conftest import data_dir
from .fixtures import edge_listings


def _clean(spark, rows=None):
    return clean_listings(edge_listings(spark, rows))


def test_headline_figures(spark):
    df = _clean(spark)
    kpi = reports.kpi_bundle(df).first()
    assert (kpi.total, kpi.avg_price, kpi.sum_sold, kpi.top_state) == (9, 1050.05, 1999, "CA")
    rng = reports.price_range(df).first()
    assert (rng.min_price, rng.max_price) == (50.0, 6000.0)
    labels = reports.kpi_labels(df).first()
    assert tuple(labels) == ("0.009K", "1,050.05", "1K")


def test_mean_rounds_half_even(spark):
    by_model = {r.model_family: r.avg_price for r in reports.avg_price_by_model(_clean(spark)).collect()}
    assert by_model == {"iPhone 12 Pro": 75.08, "iPhone 14 Pro Max": 466.67, "iPhone 12 Pro Max": 500.0, "iPhone 17": 3450.12}


def test_breakdowns_and_ties(spark):
    df = _clean(spark)
    states = [tuple(r) for r in reports.state_counts(df).collect()]
    assert states == [("CA", 3), ("TX", 3), ("FL", 1), ("NY", 1), ("Unknown", 1)]
    top = [tuple(r) for r in reports.top_states(df, 4).collect()]
    assert top == [("CA", 3, 1), ("TX", 3, 2), ("FL", 1, 3), ("NY", 1, 4)]
    shares = {r.condition_group: (r.listings, r.pct_of_total) for r in views.vw_condition_breakdown(df).collect()}
    assert shares == {"For Parts": (3, 33.33), "Refurbished": (3, 33.33), "New / Open Box": (2, 22.22), "Used": (1, 11.11)}
    markers = {r.us_state: (r.marker_size, r.label) for r in reports.state_markers(df).collect()}
    assert markers["FL"] == (3.0, "FL: 1 listings")


def test_medians_and_sellers(spark):
    df = _clean(spark)
    med = {r.model_family: r.median_price for r in views.vw_price_by_model(df).collect()}
    assert med == {"iPhone 12 Pro": 75.08, "iPhone 12 Pro Max": 500.0, "iPhone 14 Pro Max": 650.0, "iPhone 17": 3450.125}
    sellers = [(r.seller, r.units_sold) for r in views.vw_top_sellers(df, 20).collect()]
    assert sellers == [("s2", 1200), ("s6", 774), ("s3", 10), ("s4", 10), ("s1", 5), ("s5", 0)]


def test_slices(spark):
    df = _clean(spark)
    tx = reports.kpi_bundle(slicing.slice_listings(df, "All", "TX")).first()
    assert (tx.total, tx.avg_price, tx.sum_sold) == (3, 466.75, 5)
    empty = reports.kpi_bundle(slicing.slice_listings(df, "iPhone 17", "NY")).first()
    assert (empty.total, empty.avg_price, empty.sum_sold, empty.top_state) == (0, 0.0, 0, None)
    assert slicing.filter_by_model(df, "iPhone 12 Pro").count() == 2
    assert slicing.filter_by_state(df, "Unknown").count() == 1
    assert slicing.slice_listings(df, None, "All").count() == 9


def test_dashboard_panels_sum_to_total(spark):
    df = _clean(spark)
    rows = dashboard.dashboard_dataset(df).collect()
    total = [r for r in rows if r.panel == "total"][0]
    for panel in ("model", "condition", "state"):
        part = [r for r in rows if r.panel == panel]
        assert sum(r.listings for r in part) == total.listings
        assert sum(r.sum_sold for r in part) == total.sum_sold
    empty = dashboard.dashboard_dataset(df, "iPhone 99", "All").collect()
    assert [tuple(r) for r in empty] == [("total", None, 0, 0.0, 0)]


def test_requests_match_single_slices(spark):
    df = _clean(spark)
    # Made-up dashboard requests: filters off, NULL, unseen values and the filled state.
    requests = spark.createDataFrame(
        [(1, "All", "All"), (2, None, "TX"), (3, "iPhone 14 Pro Max", None), (4, "iPhone 17", "NY"), (5, "All", "Unknown"), (6, "ZZ", "All")],
        "request_id bigint, model string, state string",
    )
    answers = dashboard.dashboard_for_requests(requests, df).collect()
    for rid, model, state in [(1, "All", "All"), (2, "All", "TX"), (3, "iPhone 14 Pro Max", "All"), (4, "iPhone 17", "NY"), (5, "All", "Unknown"), (6, "ZZ", "All")]:
        mine = sorted((r.panel, r.label or "", r.listings, r.avg_price, r.sum_sold) for r in answers if r.request_id == rid)
        single = sorted((r.panel, r.label or "", r.listings, r.avg_price, r.sum_sold) for r in dashboard.dashboard_dataset(df, model, state).collect())
        assert mine == single, rid
    cards = {r.request_id: r for r in dashboard.kpi_cards_for_requests(requests, df).collect()}
    assert (cards[6].listings, cards[6].avg_price, cards[6].sum_sold, cards[6].total_label) == (0, 0.0, 0, "0.000K")
    assert cards[1].avg_price_label == "1,050.05"


def test_slice_cube(spark):
    cube = {(r.model, r.state): r.listings for r in dashboard.slice_kpi_cube(_clean(spark)).collect()}
    assert cube[("All", "All")] == 9 and cube[("All", "TX")] == 3 and cube[("iPhone 17", "All")] == 2
    assert cube[("iPhone 17", "CA")] == 1 and ("iPhone 17", "NY") not in cube


def test_empty_table(spark):
    df = clean_listings(spark.createDataFrame([], RAW_SCHEMA))
    assert tuple(reports.kpi_bundle(df).first()) == (0, 0.0, 0, None)
    assert tuple(views.vw_kpi_summary(df).first()) == (0, 0.0, 0, None, None)
    assert tuple(views.discount_coverage(df).first()) == (0, 0, None)
    assert reports.most_listed_model(df).count() == 0
    assert [tuple(r) for r in dashboard.slice_kpi_cube(df).collect()] == [("All", "All", 0, 0.0, 0)]


def test_findings(spark):
    f = views.key_findings(_clean(spark)).first()
    assert f.most_listed_model == "iPhone 14 Pro Max"
    assert (f.pct_used, f.pct_new_open_box, f.pct_refurbished, f.pct_for_parts) == (11.11, 22.22, 33.33, 33.33)
    assert f.top_states == ["CA", "TX", "FL", "NY"] and f.pct_without_was_price == 77.78


def test_approximations_within_bounds(spark):
    df = clean_listings(spark.read.parquet(data_dir("sf0.01") + "/listings.parquet"))
    exact = {}
    for r in df.where("model_family IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)").select("model_family", "price").collect():
        exact.setdefault(r.model_family, []).append(r.price)
    for r in approx.approx_median_price_by_model(df).collect():
        prices = exact[r.model_family]
        n = len(prices)
        assert r.listings == n and r.approx_median_price in prices
        below = sum(p < r.approx_median_price for p in prices)
        above = sum(p > r.approx_median_price for p in prices)
        assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n
    sellers = {r.seller for r in df.select("seller").distinct().collect() if r.seller is not None}
    estimate = approx.approx_seller_count(df).first().distinct_sellers
    assert abs(estimate - len(sellers)) <= 0.05 * len(sellers)


def test_raw_side_slices_select_the_same_rows(spark):
    raw = edge_listings(spark)
    cleaned = clean_listings(raw)
    cases = [("iPhone 12 Pro Max", "All"), ("iPhone 12Pro Max", "All"), ("All", "Unknown"), ("All", "TX"),
             ("iPhone 14 Pro Max", "CA"), ("iPhone 17", None), (None, None), ("iphone 17", "All")]
    for model, state in cases:
        fast = sorted(map(tuple, slicing.slice_raw_listings(raw, model, state).collect()))
        plain = sorted(map(tuple, slicing.slice_listings(cleaned, model, state).collect()))
        assert fast == plain, (model, state)


def test_slice_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "listings")
    edge_listings(spark).write.parquet(path)
    plan = slicing.slice_raw_listings(spark.read.parquet(path), "All", "TX")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(us_state), EqualTo(us_state,TX)]" in plan


def test_registered_views_match_their_functions(spark):
    raw = edge_listings(spark)
    raw.createOrReplaceTempView("edge_views_raw")
    from resaleflow.operators.cleaning import register_cleaned_view

    cleaned = register_cleaned_view(spark, "edge_views_raw", "edge_views_cleaned")
    names = views.register_reporting_views(spark, "edge_views_cleaned")
    assert names == list(views.REPORTING_VIEWS)
    for name, fn in views.REPORTING_VIEWS.items():
        via_sql = sorted(map(tuple, spark.sql(f"SELECT * FROM {name}").collect()), key=repr)
        direct = sorted(map(tuple, fn(cleaned).collect()), key=repr)
        assert via_sql == direct, name
    counts = {r.view_name: r.row_count for r in views.reporting_view_row_counts(spark, names).collect()}
    assert counts["vw_kpi_summary"] == 1 and counts["vw_top_sellers"] == 6 and counts["vw_condition_breakdown"] == 4
