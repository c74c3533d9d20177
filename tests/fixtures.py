"""Small listing tables built by the tests, with the odd values the cleaning rules must handle."""

from __future__ import annotations

import datetime as dt

from resaleflow.schema import RAW_SCHEMA

# Nine made-up listings: the typo, every condition group, NULL counts and state, a zero
# previous price, a price rise, NULL and zero storage, both price bounds and a lower-case label.
EDGE = [
    # listing_id, model_family, condition, price, wasPrice, price_discount_pct, storage, available, sold, us_state, seller
    (1, "iPhone 12Pro Max", "Used", 400.00, None, None, 128, 1, 5, "TX", "s1"),
    (2, "iPhone 12 Pro Max", "New", 600.00, 750.00, 20.0, 256, 3, 1200, "CA", "s2"),
    (3, "iPhone 12 Pro", "Open Box", 100.00, None, None, 128, None, None, "TX", "s1"),
    (4, "iPhone 12 Pro", "Excellent - Refurbished", 50.16, 0.0, 0.0, 64, 2, 10, None, "s3"),
    (5, "iPhone 14 Pro Max", "Very Good - Refurbished", 700.00, 650.00, None, 512, 1, 10, "CA", "s4"),
    (6, "iPhone 14 Pro Max", "Good - Refurbished", 650.00, None, None, None, 1, 0, "FL", "s2"),
    (7, "iPhone 14 Pro Max", "For parts or not working", 50.00, None, None, 0, None, None, "NY", "s5"),
    (8, "iPhone 17", None, 6000.00, None, None, 1024, 1, 774, "CA", "s6"),
    (9, "iPhone 17", "used", 900.25, None, None, 256, 1, None, "TX", "s6"),
]


def full_row(edge: tuple, **extra) -> tuple:
    """Expand an edge tuple to the 16 raw columns, with made-up text for the other columns."""
    lid, model, cond, price, was, pct, storage, avail, sold, state, seller = edge
    values = {
        "listing_id": lid, "title": f"made-up title {lid}", "model_family": model, "condition": cond,
        "price": price, "wasPrice": was, "price_discount_pct": pct, "storage_gb_numeric": storage,
        "available": avail, "sold": sold, "us_state": state, "seller": seller, "shipping_cost": 0.0,
        "listing_url": f"https://listings.invalid/{lid}",
        "scraped_at": dt.datetime(2026, 1, 5, 12, 0, 0, 123456), "export_file": "export_2026-01-06.csv",
    }
    values.update(extra)
    return tuple(values[n] for n in RAW_SCHEMA.names)


def edge_listings(spark, rows=None):
    return spark.createDataFrame([full_row(r) for r in (EDGE if rows is None else rows)], RAW_SCHEMA)
