"""CSV export files read in batch and as a stream, and merged into the inventory; all rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from resaleflow.operators.cleaning import clean_listings
from resaleflow.operators.snapshots import latest_of_feeds
from resaleflow.plans.etl import merge_feeds
from resaleflow.schema import RAW_SCHEMA
from resaleflow.sources import inventory
from resaleflow.sources.export_files import read_export_files
from resaleflow.sources.inventory import create_inventory, read_inventory, update_inventory
from resaleflow.sources.storage import run_folder
from resaleflow.streaming.ingest import read_csv_ingest, start_csv_ingest

from .fixtures import EDGE, edge_listings

NAMES = RAW_SCHEMA.names
RECORD = dict.fromkeys(NAMES, "") | {"title": '"Phone, ""as new"""', "price": "99.5", "scraped_at": "2026-01-02 03:04:05", "model_family": "iPhone 12Pro Max"}


def _file(names, *records, end="\n"):
    return "".join(",".join(row) + end for row in [names, *[[(RECORD | r)[n] for n in names] for r in records]])


def _bag(df):
    return Counter(map(repr, df.collect()))


FILES = {
    "a.csv": _file(NAMES, {"listing_id": "1"}, {"listing_id": "2", "price": "$1"}, {"listing_id": "3"}, {"listing_id": "3"}),
    # Other column order, byte order mark, Windows line ends.
    "b.csv": "\ufeff" + _file(NAMES[::-1], {"listing_id": "4"}, {"listing_id": "5", "sold": "x"}, end="\r\n"),
    "c.csv": _file(NAMES),
}


def test_files_bind_columns_by_their_own_header(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    parsed = read_export_files(spark, str(tmp_path))
    rows = parsed.records.collect()
    assert sorted((r.listing_id, r.file_name) for r in rows) == [(1, "a.csv"), (3, "a.csv"), (3, "a.csv"), (4, "b.csv")]
    assert {(r.title, r.price, r.seller, r.scraped_at) for r in rows} == {('Phone, "as new"', 99.5, None, datetime(2026, 1, 2, 3, 4, 5))}
    assert sorted((r.file_name, r.reason) for r in parsed.quarantine.collect()) == [("a.csv", "bad price"), ("b.csv", "bad sold")]


def test_a_large_file_is_split_and_keeps_its_header(spark, tmp_path):
    (tmp_path / "large.csv").write_text(_file(NAMES[::-1], *[{"listing_id": str(i)} for i in range(3000)]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = read_export_files(spark, str(tmp_path)).records
        assert records.rdd.getNumPartitions() > 3
        assert sorted(r.listing_id for r in records.select("listing_id").collect()) == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stream_gives_the_batch_result_over_restarts(spark, tmp_path):
    landing, out = tmp_path / "landing", run_folder(spark, "csv_stream_test")
    landing.mkdir()
    for name, text in FILES.items():
        (landing / name).write_bytes(text.encode())
        start_csv_ingest(spark, str(landing), f"{out}/published", f"{out}/checkpoint").awaitTermination()
    # What a stopped attempt leaves isn't committed.
    edge_listings(spark).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/published/feed=0/batch=0/attempt=0")
    records, quarantine = read_csv_ingest(spark, f"{out}/published")
    parsed = read_export_files(spark, str(landing))
    assert _bag(records) == _bag(clean_listings(parsed.records.select(*NAMES)))
    assert _bag(quarantine) == _bag(parsed.quarantine)


def test_latest_row_wins_whatever_the_order_of_feeds(spark):
    at = lambda day: datetime(2026, 1, day)
    row = lambda i, when, title: tuple({"listing_id": i, "scraped_at": when, "title": title}.get(n) for n in NAMES)
    known = spark.createDataFrame([row(1, at(5), "known"), row(2, at(5), "known"), row(3, at(9), "known"), row(4, at(1), "known")], RAW_SCHEMA)
    feed = [
        (*row(1, at(5), "same time"), "a", 9), (*row(2, at(6), "a"), "a", 10), (*row(2, at(6), "b2"), "b", 2), (*row(2, at(6), "b3"), "b", 3),
        (*row(3, at(8), "old"), "a", 2), (*row(4, None, "undated"), "z", 2), (*row(5, None, "new"), "a", 3), (*row(None, at(9), "no id"), "a", 4),
    ]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", file_name string, line_no long"
    expected = {1: "same time", 2: "b3", 3: "known", 4: "known", 5: "new"}
    first = latest_of_feeds(known, spark.createDataFrame(feed[::2], schema))
    both = latest_of_feeds(known, spark.createDataFrame(feed, schema))
    for merged in (both, latest_of_feeds(both, spark.createDataFrame(feed, schema)), latest_of_feeds(first, spark.createDataFrame(feed, schema))):
        assert {r.listing_id: r.title for r in merged.collect()} == expected


def test_merge_quarantines_records_without_listing(spark):
    text = _file(NAMES, {"listing_id": "1"}, {"listing_id": ""}, {"listing_id": "77", "price": "?"}, {"listing_id": "78"})
    lines = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(text.splitlines(), 1)], "file_name string, line_no long, line string")
    out = run_folder(spark, "merge_test")
    create_inventory(edge_listings(spark), f"{out}/inventory")
    _, quarantine = merge_feeds(lines, f"{out}/inventory", f"{out}/quarantine")
    merged = {r.listing_id: r for r in read_inventory(spark, f"{out}/inventory").collect()}
    assert sorted(merged) == [*sorted(e[0] for e in EDGE), 78] and merged[78].model_family == "iPhone 12 Pro Max"
    rejected = spark.read.parquet(quarantine).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.reason, r.line) for r in rejected] == [
        ("f.csv", 3, "no listing_id", text.splitlines()[2]), ("f.csv", 4, "bad price", text.splitlines()[3])
    ]


def test_an_update_rewrites_only_the_buckets_of_its_listings(spark, monkeypatch):
    root = run_folder(spark, "inventory_test")
    create_inventory(edge_listings(spark), root)
    files = lambda: {r.listing_id: r.file for r in read_inventory(spark, root).select("listing_id", F.input_file_name().alias("file")).collect()}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", file_name string, line_no long"
    row = lambda i, day, title: tuple({"listing_id": i, "scraped_at": datetime(2026, 2, day), "title": title}.get(n) for n in NAMES)
    feed = lambda *rows: spark.createDataFrame(rows, schema)

    before = files()
    touched = update_inventory(feed((*row(3, 5, "new"), "b", 7)), root)
    after = files()
    moved = {i for i in before if before[i] != after[i]}
    assert len(touched) == 1 and 3 in moved and all(f"bucket={touched[0]}/" in after[i] for i in moved)
    # A later merge of an earlier line with the same time changes nothing.
    update_inventory(feed((*row(3, 5, "older line"), "b", 6), (*row(None, 9, "no id"), "b", 8)), root)
    title = lambda: {r.listing_id: r.title for r in read_inventory(spark, root).collect()}[3]
    assert title() == "new" and set(files()) == set(before)
    # A run that stops before the list of folders is written leaves the table as it was.
    monkeypatch.setattr(inventory, "publish_parquet", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        update_inventory(feed((*row(3, 9, "lost"), "c", 1), (*row(99, 9, "lost"), "c", 2)), root)
    assert title() == "new" and set(files()) == set(before)
    assert update_inventory(feed((*row(None, 9, "no id"), "b", 8)), root) == []


def test_an_update_shuffles_the_inventory_once(spark):
    listings = edge_listings(spark)
    none = listings.limit(0).withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")})
    latest = inventory._latest(listings, none, 8)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(bucket" in plan
    assert sorted(r.listing_id for r in latest.collect()) == sorted(e[0] for e in EDGE)


def test_a_merge_reads_its_lines_once_for_headers_and_once_for_records(spark):
    text = _file(NAMES, {"listing_id": "1"}, {"listing_id": "78"}) + _file(NAMES[::-1], {"listing_id": "79"})
    rows = [("f.csv" if i < 4 else "g.csv", i if i < 4 else i - 3, line) for i, line in enumerate(text.splitlines(), 1)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "file_name string, line_no long, line string")
    out = run_folder(spark, "merge_test")
    create_inventory(edge_listings(spark), f"{out}/inventory")
    merge_feeds(lines, f"{out}/inventory", f"{out}/quarantine")
    assert read.value == 2 * len(rows)
    assert {78, 79} < {r.listing_id for r in read_inventory(spark, f"{out}/inventory").collect()}
