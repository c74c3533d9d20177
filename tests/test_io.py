"""CSV round trips, versioned publishing, catalog import and the batch ETL jobs."""

from __future__ import annotations

import math

import pytest

from resaleflow.operators.cleaning import clean_listings
from resaleflow.plans import jobs
from resaleflow.plans.etl import run_etl
from resaleflow.schema import CLEANED_SCHEMA, RAW_SCHEMA
from resaleflow.sources.catalog import import_listings_table
from resaleflow.sources.csv_files import publish_csv, read_csv, read_published_csv, replace_csv
from resaleflow.sources.storage import latest_version, run_folder

from .conftest import data_dir
from .fixtures import EDGE, edge_listings, full_row


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _same(a, b):
    return sorted(map(_key, a.collect()), key=repr) == sorted(map(_key, b.collect()), key=repr)


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up titles with quotes, commas, Unicode, edge spaces, line breaks, NULL and an empty seller.
    rows = [
        full_row(EDGE[0], title='6.1" screen, "mint", café ñ 📱'),
        full_row(EDGE[1], title="  leading and trailing  ", seller=""),
        full_row(EDGE[2], title=None, price=float("nan")),
        full_row(EDGE[3], title='"', seller=","),
        *(full_row(EDGE[4 + i], title=f"line{end}break, {end}") for i, end in enumerate(("\n", "\r", "\r\n"))),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    root = run_folder(spark, "test_csv") + "/out"
    publish_csv(df, root)
    back = read_published_csv(spark, root, RAW_SCHEMA)
    assert _same(df, back)


def test_newest_committed_version_wins(spark):
    root = run_folder(spark, "test_versions") + "/out"
    publish_csv(edge_listings(spark, EDGE[:3]), root)
    publish_csv(edge_listings(spark, EDGE[:5]), root)
    assert read_published_csv(spark, root, RAW_SCHEMA).count() == 5
    # A version without a commit marker (a run stopped part-way) is ignored.
    partial = root + "/version=99999999T999999999999Z-partial"
    edge_listings(spark, EDGE[:1]).write.parquet(partial + "/_temporary/0")
    assert latest_version(spark, root) != partial
    assert read_published_csv(spark, root, RAW_SCHEMA).count() == 5


def test_etl_reports_and_publishes_every_row(spark):
    raw = edge_listings(spark)
    root = run_folder(spark, "test_etl") + "/published"
    report = run_etl(raw, root)
    assert (report.rows_read, report.columns_after_clean, report.rows_written) == (9, 19, 9)
    rerun = run_etl(raw, root)
    assert rerun.published_path != report.published_path
    back = read_published_csv(spark, root, CLEANED_SCHEMA)
    assert _same(back, clean_listings(raw))


def test_published_scan_matches_cleaning_at_scale(spark):
    folder = data_dir("sf0.01")
    assert _same(jobs.published_scan(spark, folder), jobs.clean_listings(spark, folder))


def test_catalog_import_replaces_contents(spark):
    location = run_folder(spark, "test_import") + "/t"
    import_listings_table(spark, edge_listings(spark, EDGE[:4]), "edge_import", location)
    table = import_listings_table(spark, edge_listings(spark), "edge_import", location)
    assert table.schema.simpleString() == RAW_SCHEMA.simpleString()
    assert _same(table, edge_listings(spark))


def test_export_ingest_accounts_for_every_line(spark):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    from resaleflow.plans.etl import ingest_exports

    out = run_folder(spark, "test_ingest")
    report = ingest_exports(lines, f"{out}/published", f"{out}/quarantine")
    body = lines.where("line_no > 1").count()
    assert report.lines_read == body
    assert report.rows_written + report.records_quarantined == body
    assert read_published_csv(spark, f"{out}/published", CLEANED_SCHEMA).count() == report.rows_written


def test_export_ingest_publishes_cleaned_parsed_records(spark):
    folder = data_dir("sf0.01")
    published = jobs.csv_export_etl(spark, folder)
    parsed = jobs.csv_scan(spark, folder).drop("file_name", "line_no")
    assert published.schema.simpleString() == CLEANED_SCHEMA.simpleString()
    assert _same(published, clean_listings(parsed))


def test_outputs_go_under_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(configured.rstrip("/") + "/resaleflow/job/")
    assert first != second


def test_a_folder_holds_the_last_written_rows_once(spark, tmp_path):
    folder = f"{tmp_path}/out/listings"
    for n in (5, 3, 3):
        replace_csv(edge_listings(spark, EDGE[:n]), folder)
        assert sorted(r.listing_id for r in spark.read.csv(folder, header=True, inferSchema=True).collect()) == [e[0] for e in EDGE[:n]]
        assert read_csv(spark, folder, RAW_SCHEMA).count() == n
    (tmp_path / "out" / "listings" / "notes.txt").write_text("not a table's")
    with pytest.raises(FileExistsError):
        replace_csv(edge_listings(spark), folder)
    assert (tmp_path / "out" / "listings" / "notes.txt").exists()
