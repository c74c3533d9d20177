"""Batch jobs that clean listings and publish them.

Each job reads its input once, cleans every row with one projection and writes the
published table as a new committed version (see :mod:`resaleflow.sources.storage`).
Counts are taken with observed metrics during the write itself, so reporting costs no
extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import clean_listings
from ..schema import RAW_SCHEMA
from ..sources.csv_files import publish_csv
from ..sources.export_lines import parse_export_lines, split_stored, store_parsed
from ..sources.inventory import update_inventory
from ..sources.storage import publish_parquet, run_folder


@dataclass(frozen=True)
class EtlReport:
    rows_read: int
    columns_after_clean: int
    rows_written: int
    published_path: str


@dataclass(frozen=True)
class IngestReport:
    lines_read: int
    records_quarantined: int
    rows_written: int
    published_path: str
    quarantine_path: str


def _count(obs: Observation) -> int:
    return int(obs.get["rows"])


def run_etl(raw: DataFrame, published_root: str) -> EtlReport:
    """Clean every raw listing row and publish the result as CSV under ``published_root``."""
    read_obs, written_obs = Observation("rows_read"), Observation("rows_written")
    cleaned = clean_listings(raw.observe(read_obs, F.count(F.lit(1)).alias("rows")))
    out = cleaned.observe(written_obs, F.count(F.lit(1)).alias("rows"))
    path = publish_csv(out, published_root)
    return EtlReport(_count(read_obs), len(cleaned.columns), _count(written_obs), path)


def etl_report_frame(spark: SparkSession, report: EtlReport) -> DataFrame:
    return spark.createDataFrame(
        [(report.rows_read, report.columns_after_clean, report.rows_written)],
        "rows_read bigint, columns_after_clean int, rows_written bigint",
    )


def ingest_exports(lines: DataFrame, published_root: str, quarantine_root: str) -> IngestReport:
    """Parse raw export lines, publish cleaned good records as CSV and bad records as quarantine.

    The parsed lines are written once to a folder of this run, from which both outputs are read.
    """
    spark = lines.sparkSession
    lines_obs, good_obs, bad_obs = Observation("lines"), Observation("good"), Observation("bad")
    count = F.count(F.lit(1)).alias("rows")
    records, quarantined = store_and_split(parse_export_lines(lines).parsed.observe(lines_obs, count), run_folder(spark, "parsed_exports"))
    cleaned = clean_listings(records.select(*RAW_SCHEMA.names))
    published = publish_csv(cleaned.observe(good_obs, count), published_root)
    quarantine = publish_parquet(quarantined.observe(bad_obs, count), quarantine_root)
    return IngestReport(_count(lines_obs), _count(bad_obs), _count(good_obs), published, quarantine)


def store_and_split(parsed: DataFrame, folder: str, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of parsed lines, both read from one written copy in ``folder``."""
    store_parsed(parsed, folder, required)
    schema = T.StructType([*parsed.schema.fields, T.StructField("rejected", T.BooleanType())])
    return split_stored(parsed.sparkSession.read.schema(schema).parquet(folder))


def merge_feeds(lines: DataFrame, inventory_root: str, quarantine_root: str) -> tuple[list[int], str]:
    """Bring the inventory at ``inventory_root`` up to date with the good records of CSV feeds.

    Records without a listing_id are quarantined like those that can't be parsed. Returns the
    buckets of the inventory that were rewritten, and the path of the new version of the quarantine.
    """
    folder = run_folder(lines.sparkSession, "parsed_feeds")
    parsed = parse_export_lines(lines, header_folder=f"{folder}/headers").parsed
    records, quarantined = store_and_split(parsed, f"{folder}/lines", required=("listing_id",))
    rejected = publish_parquet(quarantined, quarantine_root)
    return update_inventory(records, inventory_root), rejected
