"""The current inventory as a table in buckets of listings, of which an update rewrites only those that it touches.

A listing always belongs to the same bucket, by a hash of its id. The files of an update lie in a
folder of their own, and a list of the folders that make up the table is written last: readers
follow the newest complete list, so they see all buckets of an update or none, and a run
that stops part-way leaves the table as it was. Old files and lists are left to a retention policy.
One update runs at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import clean_listings
from ..operators.snapshots import latest_of_feeds
from ..schema import CLEANED_SCHEMA, RAW_SCHEMA
from .storage import folder_names, latest_version, next_version_path, publish_parquet

#: Listings in a bucket when the table is made, about, and the most buckets that it gets.
BUCKET_ROWS, MOST_BUCKETS = 500_000, 4096
#: Parts in which the rows of a bucket are dealt out to tasks, so that these get about equally many.
PARTS = 8
#: Beside the cleaned columns, the feed record that a row came from, which decides between equal times; NULL if from no feed.
SCHEMA = T.StructType([*CLEANED_SCHEMA.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).cast("int").alias("bucket")


def _latest(listings: DataFrame, records: DataFrame, buckets: int) -> DataFrame:
    """Cleaned rows of :func:`.snapshots.latest_of_feeds`, dealt out by bucket."""
    return clean_listings(latest_of_feeds(listings, records, _bucket(buckets), F.pmod(F.hash("listing_id"), F.lit(PARTS)).alias("part")))


def _folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each bucket, NULL for an empty one, by the newest complete list."""
    listed = latest_version(spark, f"{root}/folders")
    if listed is None:
        raise FileNotFoundError(f"no inventory at {root}")
    return {r.bucket: r.folder for r in spark.read.schema("bucket int, folder string").parquet(listed).collect()}


def _write(rows: DataFrame, root: str, folders: dict[int, str | None], touched: list[int]) -> None:
    """Write the touched buckets anew, from rows of :func:`_latest`, then the list of all folders."""
    spark, path = rows.sparkSession, next_version_path(f"{root}/data")
    rows.select(*SCHEMA.names, "bucket").write.partitionBy("bucket").parquet(path)
    # A bucket without rows has no folder.
    filled = set(folder_names(spark, path))
    listed = folders | {b: f"{path}/bucket={b}" if f"bucket={b}" in filled else None for b in touched}
    publish_parquet(spark.createDataFrame(sorted(listed.items()), "bucket int, folder string").coalesce(1), f"{root}/folders")


def create_inventory(listings: DataFrame, root: str) -> None:
    """Make the table at ``root`` from raw listings: one cleaned row per listing_id, its latest scrape."""
    none = listings.limit(0).select(*RAW_SCHEMA.names, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"))
    buckets = min(MOST_BUCKETS, 8 + listings.count() // BUCKET_ROWS)
    _write(_latest(listings, none, buckets), root, dict.fromkeys(range(buckets)), list(range(buckets)))


def read_inventory(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame:
    """The table at ``root`` as it is now, or some of its buckets, with the feed record that each row came from."""
    folders = _folders(spark, root)
    paths = [f for b, f in sorted(folders.items()) if f and (buckets is None or b in buckets)]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)


def update_inventory(records: DataFrame, root: str) -> list[int]:
    """Merge feed records (raw columns, file_name, line_no) into the table; returns the buckets that were rewritten.

    The rules are those of :func:`.snapshots.latest_of_feeds`. Records are read several times, so
    they should come from a written table.
    """
    spark = records.sparkSession
    folders = _folders(spark, root)
    known = records.where("listing_id is not null")
    touched = sorted(r.bucket for r in known.select(_bucket(len(folders))).distinct().collect())
    if touched:
        _write(_latest(read_inventory(spark, root, touched), known, len(folders)), root, folders, touched)
    return touched
