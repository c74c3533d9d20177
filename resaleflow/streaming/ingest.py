"""Structured Streaming over export files landing in a folder.

Export files land in ``landing_dir`` as they are produced. Three streaming jobs read them,
one micro-batch per file by default:

* :func:`start_ingest` cleans each arriving row and appends it to the published table
  through Spark's file sink. The sink's commit log and the query checkpoint make the
  append exactly-once: a job stopped at any point and restarted writes no row twice and
  loses none.
* :func:`start_csv_ingest` does so for real CSV files, which name their columns in a header.
* :func:`start_rollup` writes additive measures per (export file, state, condition group) of
  each micro-batch. The dashboard figures (:func:`kpi_bundle`, :func:`condition_counts`,
  :func:`state_counts`) are sums over these small tables, after all files so far or after
  any one of them.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import finish, measure_aggs
from ..operators.cleaning import clean_listings
from ..operators.reports import kpi_from_state_measures
from ..schema import CLEANED_SCHEMA, RAW_SCHEMA
from ..sources.export_files import parse_files, read_lines
from ..sources.export_lines import QUARANTINE_SCHEMA, split_stored, store_parsed
from ..sources.storage import committed_folders, new_version_id

ROLLUP_KEYS = ("export_file", "us_state", "condition_group")
ROLLUP_COLUMNS = "export_file string, us_state string, condition_group string, listings bigint, price_n bigint, price_cents bigint, units_sold bigint"


def listing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Raw listing rows of export files as they land, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.format(fmt)
        .schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_dir)
        .select(*RAW_SCHEMA.names)
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    published_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending cleaned rows of arriving export files to the Parquet table ``published_dir``."""
    cleaned = clean_listings(listing_stream(spark, landing_dir, files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start(published_dir)


def read_published(spark: SparkSession, published_dir: str) -> DataFrame:
    """Rows the ingest job has committed (the sink's commit log hides partial files)."""
    return spark.read.parquet(published_dir)


def _new_attempt(spark: SparkSession, results_dir: str, batch_id: int) -> str | None:
    """Where to write the result of a micro-batch; None if an earlier attempt at the same batch has committed it."""
    folder = f"{results_dir}/batch={batch_id:012d}"
    return None if committed_folders(spark, f"{folder}/attempt=*") else f"{folder}/attempt={new_version_id()}"


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    published_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start cleaning the records of real CSV files that land in a folder, and setting bad ones aside.

    Files must appear whole, by a rename for instance. Each micro-batch writes its good and bad
    records together, in one commit. A batch that is run again after a stop finds its
    commit, or writes anew beside what the stopped attempt left, which readers skip. Batches are
    told apart by checkpoint folder and number.
    """
    feed = f"{published_dir.rstrip('/')}/feed={crc32(checkpoint_dir.rstrip('/').encode()):08x}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if attempt := _new_attempt(batch.sparkSession, feed, batch_id):
            store_parsed(clean_listings(parse_files(batch).parsed), attempt)

    lines = read_lines(spark.readStream.option("maxFilesPerTrigger", files_per_trigger), landing_dir)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def read_csv_ingest(spark: SparkSession, published_dir: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned listings, quarantine) of all micro-batches that :func:`start_csv_ingest` has committed."""
    schema = T.StructType([*QUARANTINE_SCHEMA.fields, *CLEANED_SCHEMA.fields, T.StructField("rejected", T.BooleanType())])
    folders = committed_folders(spark, f"{published_dir.rstrip('/')}/feed=*/batch=*/attempt=*")
    reader = spark.read.schema(schema).option("basePath", published_dir)
    records, quarantine = split_stored(reader.parquet(*folders) if folders else spark.createDataFrame([], schema))
    return records.select(*CLEANED_SCHEMA.names), quarantine


def start_rollup(
    spark: SparkSession, landing_dir: str, rollup_dir: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start measuring the listings of arriving export files, per file, state and condition group.

    Measures add up, so an export file may span several tasks or micro-batches. A batch that is run
    again after a stop finds its result, or writes anew beside what the stopped attempt left, which
    readers skip. The checkpoint lies in ``rollup_dir`` too, so that results and progress can't be
    mixed up with those of another run.
    """
    root = rollup_dir.rstrip("/")

    def write_measures(batch: DataFrame, batch_id: int) -> None:
        if attempt := _new_attempt(batch.sparkSession, root, batch_id):
            clean_listings(batch).groupBy(*ROLLUP_KEYS).agg(*measure_aggs()).coalesce(1).write.parquet(attempt)

    listings = listing_stream(spark, landing_dir, files_per_trigger)
    writer = listings.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write_measures)
    return _trigger(writer, available_now).start()


def read_rollup(spark: SparkSession, rollup_dir: str, last_file: str | None = None) -> DataFrame:
    """Measures of all export files so far, or of those up to ``last_file`` by name; empty before the first batch."""
    folders = committed_folders(spark, f"{rollup_dir.rstrip('/')}/batch=*/attempt=*")
    measures = spark.read.schema(ROLLUP_COLUMNS).parquet(*folders) if folders else spark.createDataFrame([], ROLLUP_COLUMNS)
    return measures if last_file is None else measures.where(F.col("export_file") <= last_file)


def kpi_bundle(rollup: DataFrame) -> DataFrame:
    """Listings, mean price, units sold and leading state from rollup measures."""
    per_state = rollup.groupBy("us_state").agg(*[F.sum(m).alias(m) for m in ("listings", "price_n", "price_cents", "units_sold")])
    return kpi_from_state_measures(per_state)


def condition_counts(rollup: DataFrame) -> DataFrame:
    """Listings per condition group from rollup measures."""
    return rollup.groupBy("condition_group").agg(F.sum("listings").cast("long").alias("listings"))


def state_counts(rollup: DataFrame) -> DataFrame:
    """Listings and mean valid price per state from rollup measures."""
    per_state = rollup.groupBy("us_state").agg(*[F.sum(m).alias(m) for m in ("listings", "price_n", "price_cents", "units_sold")])
    return finish(per_state, "us_state").select("us_state", "listings", "avg_price")
