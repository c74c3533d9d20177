"""Real CSV export files in a folder, each read by its own header line, in batch or as they land.

Large files are split over tasks. As a split does not know its file's header, the headers are
found in a pass of their own; then every line is parsed as in :mod:`.export_lines`. A line that
equals its file's header is one too, as in exports that were joined end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from .export_lines import ParsedExports, parse_records
from .storage import run_folder


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Lines of the text files in ``folder``, with file name and the start of the split that they come from."""
    # A byte order mark or the carriage return of a Windows line end is no part of a line.
    value = F.col("value")
    marked = value.startswith("\ufeff") | value.endswith("\r")
    line = F.when(marked, F.regexp_replace(value, "^\ufeff|\r\\z", "")).otherwise(value).alias("line")
    frame = reader.format("text").option("lineSep", "\n").load(folder)
    return frame.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"), line)


def parse_files(lines: DataFrame) -> ParsedExports:
    """Typed records and quarantined lines of whole files read by :func:`read_lines`; line numbers are NULL."""
    spark = lines.sparkSession
    placed = lines.withColumn("place", F.monotonically_increasing_id()).where("split_start = 0")
    path = run_folder(spark, "export_headers")
    placed.groupBy("file_name").agg(F.min_by("line", "place").alias("header")).write.parquet(path)
    headers = spark.read.schema("file_name string, header string").parquet(path)
    return parse_records(lines.select("file_name", F.lit(None).cast("long").alias("line_no"), "line"), headers, skip_headers=True)


def read_export_files(spark: SparkSession, folder: str) -> ParsedExports:
    """All CSV files that lie in ``folder`` now."""
    return parse_files(read_lines(spark.read, folder))
