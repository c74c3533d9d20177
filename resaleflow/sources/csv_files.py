"""CSV files with a header that read back exactly what was written.

Quotes are doubled inside quoted fields, edge spaces are kept, timestamps carry
microseconds and an explicit UTC offset, NULL is an empty field and an empty string is a
quoted empty field. Tables are published as versions (see :mod:`.storage`), or replace the files
of one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .storage import latest_version, new_version_id, next_version_path, put_in_place

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
    # Fields may hold line breaks, so that a file is read as a whole.
    "maxRecordsPerFile": "500000",
}

# Reading: an unquoted empty field is NULL and a quoted empty field is an empty string.
# The parser reports unquoted empty fields as the null marker below, which no text holds.
_NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header into a new folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV part files by their header; with a schema, header names must match it.

    ``multi_line`` lets fields hold line breaks; each file is then read by one task.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def replace_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the CSV files of ``folder``, in place of those that it held; see :func:`.storage.put_in_place`."""
    parent, _, name = folder.rstrip("/").rpartition("/")
    written = f"{parent}/.{name}.{new_version_id()}"
    write_csv(df, written)
    put_in_place(df.sparkSession, written, folder.rstrip("/"))


def publish_csv(df: DataFrame, root: str) -> str:
    """Publish ``df`` as a new CSV version of the table at ``root``; returns the version path."""
    path = next_version_path(root)
    write_csv(df, path)
    return path


def read_published_csv(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed CSV version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_csv(spark, path, schema)
