"""Reading the raw listing export and other tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.sqltext import ident
from ..schema import RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The raw listing export with its declared 16-column schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def register_raw_view(spark: SparkSession, path: str, name: str) -> None:
    """A temporary view of the raw listings in ``path`` that lists the files anew for each query."""
    columns = ", ".join(f"CAST({ident(f.name)} AS {f.dataType.simpleString()}) AS {ident(f.name)}" for f in RAW_SCHEMA)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {ident(name)} AS SELECT {columns} FROM parquet.{ident(path)}")
