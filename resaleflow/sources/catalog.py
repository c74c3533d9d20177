"""Catalog tables of raw listings with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sqltext import ident, sql_string
from ..schema import RAW_SCHEMA, ddl
from .storage import next_version_path


def import_listings_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Import ``df`` as the contents of the Parquet catalog table ``table`` with the declared raw schema.

    The rows, cast to the declared types in the declared column order, are written as a
    new version folder under ``root``; only then is the table created on it or switched
    to it with ``ALTER TABLE ... SET LOCATION``. Readers see the old contents or the new
    ones, never a mix, and no earlier file is deleted. Returns the table as read back.
    """
    typed = df.select(*[F.col(ident(f.name)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    location = next_version_path(root)
    typed.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {ident(table)} SET LOCATION {sql_string(location)}")
        spark.sql(f"REFRESH TABLE {ident(table)}")
    else:
        spark.sql(f"CREATE TABLE {ident(table)} ({ddl(RAW_SCHEMA)}) USING parquet LOCATION {sql_string(location)}")
    return spark.table(table)
