"""CSV exports without a declared schema: column types are found from all values, then the typed table is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .export_lines import TIMESTAMP_FORMAT, TIMESTAMP_PATTERN, header_names, split_fields
from .storage import publish_parquet, run_folder


def _fits(text: Column) -> dict[str, Column]:
    """For each type, narrowest first, whether a value is written as one of it."""
    whole = text.rlike("^-?[0-9]+$")
    moment = text.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIMESTAMP_FORMAT)).isNotNull()
    return {
        "int": whole & text.try_cast("int").isNotNull(),
        "bigint": whole & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"),
        "timestamp": moment,
    }


def infer_columns(split: DataFrame, headers: DataFrame) -> DataFrame:
    """column_name, data_type and values_present of every column that a header names.

    ``split`` has ``names`` and ``fields`` of each record, ``headers`` the ``names`` of each file. The type
    is the first of int, bigint, double, timestamp and string that all non-empty values fit. The
    values are combined before they are shuffled, so that the number of columns decides what moves.
    """
    values = split.select(F.posexplode(F.arrays_zip("names", "fields")), "names").select(
        F.col("col.names").alias("column_name"), F.nullif("col.fields", F.lit("")).alias("value"), (F.array_position("names", F.col("col.names")) == F.col("pos") + 1).alias("first")
    )
    named = headers.select(F.explode("names").alias("column_name"), F.lit(None).cast("string").alias("value"))
    # Of equal names in one header the first counts.
    values = values.where("first").select("column_name", "value").union(named)
    fits = _fits(F.col("value"))
    found = values.groupBy("column_name").agg(F.count("value").alias("values_present"), *[F.bool_and(F.when(F.col("value").isNotNull(), f)).alias(t) for t, f in fits.items()])
    data_type = F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in fits], F.lit("string"))
    return found.select("column_name", data_type.alias("data_type"), "values_present")


def _table_names(columns: list[str]) -> dict[str, str]:
    """Names for the table's columns, as Spark takes names for equal that differ only in case."""
    names: dict[str, str] = {}
    for column in sorted(columns):
        name = column or "unnamed"
        while name.lower() in {n.lower() for n in names.values()}:
            name += "_"
        names[column] = name
    return names


def import_inferred(lines: DataFrame, table_root: str, quarantine_root: str) -> tuple[DataFrame, str, str]:
    """Load numbered export lines (file_name, line_no, line) as a table with the types that their values have.

    Fields bind to columns by their own file's header; a column that a file lacks is NULL there.
    Records with another number of fields than their header, or in a file without one, are set
    aside. Returns the columns' report and the new versions of the table and of the quarantine.
    Lines are parsed once and kept for all three.
    """
    spark = lines.sparkSession
    headers = lines.where("line_no = 1").select("file_name", F.col("line").alias("header"))
    split = split_fields(lines.where("line_no > 1").select("file_name", "line_no", "line"), headers)
    folder = run_folder(spark, "inferred_import")
    bad = F.col("fields").isNull()
    split.select("file_name", "line_no", F.when(bad, F.col("line")).alias("line"), "names", "fields", bad.alias("rejected")).write.partitionBy("rejected").parquet(folder)
    schema = "file_name string, line_no long, line string, names array<string>, fields array<string>, rejected boolean"
    stored = spark.read.schema(schema).parquet(folder)
    records = stored.where("not rejected")

    found = infer_columns(records, headers.select(header_names(F.col("header")).alias("names")))
    report = spark.read.schema(found.schema).parquet(publish_parquet(found, f"{folder}-columns"))
    types = {r.column_name: r.data_type for r in report.collect()}
    names = _table_names(list(types))

    def typed(column: str) -> Column:
        place = F.nullif(F.array_position("names", column), F.lit(0)).cast("int")
        text = F.nullif(F.try_element_at("fields", place), F.lit(""))
        value = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIMESTAMP_FORMAT)) if types[column] == "timestamp" else text.cast(types[column])
        return value.alias(names[column])

    table = publish_parquet(records.select(*map(typed, types)), table_root)
    quarantine = publish_parquet(stored.where("rejected").select("file_name", "line_no", "line"), quarantine_root)
    return report, table, quarantine
