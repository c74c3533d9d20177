"""Declared schemas of the raw listing export and the cleaned listings table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of the raw listing export, in export order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("model_family", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("wasPrice", T.DoubleType()),
        T.StructField("price_discount_pct", T.DoubleType()),
        T.StructField("storage_gb_numeric", T.IntegerType()),
        T.StructField("available", T.IntegerType()),
        T.StructField("sold", T.IntegerType()),
        T.StructField("us_state", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("export_file", T.StringType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Columns that cleaning appends after the raw ones.
DERIVED_FIELDS = (
    T.StructField("condition_group", T.StringType()),
    T.StructField("price_per_gb", T.DoubleType()),
    T.StructField("is_discounted", T.BooleanType()),
)
DERIVED_COLUMNS = tuple(f.name for f in DERIVED_FIELDS)

CLEANED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + list(DERIVED_FIELDS))
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)

# Column kinds used when parsing text exports.
NUMERIC_TYPES = (T.LongType, T.IntegerType, T.DoubleType)


def ddl(schema: T.StructType) -> str:
    """Render a schema as a DDL column list such as ``a BIGINT, b STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
