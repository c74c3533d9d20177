"""Parsing raw CSV export files held as lines into typed listing records.

Input is one row per physical line: ``(file_name, line_no, line)``. Line 1 of each file
is its header; every other line is a record whose fields bind to columns by that file's
own header, so files may have their columns in any order, more of them or fewer. Parsing is distributed: each
line gets the header of its file by an equi-join on ``file_name`` against the
one-row-per-file header table (broadcast when its measured size allows, shuffled
otherwise), and is then split by Spark's CSV parser (``from_csv``).

Records with a wrong field count, broken quoting, or a non-empty numeric or time field
that does not parse are set aside as quarantine rows with their file, line and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_SCHEMA

# Text that stands for a missing value in numeric fields.
MISSING_NUMBER = "NA"
# Plain decimal numbers; integers have no fraction.
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_SPECIAL_DOUBLE = ("NaN",)
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssX"

# A field of a header line, with its quotes.
_HEADER_FIELD = r'(?<=^|,)("[^"]*(?:""[^"]*)*"|[^",]*)(?=,|$)'

# Headers of all files are broadcast up to this size.
BROADCAST_BYTES = 64 << 20

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ParsedExports:
    """Typed good records and quarantined bad records of a set of export lines."""

    records: DataFrame
    quarantine: DataFrame
    parsed: DataFrame


def _typed(text: Column, dtype: T.DataType) -> Column:
    """Value of one field's text; NULL if it is missing or does not parse."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIMESTAMP_FORMAT)))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        shaped = text.rlike(_INTEGER)
    else:
        shaped = text.rlike(_DECIMAL) | text.isin(list(_SPECIAL_DOUBLE))
    return F.when(shaped, text.try_cast(dtype))


def _unparsed(text: Column, value: Column, dtype: T.DataType) -> Column:
    """Whether a field has a text that is no value of its type; empty fields and NA numbers are missing instead."""
    given = text.isNotNull() if isinstance(dtype, T.TimestampType) else text != F.lit(MISSING_NUMBER)
    return given & value.isNull()


def header_names(header: Column) -> Column:
    """The column names in a header line as an array; NULL if its quotes don't match."""
    fields = F.regexp_extract_all(header, F.lit(_HEADER_FIELD), F.lit(1))
    unquoted = F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.array_join(fields, ",") == header, unquoted)


def _collected_width(headers: DataFrame, usable: Column) -> tuple[int, int]:
    """Bytes of all headers, and the number of columns in the widest usable one."""
    row_bytes = 2 * F.octet_length("header") + F.octet_length("file_name") + 4 * F.size("places") + 80
    size, width = headers.agg(F.sum(row_bytes), F.max(F.when(usable, F.size("names")))).first()
    return size or 0, width or 1


def split_fields(body: DataFrame, headers: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Record lines with ``header``, the ``names`` in it, and their ``fields``, which are NULL if they can't be bound to the names.

    ``known`` limits the files to those whose header has one of these names at least. ``places`` has where the
    fields of these names are, from 0, or -1; they are looked up once per file, not per record. A record can be
    bound if it has as many fields as its own file's header and its quotes match. Headers of different
    width go through one CSV schema: records get empty fields at their end until they have one more than
    the widest header. A quote that isn't closed takes these in, so that fields are missing then.

    The headers' size is measured first, so that raw lines are shuffled only if the headers
    of all files are too large to broadcast.
    """
    named = headers.select(F.col("file_name").alias("h_file"), "header", "file_name", header_names(F.col("header")).alias("names"))
    named = named.withColumn("places", F.array(*[F.array_position("names", n).cast("int") - 1 for n in known or []]))
    usable = F.col("names").isNotNull() if known is None else F.coalesce(F.arrays_overlap("names", F.lit(known)), F.lit(False))
    size, width = _collected_width(named, usable)
    named = named.select("h_file", "header", F.when(usable, F.col("names")).alias("names"), "places")
    lines = body.join(F.broadcast(named) if size <= BROADCAST_BYTES else named, F.col("file_name") == F.col("h_file"), "left")
    schema = ", ".join(f"f{i} STRING" for i in range(width + 1)) + ", _corrupt STRING"
    filled = F.concat("line", F.repeat(F.lit(","), F.lit(width + 1) - F.size("names")))
    split = lines.withColumn("rec", F.when(F.col("names").isNotNull(), F.from_csv(filled, schema, CSV_OPTIONS)))
    fields = F.when(F.col("rec._corrupt").isNull() & F.col("rec").isNotNull(), F.array(*[F.col(f"rec.f{i}") for i in range(width)]))
    return split.withColumn("fields", fields).drop("rec", "h_file")


def parse_export_lines(lines: DataFrame, schema: T.StructType = RAW_SCHEMA, header_folder: str | None = None) -> ParsedExports:
    """Split numbered export lines into typed records (``schema`` + file_name, line_no) and quarantine rows.

    The headers are looked up twice, to measure and to join them. If they are to be written to ``header_folder``
    first, a new folder, all lines are read for them only once.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    if header_folder:
        headers.hint("rebalance").write.parquet(header_folder)
        headers = lines.sparkSession.read.schema(headers.schema).parquet(header_folder)
    return parse_records(lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line"), headers, schema)


def parse_records(body: DataFrame, headers: DataFrame, schema: T.StructType = RAW_SCHEMA, skip_headers: bool = False) -> ParsedExports:
    """Split record lines (file_name, line_no, line) by the header lines (file_name, header) of their files.

    Columns that a header lacks are NULL, others than those of ``schema`` are left out, and of equal
    names the first counts. ``skip_headers`` leaves out lines that equal their file's header.
    Every step is a narrow projection. Fields are put in the order of ``schema`` as one array and types are
    checked once, which keeps Spark's generated methods below the 8,000 bytes that the JVM compiles at most;
    it interprets longer ones, several times slower.
    """
    names = [f.name for f in schema.fields]
    lines = split_fields(body, headers, names)
    if skip_headers:
        lines = lines.where(~F.col("line").eqNullSafe(F.col("header")))
    texts = lines.select(
        "file_name", "line_no", "line",
        F.col("header").isNotNull().alias("has_header"),
        F.col("names").isNotNull().alias("header_usable"),
        F.col("fields").isNotNull().alias("bound"),
        F.transform("places", lambda place: F.get("fields", place)).alias("texts"),
    )
    typed = texts.select("*", *[_typed(F.col("texts")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    reason = F.coalesce(
        F.when(~F.col("has_header"), F.lit("no header")),
        F.when(~F.col("header_usable"), F.lit("header does not name the columns")),
        F.when(~F.col("bound"), F.lit("field count or quoting")),
        *[F.when(_unparsed(F.col("texts")[i], F.col(f.name), f.dataType), F.lit(f"bad {f.name}")) for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)],
    )
    parsed = typed.select("file_name", "line_no", "line", *names, reason.alias("reason"))
    # Emit each good record through a generator rather than a filter: a filter would be
    # pushed below the projections and make Spark parse and convert every line twice.
    payload = F.struct(*[F.col(n) for n in names], F.col("file_name"), F.col("line_no"))
    records = parsed.select(F.inline(F.filter(F.array(payload), lambda _: F.col("reason").isNull())))
    bad = F.struct(F.col("file_name"), F.col("line_no"), F.col("line"), F.col("reason"))
    quarantine = parsed.select(F.inline(F.filter(F.array(bad), lambda _: F.col("reason").isNotNull())))
    return ParsedExports(records=records, quarantine=quarantine, parsed=parsed)


def store_parsed(parsed: DataFrame, path: str, required: tuple[str, ...] = ()) -> None:
    """Write parsed lines (``ParsedExports.parsed``) once, with good and rejected ones in folders of their own.

    Records without a value in a ``required`` column are rejected too. Only rejected lines keep their text.
    """
    reason = F.coalesce("reason", *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in required])
    rows = parsed.withColumn("reason", reason).withColumn("rejected", F.col("reason").isNotNull())
    rows.withColumn("line", F.when(F.col("rejected"), F.col("line"))).write.partitionBy("rejected").parquet(path)


def split_stored(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of parsed lines read back from where :func:`store_parsed` wrote them."""
    return stored.where("not rejected").drop("line", "reason", "rejected"), stored.where("rejected").select(*QUARANTINE_SCHEMA.names)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined records per file and reason, with the first and last line number."""
    return quarantine.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
