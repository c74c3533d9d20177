"""Export files whose headers have quotes, other columns or fewer; all lines are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from resaleflow.schema import RAW_SCHEMA
from resaleflow.sources.export_files import read_export_files
from resaleflow.sources.export_lines import header_names, parse_export_lines
from resaleflow.sources.storage import run_folder
from resaleflow.streaming.ingest import read_csv_ingest, start_csv_ingest

NAMES = RAW_SCHEMA.names
FILES = {
    "quoted.csv": [",".join(f'"{n}"' for n in NAMES), ",".join(["11", '"a, ""b"""'] + [""] * 14), ",".join(["12"] + [""] * 16)],
    "wider.csv": ["note," + ",".join(NAMES) + ',"odd "", name",', ",".join(['"x,y"', "21", "t"] + [""] * 14 + ["1", "2"]), ",".join(["22"] + [""] * 15)],
    "narrower.csv": ["price,listing_id", "9.5,31", "9.5,32,1", "x,33", '9.5,"34', "9.5"],
    "one.csv": ["listing_id", "41", "", "a"],
    "twice.csv": ["listing_id,price,price", "51,1,2"],
    "other.csv": ["colour,size", "red,1"],
    "broken.csv": ['listing_id,"price', "61,1"],
}
GOOD = [(11, 'a, "b"', None), (21, "t", None), (31, None, 9.5), (41, None, None), (51, None, 1.0), (None, None, None)]
BAD = {
    ("quoted.csv", 3): "field count or quoting", ("wider.csv", 3): "field count or quoting", ("narrower.csv", 3): "field count or quoting",
    ("narrower.csv", 4): "bad price", ("narrower.csv", 5): "field count or quoting", ("narrower.csv", 6): "field count or quoting",
    ("one.csv", 4): "bad listing_id", ("other.csv", 2): "header does not name the columns", ("broken.csv", 2): "header does not name the columns",
}


def _sorted(rows):
    return sorted(((r.listing_id, r.title, r.price) for r in rows), key=repr)


def test_lines_bind_to_the_columns_that_their_header_has(spark):
    lines = [(name, i, line) for name, text in FILES.items() for i, line in enumerate(text, 1)]
    parsed = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert _sorted(parsed.records.collect()) == sorted(GOOD, key=repr)
    assert {(r.file_name, r.line_no): r.reason for r in parsed.quarantine.collect()} == BAD


def test_files_in_batch_and_as_a_stream(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text("\n".join(text) + "\n")
    parsed = read_export_files(spark, str(tmp_path))
    assert _sorted(parsed.records.collect()) == sorted(GOOD, key=repr) and parsed.quarantine.count() == len(BAD)
    out = run_folder(spark, "header_stream_test")
    start_csv_ingest(spark, str(tmp_path), f"{out}/published", f"{out}/checkpoint", files_per_trigger=2).awaitTermination()
    records, quarantine = read_csv_ingest(spark, f"{out}/published")
    assert _sorted(records.collect()) == sorted(GOOD, key=repr) and quarantine.count() == len(BAD)


def test_a_quote_left_open_in_the_last_field(spark):
    lines = [("a", 1, "price,title"), ("a", 2, '1,"open'), ("a", 3, '2,"closed"')]
    parsed = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r.title for r in parsed.records.collect()] == ["closed"] and [r.line_no for r in parsed.quarantine.collect()] == [2]


def test_header_names(spark):
    headers = ["a,b", '"a",b', "a,,b,", '"a,""b""",c', "", '"a', 'a"b,c', None]
    frame = spark.createDataFrame([(i, h) for i, h in enumerate(headers)], "i int, h string").select("i", header_names(F.col("h")).alias("n"))
    assert [r.n for r in frame.orderBy("i").collect()] == [["a", "b"], ["a", "b"], ["a", "", "b", ""], ['a,"b"', "c"], [""], None, None, None]
