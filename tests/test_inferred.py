"""Column types found from the values of CSV exports, against a plain reading with Python's csv module."""

from __future__ import annotations

import csv
import re
from datetime import datetime

from resaleflow.plans import jobs
from resaleflow.sources.inferred import import_inferred
from resaleflow.sources.storage import run_folder

from .conftest import data_dir


def _is_time(text: str) -> bool:
    try:
        return len(text) == 19 and bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return False


TYPES = {
    "int": lambda x: bool(re.fullmatch("-?[0-9]+", x)) and -(2**31) <= int(x) < 2**31,
    "bigint": lambda x: bool(re.fullmatch("-?[0-9]+", x)) and -(2**63) <= int(x) < 2**63,
    "double": lambda x: bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x)),
    "timestamp": _is_time,
    "string": lambda x: True,
}


def plain(lines: list[tuple[str, int, str]]) -> set[tuple[str, str, int]]:
    headers = {f: next(csv.reader([line])) for f, n, line in lines if n == 1}
    values = {name: [] for names in headers.values() for name in names}
    for f, n, line in lines:
        fields = next(csv.reader([line]), [""])
        if n > 1 and f in headers and len(fields) == len(headers[f]):
            for name, value in zip(headers[f], fields, strict=True):
                values[name] += [value] if value else []
    return {(name, next(t for t, fits in TYPES.items() if all(map(fits, own))) if own else "string", len(own)) for name, own in values.items()}


def test_given_exports(spark):
    folder = data_dir("sf0.01")
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/export_lines.parquet").select("file_name", "line_no", "line").collect()]
    assert {tuple(r) for r in jobs.csv_import_inferred(spark, folder).collect()} == plain(lines)


def test_files_with_different_columns(spark):
    # Made-up exports.
    files = {
        "a": ["i,l,d,t,s,empty,Name", "1,3000000000,1.5,2026-02-28 00:00:00,NA,,x", "-2,1,7,2026-03-01 23:59:59,3,,", "1,2"],
        "b": ['"d","i",name,t2,big', "99999999999999999999,2147483647,y,2026-02-30 00:00:00,2147483648", '"1","",,,'],
        "c": ["only"],
    }
    lines = [(f, n, line) for f, text in files.items() for n, line in enumerate(text, 1)] + [("d", 2, "no header")]
    out = run_folder(spark, "inferred_test")
    report, table, quarantine = import_inferred(spark.createDataFrame(lines, "file_name string, line_no long, line string"), f"{out}/table", f"{out}/bad")
    assert {tuple(r) for r in report.collect()} == plain(lines)
    rows = spark.read.parquet(table)
    assert dict(rows.dtypes) == {
        "i": "int", "l": "bigint", "d": "double", "t": "timestamp", "s": "string", "empty": "string",
        "Name": "string", "name_": "string", "t2": "string", "big": "bigint", "only": "string",
    }
    got = {(r.i, r.l, r.d, r.t, r.Name, r.name_, r.big) for r in rows.collect()}
    assert got == {
        (1, 3 * 10**9, 1.5, datetime(2026, 2, 28), "x", None, None), (-2, 1, 7.0, datetime(2026, 3, 1, 23, 59, 59), None, None, None),
        (2**31 - 1, None, 1e20, None, None, "y", 2**31), (None, None, 1.0, None, None, None, None),
    }
    assert {tuple(r) for r in spark.read.parquet(quarantine).collect()} == {("a", 4, "1,2"), ("d", 2, "no header")}
