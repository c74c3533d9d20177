"""The export-line parser agrees with a line-by-line parse using Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import duckdb
import pytest

from resaleflow.plans import jobs
from resaleflow.schema import RAW_SCHEMA
from resaleflow.sources.export_lines import parse_export_lines

from .compare import diff, same
from .conftest import data_dir

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _convert(text, kind):
    """(ok, value) of one field by the export rules."""
    if text == "":
        return True, None
    if kind == "string":
        return True, text
    if kind == "timestamp":
        if not _TS.fullmatch(text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    if text == "NA":
        return True, None
    if kind in ("bigint", "int"):
        if not _INT.fullmatch(text):
            return False, None
        v = int(text)
        limit = 2**63 if kind == "bigint" else 2**31
        return (-limit <= v < limit), v
    if text == "NaN":
        return True, math.nan
    if not _DEC.fullmatch(text):
        return False, None
    return True, float(text)


def brute_force(lines: list[tuple[str, int, str]]):
    headers = {f: line.split(",") for f, n, line in lines if n == 1}
    kinds = [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields]
    good, bad = [], []
    for f, n, line in lines:
        if n == 1:
            continue
        header = headers.get(f)
        try:
            fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=True))
        except (csv.Error, StopIteration):
            bad.append((f, n))
            continue
        if header is None or len(fields) != len(header) or sorted(header) != sorted(k for k, _ in kinds):
            bad.append((f, n))
            continue
        row, ok = [], True
        for name, kind in kinds:
            good_field, value = _convert(fields[header.index(name)], kind)
            ok &= good_field
            row.append(value)
        if ok:
            good.append(tuple(row) + (f, n))
        else:
            bad.append((f, n))
    return good, bad


def _lines(folder: str):
    con = duckdb.connect()
    return con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{folder}/export_lines.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_records_match_line_by_line_parse(spark, scale):
    folder = data_dir(scale)
    expected, _ = brute_force(_lines(folder))
    got = [tuple(r) for r in jobs.csv_scan(spark, folder).collect()]
    assert same(got, expected), diff(got, expected)


def test_quarantine_holds_every_other_line(spark):
    folder = data_dir("sf0.01")
    lines = _lines(folder)
    _, bad = brute_force(lines)
    parsed = parse_export_lines(spark.read.parquet(f"{folder}/export_lines.parquet"))
    quarantined = sorted((r.file_name, r.line_no) for r in parsed.quarantine.collect())
    assert quarantined == sorted(bad)
    body = sum(1 for _, n, _ in lines if n > 1)
    assert parsed.records.count() + len(quarantined) == body


def test_edge_lines(spark):
    header = ",".join(reversed(RAW_SCHEMA.names))

    def record(**values):
        base = {n: "" for n in RAW_SCHEMA.names}
        base.update(listing_id="1", scraped_at="2026-01-05 10:00:00", export_file="e.csv")
        base.update(values)
        return ",".join(base[n] for n in reversed(RAW_SCHEMA.names))

    # Made-up export lines: a reordered header, quoting, NA, a formatted price, too few fields.
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, record(title='"6.1"" screen, ""mint"""', price="12.50")),
        ("f.csv", 3, record(title='" padded "', price="NA")),
        ("f.csv", 4, record(price='"$1,299.00"')),
        ("f.csv", 5, record(sold="3.5")),
        ("f.csv", 6, "1,2,3"),
        ("f.csv", 7, record(scraped_at="2026-01-05T10:00:00")),
        ("g.csv", 2, record()),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = parse_export_lines(lines)
    good = {r.line_no: r for r in parsed.records.collect()}
    assert sorted(good) == [2, 3]
    assert good[2].title == '6.1" screen, "mint"' and good[2].price == 12.5
    assert good[3].title == " padded " and good[3].price is None
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.quarantine.collect()}
    assert reasons == {
        ("f.csv", 4): "bad price",
        ("f.csv", 5): "bad sold",
        ("f.csv", 6): "field count or quoting",
        ("f.csv", 7): "bad scraped_at",
        ("g.csv", 2): "no header",
    }


def test_quarantine_summary_counts_bad_lines(spark):
    from collections import Counter

    folder = data_dir("sf0.01")
    _, bad = brute_force(_lines(folder))
    per_file = Counter(f for f, _ in bad)
    got = Counter()
    for r in jobs.quarantine_summary(spark, folder).collect():
        got[r.file_name] += r.records
        assert r.first_line <= r.last_line
    assert got == per_file
