"""The JVM compiles the code that Spark generates for parsing export files; it only interprets methods over 8,000 bytes."""

from __future__ import annotations

import re

import pytest

from resaleflow.operators.cleaning import clean_listings
from resaleflow.schema import RAW_SCHEMA
from resaleflow.sources.export_files import read_export_files
from resaleflow.sources.export_lines import parse_export_lines

HEADER = ",".join(RAW_SCHEMA.names)


@pytest.fixture
def fixed_plans(spark):
    """Plans that aren't adapted while they run show their generated code beforehand."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def _largest_method(frame, capsys) -> int:
    capsys.readouterr()
    frame.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_parsing_and_cleaning_is_compiled(spark, tmp_path, fixed_plans, capsys):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1{',' * 15}\n")
    lines = spark.createDataFrame([("a", 1, HEADER), ("a", 2, "1" + "," * 15)], "file_name string, line_no long, line string")
    for parsed in (read_export_files(spark, str(tmp_path)), parse_export_lines(lines)):
        for frame in (clean_listings(parsed.parsed), parsed.parsed, parsed.records, parsed.quarantine):
            assert 0 < _largest_method(frame, capsys) < 8000
