"""Rendering of Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def sql_string(value: str) -> str:
    """Quote a string as a Spark SQL literal, escaping backslashes and quotes."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_list(values: Iterable[str]) -> str:
    return ", ".join(sql_string(v) for v in values)


def ident(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"
