"""DuckDB SQL stating what each query returns, for checking the Spark jobs against another engine.

Each ``<query>.sql`` lies beside the module that computes the query and reads the tables
by their names (``listings``, ``slice_requests``, ...). Files that read
``cleaned_listings`` get the cleaning SQL (``operators/clean_listings.sql``) as a CTE.
"""

from __future__ import annotations

from pathlib import Path

_BASE = Path(__file__).parent
_FOLDERS = ("operators", "sources", "plans", "streaming")
CLEANED_VIEW = "cleaned_listings"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def with_cleaned_listings(sql: str) -> str:
    """Prefix ``sql`` with the cleaning CTE when it reads ``cleaned_listings``."""
    if CLEANED_VIEW not in sql:
        return sql
    cleaning = _strip_comments((_BASE / "operators" / "clean_listings.sql").read_text())
    head = f"WITH {CLEANED_VIEW} AS (\n{cleaning}\n)"
    if sql[:5].upper() == "WITH ":
        return f"{head},\n{sql[5:]}"
    return f"{head}\n{sql}"


def duckdb_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_BASE / folder).glob("*.sql")):
            out[path.stem] = with_cleaned_listings(_strip_comments(path.read_text()))
    return out
