"""Reference SQL for the reports, one DuckDB query per file in ``sql/``.

Each file states, independently of the Spark code, what one report returns, over views
named after the log tables.  The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text for every report that has a reference query."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
