"""Helpers to build one SQL expression string per column function.

Building a long expression node by node costs one JVM round trip per node; parsing one
SQL string costs a single call, so the heavier column functions are written as SQL text
over a quoted column name.
"""

from __future__ import annotations


def quote_ident(name: str) -> str:
    """Backtick-quoted identifier; a dotted name is quoted part by part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_str(text: str) -> str:
    """Single-quoted SQL string literal with backslashes and quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
