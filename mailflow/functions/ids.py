"""Identifier helpers.

Other systems append ``-1``, ``-2``, ... to a mail id; the base id is the text before
the first ``-``.  Agent ids look like ``u123456@corp.example``; the agent is the text
before the first ``@``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_id(c) -> Column:
    """Text before the first ``-`` (the whole text when there is none); null stays null."""
    return F.substring_index(_col(c), "-", 1)


def agent_id(c) -> Column:
    """Text before the first ``@``; null stays null."""
    return F.substring_index(_col(c), "@", 1)
