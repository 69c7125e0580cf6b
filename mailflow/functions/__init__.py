"""Column expressions shared by the reports.  All but label folding are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from mailflow.functions.calendar import (
    folder_label, parse_period_label, period_range_label, previous_week_bounds, utc_day, week_start,
)
from mailflow.functions.ids import agent_id, base_id
from mailflow.functions.json import missing_contact
from mailflow.functions.numbers import number_or_zero, safe_ratio
from mailflow.functions.text import (
    blank_label, canonical_location, canonical_sublocation, fold_text, is_blank_automation, is_blank_text,
    sanitize_text,
)

__all__ = [
    "agent_id", "base_id", "blank_label", "canonical_location", "canonical_sublocation",
    "fold_text", "folder_label", "is_blank_automation", "is_blank_text", "missing_contact",
    "number_or_zero", "parse_period_label", "period_range_label", "previous_week_bounds", "safe_ratio", "sanitize_text",
    "utc_day", "week_start",
]
