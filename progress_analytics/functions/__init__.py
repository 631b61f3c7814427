"""Column expressions shared by the operators: date cells and metric formulas."""

from progress_analytics.functions.dates import (
    nan_to_null,
    parse_sheet_date,
    parse_text_date,
    serial_to_timestamp,
)
from progress_analytics.functions.metrics import (
    accuracy_pct,
    course_of,
    learner_of,
    net_rate_score,
    rank_label,
    ratio_to_percent,
)

__all__ = [
    "accuracy_pct",
    "course_of",
    "learner_of",
    "nan_to_null",
    "net_rate_score",
    "parse_sheet_date",
    "parse_text_date",
    "rank_label",
    "ratio_to_percent",
    "serial_to_timestamp",
]
