"""Metric formulas of the typing logs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Drill length assumed when a course does not record one, in seconds.
DEFAULT_DRILL_SECONDS = 120

#: Rank text, e.g. '3 位 / 120 位' (rank, then the size of the history).
RANK_TEMPLATE = "%d 位 / %d 位"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accuracy_pct(correct: Column | str, misses: Column | str) -> Column:
    """Share of keys typed right, in percent, rounded half-even to one decimal.

    Null when a count is missing or nothing was typed.
    """
    c, m = _col(correct), _col(misses)
    return F.bround(F.try_divide(c.cast("double"), (c + m).cast("double")) * F.lit(100.0), 1)


def net_rate_score(correct: Column | str, misses: Column | str, seconds: Column | str) -> Column:
    """Net keys per 1000 seconds: ``(correct - misses) / seconds * 1000``, half-even.

    Negative when misses exceed correct keys; null when a count is missing.
    """
    c, m, s = _col(correct), _col(misses), _col(seconds)
    raw = (c - m).cast("double") / s.cast("double") * F.lit(1000.0)
    return F.rint(raw).cast("long")


def ratio_to_percent(ratio: Column | str) -> Column:
    """A 0..1 ratio as a percentage; neither rounded nor clamped."""
    return _col(ratio) * F.lit(100.0)


def rank_label(rank: Column | str, total: Column | str, template: str = RANK_TEMPLATE) -> Column:
    """Rank and history size as display text."""
    return F.format_string(template, _col(rank), _col(total))


def learner_of(series: Column | str) -> Column:
    """The learner id, the number before '/' in a series name."""
    return F.substring_index(_col(series), "/", 1).cast("long")


def course_of(series: Column | str) -> Column:
    """The course, the name after '/' in a series name."""
    return F.substring_index(_col(series), "/", -1)
