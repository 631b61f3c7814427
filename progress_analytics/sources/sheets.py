"""Sheet-level helpers: aligning a separately read date column with metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progress_analytics.functions.dates import SHEET_DAY_OFFSET, parse_sheet_date


def attach_dates(metrics: DataFrame, dates: DataFrame, day_offset: int = SHEET_DAY_OFFSET) -> DataFrame:
    """Align a date column read on its own with metric rows by sheet position.

    Both sides are keyed by (series, seq); surplus dates are ignored and
    metric rows without a date cell get a null ``ts``.  The equi-join on the
    fine-grained key shuffles both sides evenly, however long a sheet is.
    """
    dated = dates.select(
        "series", "seq", parse_sheet_date("date_num", "date_text", day_offset).alias("ts")
    )
    return metrics.join(dated, ["series", "seq"], "left").select(
        "series", "seq", "ts", *[c for c in metrics.columns if c not in ("series", "seq", "ts")]
    )


def distinct_serials(*row_tables: DataFrame) -> DataFrame:
    """Every distinct usable serial date value over the given row tables."""
    out = None
    for rows in row_tables:
        part = rows.select("date_num").filter(F.col("date_num").isNotNull() & ~F.isnan("date_num"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()
