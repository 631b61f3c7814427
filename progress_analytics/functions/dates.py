"""Reading spreadsheet date cells.

A sheet's date cell holds either a spreadsheet serial (days since 1899-12-30,
a day fraction giving the time of day) or free text.  The built-in log formats
shift serials two days back, as the spreadsheets they come from always did;
``day_offset`` keeps that rule explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spreadsheet day zero.
SERIAL_EPOCH = "1899-12-30 00:00:00"

#: Shift the built-in logs apply to every serial date cell.
SHEET_DAY_OFFSET = -2

_MICROS_PER_DAY = 86_400_000_000.0

#: Serials of the years 1 to 9999; others are no dates.
FIRST_SERIAL, END_SERIAL = -693_593.0, 2_958_466.0

#: Any white space, full-width and non-breaking spaces included.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

#: A year-first date with one separator, '-' or '/', used throughout; group 1 is the date without white space around it.
_TEXT_DATE = r"^[\s\p{Z}]*([0-9]{4}([-/])[0-9]{1,2}\2[0-9]{1,2})[\s\p{Z}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so it cannot win ``max`` or poison ``avg``."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def serial_to_timestamp(serial: Column | str, day_offset: int = 0) -> Column:
    """Spreadsheet serial to ``timestamp_ntz``, rounded half-even to the microsecond.

    ``day_offset`` is added to the serial first; null, NaN and days outside the
    years 1 to 9999 give null.
    """
    days = _col(serial) + F.lit(float(day_offset))
    days = F.when((days >= FIRST_SERIAL) & (days < END_SERIAL), days)
    micros = F.rint(days * F.lit(_MICROS_PER_DAY)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def trim_all(text: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(_col(text), _OUTER_SPACE, "")


def parse_text_date(text: Column | str) -> Column:
    """Year-first text date (``2024-01-05``, ``2024/1/5``) at 00:00, else null.

    Surrounding white space is ignored; the date must exist in the calendar.
    Numbers typed as text, day-first dates and other notes give null.
    """
    # One pattern finds the date and its text is cast once: many logs hold nothing but text dates.
    date = F.translate(F.regexp_extract(_col(text), _TEXT_DATE, 1), "/", "-")
    return date.try_cast("date").cast("timestamp_ntz")


def parse_sheet_date(
    date_num: Column | str = "date_num",
    date_text: Column | str = "date_text",
    day_offset: int = SHEET_DAY_OFFSET,
) -> Column:
    """A sheet row's time axis: the serial if there is one, else the text date."""
    num = _col(date_num)
    return F.coalesce(serial_to_timestamp(num, day_offset), parse_text_date(date_text))


def is_bad_date_text(date_num: Column | str = "date_num", date_text: Column | str = "date_text") -> Column:
    """True where the date cell is non-empty text that is not a readable date."""
    num = _col(date_num)
    text = _col(date_text)
    no_serial = num.isNull() | F.isnan(num)
    has_text = F.coalesce(F.length(trim_all(text)) > 0, F.lit(False))
    return no_serial & has_text & parse_text_date(text).isNull()
