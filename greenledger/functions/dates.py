"""Date parsing for the three feed encodings, and calendar attributes.

Each feed has exactly one date format. A value that does not parse in its
feed's format fails the job (with the offending text in the error), whatever
the session's ANSI setting is; there is no guessing between formats, so a
day-first date can never be read month first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed date encodings (Spark datetime patterns).
ISO_FORMAT = "yyyy-MM-dd"          # sales: 2025-10-01
COMPACT_FORMAT = "yyyyMMdd"        # waste: 20251001
DAY_FIRST_FORMAT = "d/M/yyyy"      # energy: 01/10/2025 or 1/10/2025
DAY_FIRST_CANONICAL = "dd/MM/yyyy"  # how energy dates are written back


def to_date(text: Column, fmt: str) -> Column:
    """``text`` parsed with ``fmt``, null when it does not parse.

    Texts like 2025-10-01 are cast, which is faster than parsing by a pattern. A cast also takes other texts, such as one with
    a T after the day, so these and all that it refuses are left to the pattern.
    """
    parsed = F.try_to_date(text, fmt)
    if fmt != ISO_FORMAT:
        return parsed
    plain = ((F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
             & F.substring(text, 10, 1).between("0", "9"))
    return F.coalesce(F.when(plain, text.try_cast("date")), parsed)


def parse_date_strict(text: Column, fmt: str, what: str, strict: bool = True) -> Column:
    """Parse ``text`` with ``fmt``; raise on a non-null value that does not parse.

    With ``strict=False`` such values become null instead.
    """
    parsed = to_date(text, fmt)
    if not strict:
        return parsed
    message = F.concat(F.lit(f"unparseable {what} date '"), text, F.lit(f"' (expected {fmt})"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))


def parse_iso_date(text: Column, strict: bool = True) -> Column:
    return parse_date_strict(text, ISO_FORMAT, "sales", strict)


def parse_compact_date(text: Column, strict: bool = True) -> Column:
    return parse_date_strict(text.cast("string"), COMPACT_FORMAT, "waste", strict)


def parse_day_first_date(text: Column, strict: bool = True) -> Column:
    return parse_date_strict(text, DAY_FIRST_FORMAT, "energy", strict)


def weekday_name(day: Column) -> Column:
    """Full English weekday name, such as Monday."""
    return F.date_format(day, "EEEE")


def calendar_parts(day: Column) -> list[Column]:
    """year, month, quarter and day_of_week columns of a date."""
    return [
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        F.quarter(day).cast("int").alias("quarter"),
        weekday_name(day).alias("day_of_week"),
    ]


# How each feed writes its dates.
FEED_DATE_FORMATS = {"sales": ISO_FORMAT, "waste": COMPACT_FORMAT, "energy": DAY_FIRST_CANONICAL}


def render_date(day: Column, feed: str) -> Column:
    """A date written the way the given feed writes it (the inverse of its parser)."""
    return F.date_format(day, FEED_DATE_FORMATS[feed])
