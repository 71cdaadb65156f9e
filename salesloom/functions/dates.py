"""Strict date parsing and calendar attributes, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch for spreadsheet serial dates. The maximum serial corresponds to 9999-12-31.
_SERIAL_EPOCH = "1899-12-30"
_MAX_SERIAL = 2_958_465
_MICROS_PER_DAY = 86_400_000_000


def parse_date_strict(text: Column, date_format: str) -> Column:
    """Parse a date in a numeric format, returning null unless the entire string is a valid date.

    The text is validated with a regex first: Spark's parser throws internally on malformed input,
    which is slow, and it accepts signed years of any length.
    """
    return F.when(
        text.rlike(_date_format_to_regex(date_format)), F.try_to_date(text, date_format)
    )


def _date_format_to_regex(date_format: str) -> str:
    """Convert a date format such as 'M/d/yyyy' to a regex matching its digits and separators."""

    def to_digit_pattern(match: re.Match) -> str:
        return "[0-9]{1,2}" if len(match[0]) == 1 else f"[0-9]{{{len(match[0])}}}"

    return (
        r"\A"
        + re.sub(r"([A-Za-z])\1*", to_digit_pattern, re.escape(date_format))
        + r"\z"
    )


def serial_date(text: Column) -> Column:
    """Parse a spreadsheet serial date such as '42064', ignoring any time component."""
    days = F.regexp_extract(text, r"\A([0-9]{1,7})(?:\.[0-9]+)?\z", 1).try_cast("int")
    return F.when(days <= _MAX_SERIAL, F.date_add(F.lit(_SERIAL_EPOCH), days))


def month_start(date_col: str = "week_start_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month`.

    Each week is assigned entirely to the month it starts in. Reports group by this date and format
    it afterwards, so formatting runs once per group instead of once per fact row.
    """
    return F.expr(f"trunc({date_col}, 'month') AS month")


def year_month(date_col: str = "month") -> Column:
    """Format a date as yyyy-MM, aliased as `year_month`."""
    return F.expr(f"date_format({date_col}, 'yyyy-MM') AS year_month")


def calendar_columns(date_col: str = "month") -> list[Column]:
    """Derive the calendar `sale_year`, `sale_quarter`, `sale_month` and English `month_name`."""
    return [
        F.expr(f"year({date_col}) AS sale_year"),
        F.expr(f"quarter({date_col}) AS sale_quarter"),
        F.expr(f"month({date_col}) AS sale_month"),
        F.expr(f"date_format({date_col}, 'MMMM') AS month_name"),
    ]


def weeks_in_month(month_col: str = "month", week_starts_on: str = "Sunday") -> Column:
    """Count the weeks (four or five) that start in a month, given the month's first day."""
    first_week_start = F.next_day(F.date_sub(month_col, 1), week_starts_on)
    return (F.datediff(F.last_day(month_col), first_week_start) / 7 + 1).cast("int")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"date_from_unix_date(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"
    )
