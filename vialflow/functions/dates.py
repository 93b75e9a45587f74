"""Column expressions for parsing, formatting and bucketing dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_format,
    regexp_replace,
    translate,
    trim,
    trunc,
    try_to_date,
    when,
    year,
)

# Supported input formats: yyyy-M-d with optional H:m:s, yyyy.M.d, M/d/yyyy, d/M/yyyy.
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_DASHED = rf"\A{_YEAR}-\d\d?-\d\d?(?: {_TIME})?\z"
_DOTTED = rf"\A{_YEAR}\.\d\d?\.\d\d?\z"
_MONTH_FIRST = rf"\A(0?\d|1[0-2])/(\d\d?)/({_YEAR})\z"
_DAY_FIRST = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"


def parse_free_text_date(
    text: Column | str, extra_formats: Sequence[str] = ()
) -> Column:
    """Parse a free-text date, returning null for unrecognised formats and invalid dates.

    ``02/03/2021`` is 3 February: day-first applies only when the first field cannot be a month.
    The format is validated first because a plain cast would parse ``44237`` as a year.
    ``extra_formats`` are Spark date patterns to try after the standard formats.
    """
    trimmed = trim(text)
    year_first = (
        when(trimmed.rlike(_DASHED), trimmed)
        .when(trimmed.rlike(_DOTTED), translate(trimmed, ".", "-"))
        .when(
            trimmed.rlike(_MONTH_FIRST),
            regexp_replace(trimmed, _MONTH_FIRST, "$3-$1-$2"),
        )
        .when(
            trimmed.rlike(_DAY_FIRST), regexp_replace(trimmed, _DAY_FIRST, "$3-$2-$1")
        )
    )
    fallbacks = [try_to_date(trimmed, pattern) for pattern in extra_formats]
    return coalesce(year_first.try_cast("date"), *fallbacks)


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name, as used in the shift roster."""
    return date_format(date_col, "EEEE")


def date_label(date_col: Column | str) -> Column:
    """Format a date as a chart axis label, e.g. ``03-02-21``. Labels do not sort by date."""
    return date_format(date_col, "dd-MM-yy")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def in_period(date_col: str, start: date, end: date) -> Column:
    """Check whether a date is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (col(date_col) >= start) & (col(date_col) < end)


def age_in_years(birth_date: Column | str, as_of: date) -> Column:
    """Return age in whole years. In non-leap years a 29 February birthday falls on 28 February."""
    years = as_of.year - year(birth_date)
    is_before_birthday = add_months(birth_date, years * 12) > as_of
    return years - is_before_birthday.cast("int")
