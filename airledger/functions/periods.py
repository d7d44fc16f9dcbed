"""Column expressions for date arithmetic and for parsing years from file names and column headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import as_column

MONTHS = range(1, 13)
SECONDS_PER_DAY = 86_400


def year_from_header(field: Column | str) -> Column:
    """Parse the year from a header such as ``X1990`` (one character and four digits), or return null."""
    return F.regexp_extract(field, r"(?s)\A.([0-9]{4})\z", 1).try_cast("int")


def year_from_filename(path: Column | str) -> Column:
    """Parse a four-digit year from the second ``_``-separated token of the file stem, or return null."""
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
    return F.regexp_extract(stem, r"\A[^_]*_([0-9]{4})(?:_|\z)", 1).try_cast("int")


def month_start(year: Column | str = "yr", month: Column | str = "month") -> Column:
    """Return the first day of the month."""
    return F.make_date(year, month, F.lit(1)).alias("month_start")


def month_number(year: Column | str = "yr", month: Column | str = "month") -> Column:
    """Return the number of months since year 0, so December and the following January are consecutive."""
    return as_column(year) * 12 + as_column(month) - 1


def month_number_start(number: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.make_date(
        F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )


def seconds_in_month(date: Column | str) -> Column:
    """Return the number of seconds in the date's calendar month, accounting for leap days."""
    return F.dayofmonth(F.last_day(date)) * SECONDS_PER_DAY


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` value to exact seconds since the Unix epoch."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
