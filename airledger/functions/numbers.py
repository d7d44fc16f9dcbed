"""Numeric expressions that handle missing values.

Inputs encode missing numbers as null or NaN. Spark ignores only nulls in sums and orders NaN above every number,
so use these expressions before summing or comparing amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_known(value: Column | str) -> Column:
    """Check whether the value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_positive(value: Column | str) -> Column:
    """Check whether the value is greater than zero and not NaN."""
    return (as_column(value) > 0) & ~F.isnan(value)


def is_nonzero_or_missing(value: Column | str) -> Column:
    """Check whether the value is nonzero or missing, and so must be stored in a sparse table."""
    return ~as_column(value).eqNullSafe(0.0)


def or_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's values, ignoring null and NaN. Return 0 if no values remain."""
    return or_zero(F.sum(nan_to_null(value)))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Aggregate the rows that match the condition with ``total``."""
    return total(F.when(condition, as_column(value)))


def exact_sum(value: Column | str) -> Column:
    """Sum a group's values independently of row order, so equal totals compare equal in every run.

    Each value is split into an integer part and 26-bit fractional parts that accumulate without rounding error.
    Rounding occurs only when the partial sums are combined (Demmel and Nguyen 2013).
    """
    integer_part = F.rint(value)
    fraction = as_column(value) - integer_part
    coarse, fine = (F.rint(fraction * 2.0**bits) / 2.0**bits for bits in (26, 52))
    return (
        F.sum(integer_part)
        + F.sum(coarse)
        + (F.sum(fine - coarse) + F.sum(fraction - fine))
    )


def array_sum(values: Column | str) -> Column:
    """Sum the non-null elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + or_zero(value))


def median_of_sorted(values: Column | str) -> Column:
    """Return the exact median of a sorted array (the mean of its middle elements), or null if it is empty."""
    size = F.array_size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
