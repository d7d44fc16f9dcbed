"""Helpers for avoiding repeated expression evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns for a ``select`` so they are evaluated once per row, even if later filters or lambdas reuse them.

    Spark inlines a regular expression into every filter that references it, but cannot inline a generator's output.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
