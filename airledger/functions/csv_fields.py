"""Column expressions for parsing CSV lines.

Spark's CSV reader takes one schema per scan and accepts ``1d`` or `` 1`` as numbers. These expressions let one scan
read files with different headers, validate numbers strictly and preserve the raw line for quarantine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import as_column

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
_NUMBER_OR_MISSING = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|NA)?+"
)
# Fast path for the most common number format.
_PLAIN_NUMBER = r"[0-9]++\.?+[0-9]*+(?![eE])"


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    line = as_column(line)
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def has_only_numbers(line: Column | str, n_labels: int) -> Column:
    """Check whether every field after the labels is a decimal number, empty, ``NA`` or ``NaN``."""
    labels_pattern = rf"(?>{_FIELD})(?:,(?>{_FIELD})){{0,{n_labels - 1}}}+"
    number_pattern = f',{_PLAIN_NUMBER}|,"{_NUMBER_OR_MISSING}"|,{_NUMBER_OR_MISSING}'
    return as_column(line).rlike(rf"\A{labels_pattern}(?:{number_pattern})*+\z")


def parse_numeric_fields(fields: Column) -> Column:
    """Cast an array of fields validated by ``has_only_numbers`` to doubles. Missing values become null or NaN."""
    is_quoted = F.array_join(fields, "").contains('"')
    return (
        F.when(is_quoted, F.transform(fields, unquote))
        .otherwise(fields)
        .try_cast("array<double>")
    )
