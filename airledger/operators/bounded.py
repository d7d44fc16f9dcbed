"""Size-checked collect and broadcast helpers.

These are for metadata only: years, file headers, lookup sheets and grid axes. Tables that grow with the data are
joined without a hint, so Spark chooses between a broadcast and a shuffle based on their measured size.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.sources import files
from airledger.sources.workspace import checkpoint

# Default limits for collecting to the driver. Override with the session config ``spark.airledger.<name>``.
SIZE_LIMITS = {
    # More files, releases or year columns than any emissions dataset has.
    "maxFiles": 50_000,
    # Fits both axes of a global grid at 15 m resolution, where a single raster would take 28 TB.
    "maxAxisPoints": 4_000_000,
}

# Broadcast thresholds: in-memory size, compressed file size and row count. Larger lookup tables use a shuffle join.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_BROADCAST_FILE_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_ROWS = 200_000


def size_limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to its default in ``SIZE_LIMITS``."""
    return int(spark.conf.get(f"spark.airledger.{name}", str(SIZE_LIMITS[name])))


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect all rows as an Arrow table. Raise if there are more than ``limit``, without fetching the rest."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise InputError(f"found more than {limit:,} {description}")
    return table


def distinct_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the sorted, distinct non-null values of a column that identifies files or their columns, e.g. years."""
    limit = size_limit(df.sparkSession, "maxFiles")
    values = collect_bounded(
        df.select(column).dropna().distinct(), limit, f"values of {column}"
    )
    return sorted(values[column].to_pylist())


def lookup_table(
    spark: SparkSession,
    columns: Mapping[str, Sequence[Any]] | pa.Table,
    hint: bool = True,
) -> DataFrame:
    """Create a DataFrame from local columns, with a broadcast hint if ``hint`` is set and the data is small enough."""
    table = pa.table(columns)
    df = spark.createDataFrame(table)
    return F.broadcast(df) if hint and table.nbytes <= MAX_BROADCAST_BYTES else df


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's input files are small; otherwise let Spark choose the join strategy.

    Lookups have low-cardinality keys, such as sectors or fire types, so a shuffle on them would be skewed.
    """
    paths = lookup.inputFiles()
    sizes = accumulate(
        files.size_in_bytes(lookup.sparkSession, unquote(path)) for path in paths
    )
    return (
        F.broadcast(lookup)
        if paths and all(size <= MAX_BROADCAST_FILE_BYTES for size in sizes)
        else lookup
    )


def broadcast_if_few_rows(
    summary: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise an aggregate of large groups and add a broadcast hint if it has at most ``limit`` rows.

    Joining it back then avoids a shuffle. Above the limit, adaptive query execution splits skewed partitions instead.
    """
    summary = checkpoint(summary)
    return F.broadcast(summary) if summary.count() <= limit else summary
