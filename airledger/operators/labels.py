"""Joins and set operations on label columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.operators.bounded import broadcast_if_small


def require_columns(
    df: DataFrame, columns: Sequence[str], table_name: str
) -> DataFrame:
    """Select the required columns, raising an ``InputError`` that names the table if any are missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise InputError(f"{table_name} lacks the columns {', '.join(missing_cols)}")
    return df.select(*(F.col(f"`{name}`") for name in columns))


def build_mapping(
    sheet: DataFrame, source_col: str = "sector", target_col: str = "report_sector"
) -> DataFrame:
    """The distinct ``(sector, report_sector)`` pairs without nulls in two columns of a hand-kept sheet.

    A sector may keep several targets.
    """
    pairs = require_columns(sheet, [source_col, target_col], "the mapping sheet")
    return pairs.toDF("sector", "report_sector").dropna().distinct()


def mapping_targets(mapping: DataFrame) -> DataFrame:
    """Return a lookup table with the target count, ``n_targets``, of each mapped ``sector``."""
    return broadcast_if_small(
        mapping.groupBy("sector").agg(F.count("*").alias("n_targets"))
    )


def map_labels(
    df: DataFrame, mapping: DataFrame, default_label: str | None = None
) -> DataFrame:
    """Add ``report_sector``, repeating a row for each target of its sector.

    Unmapped rows get ``default_label``, or are dropped if it is ``None``.
    """
    if default_label is None:
        return df.join(broadcast_if_small(mapping), "sector")
    return df.join(broadcast_if_small(mapping), "sector", "left").fillna(
        {"report_sector": default_label}
    )


def upsert_rows(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``df``, replacing any existing rows with matching keys."""
    return (
        df.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(*df.columns)
    )


def symmetric_difference(
    left: DataFrame, right: DataFrame, keys: Sequence[str], sides: tuple[str, str]
) -> DataFrame:
    """Return rows whose keys appear in only one table, with ``side`` set to that table's name from ``sides``."""
    joined = left.withColumn("in_left", F.lit(True)).join(
        right.withColumn("in_right", F.lit(True)), list(keys), "full"
    )
    side = F.when(F.isnull("in_right"), sides[0]).when(F.isnull("in_left"), sides[1])
    return (
        joined.withColumn("side", side)
        .where(F.isnotnull("side"))
        .drop("in_left", "in_right")
    )
