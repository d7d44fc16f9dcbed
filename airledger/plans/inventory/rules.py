"""Validation rules that select reportable inventory rows and assign rejection reasons."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import is_known
from airledger.operators.labels import mapping_targets
from airledger.vocabulary import INVENTORY_LABELS, WORLD

REPORTING_PREFIX = "kt"
SERIES_KEY = ("em", "country", "sector")


def has_reportable_labels() -> Column:
    """Check that a row has no null labels, is not a World row and is in kt. Labels are not normalised."""
    is_in_kt = F.col("units").startswith(REPORTING_PREFIX)
    return (
        F.isnotnull("em")
        & F.isnotnull("sector")
        & (F.col("country") != WORLD)
        & is_in_kt
    )


def filter_reportable(df: DataFrame) -> DataFrame:
    """Keep rows with reportable labels and a non-missing amount."""
    return df.where(has_reportable_labels() & is_known("amount"))


def sum_reportable_kt(
    df: DataFrame, keys: Sequence[str], sum_func: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Group reportable rows by ``keys`` and sum their amounts into ``amount_kt``."""
    return (
        filter_reportable(df).groupBy(*keys).agg(sum_func("amount").alias("amount_kt"))
    )


def flag_invalid_labels(df: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on rows with invalid labels, preserving any existing reason."""
    reason = (
        F.when(reduce(or_, map(F.isnull, INVENTORY_LABELS)), "null_label")
        .when(F.col("country") == WORLD, "reserved_country")
        .when(~F.col("units").startswith(REPORTING_PREFIX), "bad_unit")
    )
    return df.withColumn("reason", F.coalesce("reason", reason))


def flag_unmapped_sectors(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on rows with an unmapped sector, preserving any existing reason."""
    reason = F.when(F.isnull("n_targets"), "unmapped_sector")
    joined = df.join(mapping_targets(mapping), "sector", "left")
    return joined.withColumn("reason", F.coalesce("reason", reason)).drop("n_targets")
