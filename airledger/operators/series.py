"""Yearly time series operations: collecting points, filling missing years and interpolating gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import is_known
from airledger.operators.reshape import year_maps


def series_points(df: DataFrame, labels: Sequence[str] = ("series_id",)) -> DataFrame:
    """Return one row per series with its distinct ``(yr, amount)`` pairs in the sorted array ``points``.

    Rows for the same series and year must be exact duplicates. They are deduplicated before the shuffle, so an array
    has at most one element per year, no matter how many times a row was delivered.
    """
    return df.groupBy(*labels).agg(
        F.sort_array(F.collect_set(F.struct("yr", "amount"))).alias("points")
    )


def fill_missing_years(
    df: DataFrame, labels: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Sum ``amount`` by the labels for every year in ``df``. Gaps get ``fill_value`` and are flagged ``is_filled``."""
    years = df.agg(F.collect_set("yr")).scalar()
    series_years = (
        year_maps(df, labels)
        .withColumn("years", years)
        .withColumn("yr", F.explode_outer("years"))
    )
    amount = F.try_element_at("by_year", "yr")
    filled_amount = F.coalesce(amount, F.lit(fill_value)).alias("amount")
    return series_years.select(
        *labels, "yr", filled_amount, amount.isNull().alias("is_filled")
    )


def interpolate_gaps(
    df: DataFrame, labels: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return every year from each series' first known value to its last, linearly interpolating missing values.

    ``gap_years`` is the length of the gap containing an interpolated value, or 0 for a known value.
    """
    series = series_points(df.where(is_known("amount")), labels)
    before, after = F.col("before"), F.col("after")
    segments = series.select(
        "*", F.posexplode("points").alias("position", "before")
    ).select(*labels, before, F.get("points", F.col("position") + 1).alias("after"))
    years = F.sequence(before["yr"], F.coalesce(after["yr"] - 1, before["yr"]))
    elapsed = F.col("yr") - before["yr"]
    span = after["yr"] - before["yr"]
    interpolated = (
        before["amount"] + (after["amount"] - before["amount"]) * elapsed / span
    )
    return segments.withColumn("yr", F.explode(years)).select(
        *labels,
        "yr",
        F.when(elapsed > 0, interpolated).otherwise(before["amount"]).alias("amount"),
        F.when(elapsed > 0, span - 1).otherwise(0).alias("gap_years"),
    )
