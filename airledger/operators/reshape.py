"""Reshaping of yearly series between long format (labels, ``yr``, ``amount``) and wide (labels, one column per year).

Wide format stores the labels once per series instead of once per year, so it is cheaper to shuffle when the series
are dense. Each year column is named after its year, with no prefix.
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null

# Maximum years per aggregation block. Spark skips whole-stage codegen for aggregations of more than 100 fields.
_BLOCK_YEARS = 64


def year_columns(wide: DataFrame) -> list[str]:
    """Return the names of a wide table's year columns."""
    return [name for name in wide.columns if name.isdecimal()]


def label_columns(wide: DataFrame) -> list[str]:
    """Return the names of a wide table's non-year columns."""
    return [name for name in wide.columns if not name.isdecimal()]


def select_wide(
    wide: DataFrame, labels: Sequence[str], years: Sequence[str] | None = None
) -> DataFrame:
    """Select the labels, followed by the given year columns (all by default) in ascending order."""
    years = sorted(year_columns(wide) if years is None else years, key=int)
    return wide.selectExpr(*(f"`{name}`" for name in (*labels, *years)))


def year_array(wide: DataFrame, years: Sequence[str] | None = None) -> Column:
    """Return an array of a wide row's amounts for the given years (all by default), with null for missing columns."""
    amounts = (
        f"`{year}`" if year in wide.columns else "NULL"
        for year in years or year_columns(wide)
    )
    return F.expr(f"array({', '.join(amounts)})").cast("array<double>")


def year_numbers(years: Iterable[int | str]) -> Column:
    """Return the years as an integer array literal."""
    return F.expr(f"array({', '.join(map(str, years))})").cast("array<int>")


def to_wide(
    df: DataFrame,
    labels: Sequence[str],
    years: Sequence[int],
    value: str = "amount",
    unique: bool = False,
    dense: bool = False,
) -> DataFrame:
    """Pivot to one column per year, summing the values. Years without values are null.

    With ``unique``, duplicate rows for a series and year fail the job instead of being summed. Rows are aggregated
    in long format first, so the per-row cost is independent of the number of years. Set ``dense`` when a partition
    holds many years of each of its series, to pivot before the shuffle instead.
    """
    selected_yr = F.when(
        F.array_contains(year_numbers(years), F.col("yr")), F.col("yr")
    )
    series = year_maps(
        df.withColumn("yr", selected_yr) if unique else df,
        labels,
        value,
        unique,
        years if dense else (),
    )
    return series.selectExpr(
        *(f"`{name}`" for name in labels),
        *(f"by_year[{year}] AS `{year}`" for year in years),
    )


def year_maps(
    df: DataFrame,
    labels: Sequence[str],
    value: str = "amount",
    unique: bool = False,
    years: Sequence[int] = (),
) -> DataFrame:
    """Return one row per series with ``by_year``, a map from year to sum that omits years without values.

    If ``years`` is given, the map has exactly those keys, with null for years without values, and each series' sums
    are shuffled as one row. ``years`` is ignored with ``unique``, because the duplicate check needs long format.
    """
    if years and not unique:
        return _pivot_year_maps(df, labels, years, value)
    amount = F.sum(nan_to_null(value))
    if unique:
        duplicate_error = F.raise_error(
            F.format_string("a series has the year %s twice", "yr")
        )
        amount = F.when(F.count("yr") > 1, duplicate_error).otherwise(amount)
    sums = df.groupBy(*labels, "yr").agg(amount.alias("sum"))
    entry = F.when(F.isnotnull("yr") & F.isnotnull("sum"), F.struct("yr", "sum"))
    return sums.groupBy(*labels).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_year")
    )


def to_long(wide: DataFrame, value: str = "amount") -> DataFrame:
    """Unpivot to one row per series and year column, keeping null values."""
    labels = label_columns(wide)
    exploded = wide.select(
        *labels, F.posexplode(year_array(wide)).alias("position", value)
    )
    return exploded.select(
        *labels, F.get(year_numbers(year_columns(wide)), "position").alias("yr"), value
    )


def to_vectors(
    df: DataFrame, labels: Sequence[str], years: Sequence[int], value: str
) -> DataFrame:
    """Return one row per series with its sums in the array ``series``, in ``years`` order. Missing years are 0."""
    wide = to_wide(df, labels, years, value).fillna(0.0)
    return wide.select(*labels, year_array(wide).alias("series"))


def explode_values(
    df: DataFrame, column: str, values: Sequence[Any], data_type: str = "string"
) -> DataFrame:
    """Explode a short, fixed list of values into a new column, repeating each row once per value."""
    return df.withColumn(
        column, F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))
    )


def sliced_cross_join(left: DataFrame, key: str, right: DataFrame) -> DataFrame:
    """Cross join two DataFrames, for cases where the full Cartesian product is intended.

    ``left`` is hash-bucketed by ``key`` and ``right`` is replicated to every bucket, so neither side is collected.
    """
    n_buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = left.withColumn("slice", F.pmod(F.hash(key), F.lit(n_buckets)))
    replicated = right.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return bucketed.join(replicated, "slice").drop("slice")


def _pivot_year_maps(
    df: DataFrame, labels: Sequence[str], years: Sequence[int], value: str
) -> DataFrame:
    """Build ``year_maps`` with one sum per year. Long year lists are pre-aggregated in blocks to bound per-row cost."""
    width = min(len(years), _BLOCK_YEARS)
    position = F.nullifzero(F.array_position(year_numbers(years), F.col("yr"))) - 1
    df = df.withColumns(
        {
            "block": F.floor(position / width),
            "slot": position % width,
            value: nan_to_null(value),
        }
    )
    sums = [F.expr(f"sum(if(slot = {slot}, `{value}`, NULL))") for slot in range(width)]
    if len(years) > width:
        df = df.groupBy(*labels, "block").agg(F.array(*sums).alias("sums"))
        sums = [
            F.expr(f"sum(if(block = {i // width}, sums[{i % width}], NULL))")
            for i in range(len(years))
        ]
    return df.groupBy(*labels).agg(
        F.map_from_arrays(year_numbers(years), F.array(*sums)).alias("by_year")
    )
