"""Grouped sums and per-group row selection.

The sum functions take a list of value columns, so they support both long tables (a single ``amount``) and wide tables
(one column per year). Every operator reduces its input map-side before the shuffle, so skewed groups cost no more
than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null
from airledger.vocabulary import WORLD

AMOUNT = ("amount",)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str] = AMOUNT,
    empty_is_zero: bool = True,
    **aggs: Column,
) -> DataFrame:
    """Group by ``keys``, sum ``value_cols`` and compute any additional named aggregates in ``aggs``.

    Nulls and NaNs are skipped. A group with no other values sums to 0, or to null if ``empty_is_zero`` is false.
    """
    if not value_cols and not aggs:
        return df.select(*keys).distinct()
    default_sql = "0" if empty_is_zero else "NULL"
    sums = (
        F.expr(f"coalesce(sum(nanvl(`{name}`, NULL)), {default_sql}) AS `{name}`")
        for name in value_cols
    )
    return df.groupBy(*keys).agg(
        *sums, *(aggregate.alias(name) for name, aggregate in aggs.items())
    )


def duplicate_for_world(df: DataFrame) -> DataFrame:
    """Emit each row for both its ``country`` and World. Fail on existing World rows to prevent double counting."""
    return df.withColumn(
        "country",
        F.explode(F.array(_fail_on_world_row(F.col("country")), F.lit(WORLD))),
    )


def sum_with_world(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str] = AMOUNT,
    empty_is_zero: bool = True,
    partitioned: bool = False,
) -> DataFrame:
    """Apply ``sum_by`` and compute World totals in the same shuffle. ``keys`` must include ``country``.

    Set ``partitioned`` if the input is already partitioned by a subset of the keys. It is then scanned twice, and
    only the World sums are shuffled.
    """
    if not partitioned:
        return sum_by(duplicate_for_world(df), keys, value_cols, empty_is_zero)
    world_df = df.withColumn("country", _fail_on_world_row(F.lit(WORLD)))
    return sum_by(df, keys, value_cols, empty_is_zero).union(
        sum_by(world_df, keys, value_cols, empty_is_zero)
    )


def append_world_totals(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = AMOUNT
) -> DataFrame:
    """Keep every national row and append a World total for each group whose keys are all non-null.

    Existing World rows are dropped, so the operation is idempotent. The national rows aren't shuffled.
    """
    national_df = df.where(~F.col("country").eqNullSafe(WORLD)).withColumns(
        {name: nan_to_null(name) for name in value_cols}
    )
    world_df = sum_by(
        national_df.dropna(subset=list(keys)), keys, value_cols
    ).withColumn("country", F.lit(WORLD))
    return national_df.unionByName(world_df)


def scale(
    df: DataFrame, factor: Column | float, value_cols: Sequence[str] = AMOUNT
) -> DataFrame:
    """Multiply the value columns by ``factor``."""
    exprs = (
        f"`{name}` * scale_factor AS `{name}`" if name in value_cols else f"`{name}`"
        for name in df.columns
    )
    return df.withColumn("scale_factor", F.lit(factor)).selectExpr(*exprs)


def latest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with any per-key aggregates in ``aggs``."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *other_cols)).alias("latest")
    aggregated_df = df.groupBy(*keys).agg(
        latest, *(aggregate.alias(name) for name, aggregate in aggs.items())
    )
    return aggregated_df.select(*keys, "latest.*", *aggs).select(*df.columns, *aggs)


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_no``.

    Spark applies the limit both before and after the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def _fail_on_world_row(value: Column) -> Column:
    return F.when(
        F.col("country") == WORLD, F.raise_error(f"the input already has {WORLD} rows")
    ).otherwise(value)
