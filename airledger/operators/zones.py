"""Zonal operations on country masks. Each mask row holds the fraction ``weight`` of a grid cell in country ``iso``.

Mask size scales with the grid, so masks never get a broadcast hint. Joins to cell tables use the cell indices as the
join key, which cannot be skewed, and partial aggregation handles large countries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.labels import argmax_label
from airledger.functions.numbers import is_known, is_positive
from airledger.operators.bounded import broadcast_if_few_rows
from airledger.operators.grid import Grid


def align_mask(mask: DataFrame, grid: Grid) -> DataFrame:
    """Return the positive-weight mask rows that lie exactly on the grid, with cell indices and weighted area."""
    aligned = grid.with_indices(mask.where(is_positive("weight"))).where(
        _is_on_grid(grid)
    )
    weighted_area = (F.col("weight") * F.col("area_m2")).alias("area_m2")
    return grid.with_area(aligned).select(
        "iso", grid.y, grid.x, "weight", weighted_area
    )


def unusable_mask_rows(mask: DataFrame, grid: Grid) -> DataFrame:
    """Return the mask rows that are off the grid or have a missing weight, with a ``reason`` column."""
    reason = (
        F.when(~_is_on_grid(grid), "off_grid")
        .when(~is_known("weight"), "missing_weight")
        .alias("reason")
    )
    return (
        grid.with_indices(mask)
        .select(*mask.columns, reason)
        .where(F.isnotnull("reason"))
    )


def with_country_share(zones: DataFrame) -> DataFrame:
    """Add ``country_share``, each row's fraction of its country's total area, to an aligned mask."""
    country_areas = broadcast_if_few_rows(
        zones.groupBy("iso").agg(F.sum("area_m2").alias("country_m2"))
    )
    share = F.try_divide("area_m2", "country_m2").alias("country_share")
    return zones.join(country_areas, "iso").select(*zones.columns, share)


def zonal_sum(
    cells: DataFrame, zones: DataFrame, grid: Grid, group_cols: Sequence[str]
) -> DataFrame:
    """Integrate ``amount`` (per square metre) over each country of an aligned mask, grouped by ``group_cols``.

    Returns ``iso``, the grouping columns, the area-weighted sum ``total`` and ``n_cells``, the number of cells with a
    positive contribution. Null amounts are ignored.
    """
    contribution = F.col("amount") * F.col("area_m2")
    return (
        cells.where(F.isnotnull("amount"))
        .join(zones, [grid.y, grid.x])
        .groupBy("iso", *group_cols)
        .agg(
            F.sum(contribution).alias("total"),
            F.count_if(contribution > 0).alias("n_cells"),
        )
    )


def find_nearest_country(zones: DataFrame, grid: Grid) -> DataFrame:
    """For each grid cell, return the dominant country ``iso`` of the nearest mask cell and its distance ``n_steps``.

    Uses Manhattan distance, which is separable, so the search runs along rows first and then along columns. This
    takes two passes regardless of the size of the gaps in the mask. Ties are broken by the smallest ISO code.
    """
    cell_weights = zones.select(grid.y, grid.x, "iso", "weight").unionByName(
        grid.cells(), allowMissingColumns=True
    )
    dominant_countries = (
        cell_weights.repartition(grid.y)
        .groupBy(grid.y, grid.x)
        .agg(argmax_label("iso", F.col("weight")).alias("iso"))
        .withColumn("n_steps", F.when(F.isnotnull("iso"), 0))
    )
    return _nearest_along_axis(
        _nearest_along_axis(dominant_countries, grid.y, grid.x), grid.x, grid.y
    )


def _nearest_along_axis(
    cells: DataFrame, partition_col: str, order_col: str
) -> DataFrame:
    def find_nearest_preceding(position: Column) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(position)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        candidate = F.when(
            F.isnotnull("iso"),
            F.struct((F.col("n_steps") - position).alias("cost"), "iso"),
        )
        best = F.min(candidate).over(window)
        return F.when(
            best.isNotNull(),
            F.struct(
                (best["cost"] + position).alias("n_steps"), best["iso"].alias("iso")
            ),
        )

    nearest = F.least(
        find_nearest_preceding(F.col(order_col)),
        find_nearest_preceding(-F.col(order_col)),
    )
    return cells.withColumn("nearest", nearest).select(
        partition_col, order_col, "nearest.iso", "nearest.n_steps"
    )


def _is_on_grid(grid: Grid) -> Column:
    return F.isnotnull(grid.y) & F.isnotnull(grid.x)
