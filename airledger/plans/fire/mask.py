"""Country mask processing: align the mask to the target grid, audit its coverage and fill unassigned cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import argmax_label
from airledger.functions.numbers import is_positive, total
from airledger.operators.grid import Grid
from airledger.operators.zones import (
    align_mask,
    find_nearest_country,
    unusable_mask_rows,
    with_country_share,
)
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.tables import read_table, write_table
from airledger.sources.workspace import run_folder

# A cell is fully covered if its weights sum to a value in this range.
FULL_COVERAGE_RANGE = (0.999, 1.001)


def load_mask_and_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Grid]:
    """Load the country mask and target grid from ``data_dir``."""
    return load(spark, data_dir, "country_mask"), Grid.from_template(
        load(spark, data_dir, "grid_template")
    )


def publish_aligned_mask(mask: DataFrame, grid: Grid, output: str) -> DataFrame:
    """Publish and return the aligned ``mask``, writing off-grid rows and rows without weight to ``quarantine``."""
    run_concurrently(
        grid.spark,
        lambda: write_table(
            with_country_share(align_mask(mask, grid)), f"{output}/mask"
        ),
        lambda: write_table(unusable_mask_rows(mask, grid), f"{output}/quarantine"),
    )
    return read_table(grid.spark, f"{output}/mask")


def compute_mask_coverage(mask: DataFrame, grid: Grid) -> DataFrame:
    """Sum the positive country weights and classify coverage for every grid cell and off-grid mask coordinate."""
    cells = grid.with_coordinates(grid.cells()).select(
        "lat", "lon", F.lit(True).alias("on_grid")
    )
    positive_weight = F.when(is_positive("weight"), F.col("weight"))
    coverage = (
        mask.unionByName(cells, allowMissingColumns=True)
        .groupBy("lat", "lon")
        .agg(
            F.count("on_grid").alias("n_grid_cells"),
            F.count(positive_weight).alias("n_countries"),
            total(positive_weight).alias("weight_sum"),
            argmax_label("iso", positive_weight).alias("main_iso"),
        )
    )
    lower_bound, upper_bound = FULL_COVERAGE_RANGE
    status = (
        F.when(F.col("n_grid_cells") == 0, "off_grid")
        .when(F.col("n_countries") == 0, "empty")
        .when(F.col("weight_sum") > upper_bound, "over")
        .when(F.col("weight_sum") < lower_bound, "partial")
        .otherwise("full")
    )
    return coverage.select(
        "lat", "lon", status.alias("status"), "n_countries", "weight_sum", "main_iso"
    )


def fill_mask_from_nearest(mask: DataFrame, grid: Grid) -> DataFrame:
    """Return every grid cell with the country of the nearest covered cell and the distance to it in grid steps."""
    return grid.with_coordinates(
        find_nearest_country(align_mask(mask, grid), grid)
    ).select("lat", "lon", "iso", "n_steps")


def load_country_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each country's area in each cell of the target grid.

    Returns ``iso``, the indices ``ty, tx``, the original ``weight``, the covered ``area_m2`` and its
    ``country_share``.
    """
    return publish_aligned_mask(
        *load_mask_and_grid(spark, data_dir), run_folder(spark, "country-mask")
    )


def audit_mask_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mask coverage and number of countries for each target cell.

    National totals undercount fires in ``empty`` or ``partial`` cells and overcount fires in ``over`` cells.
    ``off_grid`` rows are never used.
    """
    return compute_mask_coverage(*load_mask_and_grid(spark, data_dir))


def assign_unmasked_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a country to every target cell, so that coastal fires outside the mask aren't dropped.

    Returns ``lat, lon, iso`` and ``n_steps``, the distance to the nearest covered cell (0 if already covered).
    """
    return fill_mask_from_nearest(*load_mask_and_grid(spark, data_dir))
