"""Build cell tables on the fire grid and regrid them to the target grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import look_up
from airledger.functions.numbers import is_nonzero_or_missing
from airledger.functions.periods import month_start, year_from_filename
from airledger.operators.bounded import broadcast_if_few_rows, distinct_values
from airledger.operators.grid import SPHERE, Earth, Grid
from airledger.operators.partitions import repartition_by_keys, repartition_within_years
from airledger.operators.regrid import Bilinear, with_overlaps
from airledger.operators.strips import attach_layer, split_by_fire_type, split_by_shares
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.raster_chunks import decode_chunks
from airledger.sources.rasters import (
    BURNED_FRACTION,
    CARBON,
    DRY_MATTER,
    PLANT_GROWTH,
    RasterArchive,
)
from airledger.sources.tables import read_table, replace_partitions
from airledger.sources.workspace import run_folder
from airledger.vocabulary import FIRE_TYPES, RASTER_UNITS


def load_source_and_target_grids(
    archive: RasterArchive, template: DataFrame, earth: Earth = SPHERE
) -> list[Grid]:
    """Load the source grid from the archive and the target grid from the template concurrently."""
    return run_concurrently(
        template.sparkSession,
        lambda: archive.grid,
        lambda: Grid.from_template(template, earth),
    )


def regridded_dry_matter(
    archive: RasterArchive, bilinear: Bilinear, years_apart: bool = False
) -> DataFrame:
    """Return monthly dry matter on the target grid: ``yr, month, fire_type, ty, tx, amount`` in kg per square metre.

    Strips are shuffled once, by year and target row. Applying shares, interpolating and any later sum over months
    all reuse that partitioning, and years with heavy burning are spread across rows to limit skew. Set ``years_apart``
    for output partitioned by year: each partition then holds a single year, and ``part`` holds the partition number.
    """
    strips = bilinear.assign_rows(archive.dry_matter_strips())
    group_cols = ["yr", "month", "fire_type"]
    if years_apart:
        strips = repartition_within_years(strips, "month", bilinear.target.y)
        group_cols = [*group_cols, "part"]
    else:
        strips = repartition_by_keys(
            strips,
            "yr",
            bilinear.target.y,
            n_rows=bilinear.count_assigned(archive.dry_matter_counts()),
        )
    return bilinear.combine(split_by_fire_type(strips, FIRE_TYPES), group_cols)


def write_monthly_grid(archive: RasterArchive, path: str) -> None:
    """Write all emissions variables as monthly cells by fire type, overwriting only the archive's year partitions.

    Strips are shuffled once into bounded partitions within each year, and cells are written from those partitions.
    """
    strips = archive.variable_strips()
    datasets = RasterArchive(
        archive.strips.dropDuplicates(["file_path", "dataset"]), archive.folder
    ).variable_strips()
    fire_types = datasets.groupBy("yr", "month", "var_name").agg(
        F.collect_set("fire_type").alias("fire_types")
    )
    type_lookup, years = run_concurrently(
        strips.sparkSession,
        lambda: broadcast_if_few_rows(fire_types),
        lambda: archive.years,
    )
    cells = split_by_shares(
        repartition_within_years(strips, "month", "iy", "ix0"), type_lookup
    )
    unit = look_up("var_name", RASTER_UNITS).alias("unit")
    monthly_cells = cells.select(
        month_start(), "var_name", "fire_type", "iy", "ix", "amount", unit, "yr"
    )
    replace_partitions(monthly_cells, path, ["yr"], years)


def conservative_mass(archive: RasterArchive, source: Grid, target: Grid) -> DataFrame:
    """Compute yearly burned mass per target cell, weighting each source cell by its overlap area."""
    cells = (
        with_overlaps(archive.yearly_dry_matter(), source, target)
        .groupBy("yr", target.y, target.x)
        .agg(
            F.sum(F.col("dm") * F.col("shared_m2")).alias("dm_kg"),
            F.count_if(F.col("dm") > 0).alias("n_sources"),
        )
        .where(F.col("dm_kg") > 0)
    )
    return target.with_coordinates(cells).select(
        "yr", "lat", "lon", "dm_kg", "n_sources"
    )


def merge_cell_variables(archive: RasterArchive, chunks: DataFrame) -> DataFrame:
    """Return monthly cells with nonzero or missing dry matter, carbon or burned area, adding NPP and coordinates.

    Burned area is null for files that lack it. Net primary production (NPP) is null where no valid chunk provides it.
    """
    burned_area_files = (
        archive.strips.where(F.col("dataset").startswith("burned_area/"))
        .select("file_path")
        .distinct()
    )
    grid, burned_area_years = run_concurrently(
        chunks.sparkSession,
        lambda: archive.grid,
        lambda: distinct_values(
            burned_area_files.select(year_from_filename("file_path").alias("yr")), "yr"
        ),
    )
    cells = (
        archive.cells_with_area(
            {"dm": DRY_MATTER, "carbon": CARBON, "burned_fraction": BURNED_FRACTION}
        )
        .where(
            is_nonzero_or_missing("dm")
            | is_nonzero_or_missing("carbon")
            | is_nonzero_or_missing("burned_fraction")
        )
        .withColumn(
            "burned_fraction",
            F.when(F.col("yr").isin(burned_area_years), F.col("burned_fraction")),
        )
    )
    decoded = decode_chunks(
        chunks.where(F.col("file_path").isin(list(archive.files.values())))
    )
    npp_strips = RasterArchive(
        decoded.where(F.isnull("reason")), archive.folder
    ).monthly_strips({"npp": PLANT_GROWTH})
    return grid.with_coordinates(
        attach_layer(cells, npp_strips.drop("layer"), "npp")
    ).select(
        month_start(),
        "iy",
        "ix",
        "lat",
        "lon",
        "area_m2",
        "dm",
        "carbon",
        "burned_fraction",
        "npp",
    )


def assemble_monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the yearly files into one table of monthly cells, split by fire type and partitioned by year.

    Returns ``month_start, var_name, fire_type, iy, ix, amount, unit``. Zero-valued cells are omitted, missing cells
    have a null amount, and variables without shares get the fire type ``ALL``.
    """
    path = run_folder(spark, "monthly-grid")
    write_monthly_grid(RasterArchive.load(spark, data_dir), path)
    return read_table(spark, path).drop("yr")


def regrid_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid monthly dry matter by fire type to the template grid using bilinear interpolation.

    Returns ``amount`` in kg per square metre by ``month_start, fire_type, lat, lon``. The amount is null next to a
    missing source cell, and zero-valued cells are omitted.
    """
    archive = RasterArchive.load(spark, data_dir)
    bilinear = Bilinear(
        *load_source_and_target_grids(archive, load(spark, data_dir, "grid_template"))
    )
    cells = bilinear.target.with_coordinates(regridded_dry_matter(archive, bilinear))
    return cells.select(month_start(), "fire_type", "lat", "lon", "amount")


def regrid_conservative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid yearly burned mass to the template grid by area overlap, conserving total mass.

    Use this when totals matter more than point values. Returns ``dm_kg`` and the number of burning source cells,
    ``n_sources``, per ``yr, lat, lon``.
    """
    archive = RasterArchive.load(spark, data_dir)
    return conservative_mass(
        archive,
        *load_source_and_target_grids(archive, load(spark, data_dir, "grid_template"))
    )


def target_cell_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each template grid cell, assuming a spherical earth.

    Returns ``lat, lon, area_m2``, for converting amounts per square metre to masses.
    """
    grid = Grid.from_template(load(spark, data_dir, "grid_template"))
    return grid.with_area(grid.with_coordinates(grid.cells())).select(
        "lat", "lon", "area_m2"
    )


def merge_raster_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine dry matter, carbon, burned area and net primary production into one row per burning cell and month.

    Intended for cross-variable analysis. Includes each cell's coordinates and area.
    """
    return merge_cell_variables(
        RasterArchive.load(spark, data_dir), load(spark, data_dir, "raster_chunks")
    )
