"""Gridded products: flux maps for atmospheric models, latitude bands and overview maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import relabel
from airledger.functions.periods import month_start, seconds_in_month
from airledger.operators.aggregate import scale, sum_by
from airledger.operators.bounded import broadcast_if_small
from airledger.operators.regrid import Bilinear
from airledger.operators.reshape import explode_values
from airledger.operators.strips import partition_by_tile, split_by_fire_type
from airledger.plans.fire.factors import EmissionFactors
from airledger.plans.fire.gridding import (
    load_source_and_target_grids,
    regridded_dry_matter,
)
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.rasters import RasterArchive
from airledger.sources.tables import read_table, write_table
from airledger.sources.workspace import run_folder
from airledger.vocabulary import BURNING_SECTORS, FIRE_TYPES

BLOCK_SIZES = (2, 4, 8, 16, 32)


def write_flux_maps(
    archive: RasterArchive, regridder: Bilinear, factors: EmissionFactors, path: str
) -> None:
    """Write monthly fluxes in kg/m²/s by burning sector, partitioned by species and year.

    Only the strips are shuffled, into size-bounded partitions within each year. Species stay in wide format during
    aggregation and are unpivoted just before the write.
    """
    grid = regridder.target
    species = list(factors.species)
    dry_matter = regridded_dry_matter(archive, regridder, years_apart=True).where(
        F.col("amount") > 0
    )
    emissions = scale(
        dry_matter.join(broadcast_if_small(factors.by_fire_type()), "fire_type"),
        F.col("amount"),
        species,
    )
    by_sector = sum_by(
        emissions.withColumn("sector", relabel("fire_type", BURNING_SECTORS)),
        ["yr", "part", "month", "sector", grid.y, grid.x],
        species,
    )
    with_coords = grid.with_coordinates(by_sector).withColumn(
        "month_start", month_start()
    )
    masses = with_coords.unpivot(
        ["sector", "month_start", "lat", "lon", "yr"], species, "em", "kg_per_m2"
    )
    flux = (F.col("kg_per_m2") / seconds_in_month("month_start")).alias("flux")
    write_table(
        masses.select("em", "sector", "month_start", "lat", "lon", flux, "yr"),
        path,
        ["em", "yr"],
    )


def emissions_by_latitude(
    archive: RasterArchive, factors: EmissionFactors, band_degrees: int = 5
) -> DataFrame:
    """Compute yearly emissions in Mt by species, latitude band and fire type, using the stored source cell areas."""
    band = (
        (F.floor(F.col("lat") / band_degrees) * band_degrees)
        .cast("int")
        .alias("band_south")
    )
    masses = (
        archive.with_area(
            split_by_fire_type(
                partition_by_tile(archive.dry_matter_strips()), FIRE_TYPES
            ).where(F.col("amount") > 0)
        )
        .join(archive.grid.rows(), "iy")
        .groupBy("yr", band, "fire_type")
        .agg(F.sum(F.col("amount") * F.col("area_m2")).alias("dm_kg"))
    )
    emissions = factors.apply(masses, ["dm_kg"], "Mt")
    return emissions.select(
        "yr", "band_south", "fire_type", "em", F.col("dm_kg").alias("amount_mt")
    )


def overview_maps(
    archive: RasterArchive, block_sizes: Sequence[int] = BLOCK_SIZES
) -> DataFrame:
    """Aggregate yearly burned mass into square blocks of each size, as a total and per m² of the whole block."""
    block_keys = ["block_size", "block_y", "block_x"]

    def assign_blocks(cells: DataFrame) -> DataFrame:
        indices = {
            f"block_{axis}": F.floor(F.col(f"i{axis}") / F.col("block_size")).cast(
                "int"
            )
            for axis in "yx"
        }
        return explode_values(cells, "block_size", block_sizes, "int").withColumns(
            indices
        )

    masses = sum_by(
        assign_blocks(archive.yearly_mass()), [*block_keys, "yr"], ["dm_kg"]
    ).where(F.col("dm_kg") > 0)
    areas = sum_by(assign_blocks(archive.cell_area()), block_keys, ["area_m2"])
    density = F.try_divide("dm_kg", "area_m2").alias("dm_per_m2")
    return masses.join(areas, block_keys).select(
        "block_size", "yr", "block_y", "block_x", "dm_kg", density
    )


def gridded_species_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly emission flux maps on the template grid for each species and burning sector.

    Returns ``flux`` in kg/m²/s by ``em, sector, month_start, lat, lon``, the format atmospheric models expect.
    NOx is expressed as NO.
    """
    archive = RasterArchive.load(spark, data_dir)
    template = load(spark, data_dir, "grid_template")
    grids, factors = run_concurrently(
        spark,
        lambda: load_source_and_target_grids(archive, template),
        lambda: EmissionFactors.load(spark, data_dir),
    )
    path = run_folder(spark, "flux-maps")
    write_flux_maps(archive, Bilinear(*grids), factors, path)
    return read_table(spark, path).drop("yr")


def native_grid_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fire emissions by five-degree latitude band, without regridding or masking.

    This is an independent check on the country totals, since it also includes fires outside the country mask.
    Returns ``amount_mt`` per ``yr, band_south, fire_type, em``.
    """
    return emissions_by_latitude(
        RasterArchive.load(spark, data_dir), EmissionFactors.load(spark, data_dir)
    )


def coarsen_fire_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overview maps of yearly burned mass at five resolutions, preserving the totals at each one.

    Returns ``dm_kg`` and ``dm_per_m2`` per ``block_size, yr, block_y, block_x``, for plotting maps without reading
    every cell.
    """
    return overview_maps(RasterArchive.load(spark, data_dir))
