"""Sensitivity of country totals to the earth model, the regridding method and gaps in the country mask."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import is_nonzero_or_missing, or_zero, sum_if
from airledger.operators.aggregate import scale, sum_by
from airledger.operators.grid import SPHERE, WGS84
from airledger.operators.regrid import with_overlaps
from airledger.operators.zones import align_mask, find_nearest_country
from airledger.plans.fire.countries import CountryFires
from airledger.plans.fire.gridding import regridded_dry_matter
from airledger.sources.rasters import DRY_MATTER, RasterArchive

# A cell is treated as fully covered if its weights sum to within this tolerance of 1.
GAP_TOLERANCE = 1e-9


def stored_area_ratios(archive: RasterArchive) -> DataFrame:
    """Return each source cell's stored area and the ratios of its spherical and ellipsoidal areas to that value."""
    cells = archive.grid.with_coordinates(
        archive.cell_area().withColumnRenamed("area_m2", "stored_m2")
    )
    for ratio_col, earth in (("sphere_ratio", SPHERE), ("ellipsoid_ratio", WGS84)):
        computed_areas = replace(archive.grid, earth=earth).with_area(cells)
        cells = computed_areas.withColumn(
            ratio_col, F.try_divide("area_m2", "stored_m2")
        ).drop("area_m2")
    return cells.select(
        "iy", "ix", "lat", "lon", "stored_m2", "sphere_ratio", "ellipsoid_ratio"
    )


def totals_by_method(fires: CountryFires) -> DataFrame:
    """Return yearly unsplit dry matter per country under bilinear and conservative regridding, and their ratio."""
    archive = fires.archive
    grid = fires.bilinear.target
    monthly_cells = archive.monthly_cells({"amount": DRY_MATTER}).where(
        is_nonzero_or_missing("amount")
    )
    interpolated = grid.with_area(fires.bilinear.apply(monthly_cells, ["yr", "month"]))
    overlaps = with_overlaps(archive.yearly_dry_matter(), fires.bilinear.source, grid)
    keys = ["yr", grid.y, grid.x]
    bilinear_df = interpolated.select(
        *keys, (F.col("amount") * F.col("area_m2")).alias("bilinear_kg")
    )
    conservative_df = overlaps.select(
        *keys, (F.col("dm") * F.col("shared_m2")).alias("conservative_kg")
    )
    masses = bilinear_df.unionByName(conservative_df, allowMissingColumns=True)
    mass_cols = ["bilinear_kg", "conservative_kg"]
    country_cells = sum_by(masses, keys, mass_cols).join(
        align_mask(fires.mask, grid), [grid.y, grid.x]
    )
    totals = sum_by(
        scale(country_cells, F.col("weight"), mass_cols), ["iso", "yr"], mass_cols
    )
    return totals.withColumnRenamed("iso", "country").withColumn(
        "ratio", F.try_divide(*mass_cols)
    )


def unclaimed_mass(fires: CountryFires) -> DataFrame:
    """Return the yearly dry matter that the mask leaves unattributed, grouped by nearest country.

    ``partial_kg`` comes from the gaps in partially covered cells, and ``unmasked_kg`` from cells outside the mask.
    """
    grid = fires.bilinear.target
    cell_keys = [grid.y, grid.x]
    zones = align_mask(fires.mask, grid)
    gaps = (
        find_nearest_country(zones, grid)
        .join(sum_by(zones, cell_keys, ["weight"]), cell_keys, "left")
        .withColumn("gap", 1 - or_zero("weight"))
        .where((F.col("gap") > GAP_TOLERANCE) & F.isnotnull("iso"))
    )
    burned = sum_by(
        regridded_dry_matter(fires.archive, fires.bilinear).where(F.col("amount") > 0),
        ["yr", *cell_keys],
    )
    gap_mass = F.col("amount") * F.col("area_m2") * F.col("gap")
    return (
        burned.join(grid.with_area(gaps), cell_keys)
        .groupBy(F.col("iso").alias("country"), "yr")
        .agg(
            sum_if(F.col("n_steps") == 0, gap_mass).alias("partial_kg"),
            sum_if(F.col("n_steps") > 0, gap_mass).alias("unmasked_kg"),
            F.max("n_steps").alias("farthest_steps"),
        )
    )


def audit_stored_cell_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cell areas stored in the fire files with areas computed on a sphere and on the WGS84 ellipsoid.

    Returns ``stored_m2``, ``sphere_ratio`` and ``ellipsoid_ratio`` per source cell. The ratio closer to 1 identifies
    the earth model used to produce the files.
    """
    return stored_area_ratios(RasterArchive.load(spark, data_dir))


def compare_regrid_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how bilinear interpolation, which doesn't conserve mass, affects each country's yearly dry matter.

    Returns ``bilinear_kg``, ``conservative_kg`` and their ``ratio`` per ``country`` and ``yr``. The methods differ
    most for small countries.
    """
    return totals_by_method(CountryFires.load(spark, data_dir))


def recover_unclaimed_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dry matter each country would gain if gaps in the mask were assigned to the nearest country.

    Returns ``partial_kg`` and ``unmasked_kg`` per ``country`` and ``yr``; ``farthest_steps`` is the maximum
    assignment distance in grid cells.
    """
    return unclaimed_mass(CountryFires.load(spark, data_dir))
