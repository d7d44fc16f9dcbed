"""Data quality checks for the fire rasters and mass reconciliation for the fire job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import nan_to_null, or_zero, total, sum_if
from airledger.functions.periods import month_start
from airledger.operators.aggregate import sum_by
from airledger.operators.partitions import repartition_by_keys
from airledger.operators.reshape import explode_values
from airledger.operators.strips import pair_with_shares
from airledger.operators.zones import align_mask
from airledger.plans.fire.countries import CountryFires
from airledger.plans.fire.factors import DRY_MATTER_LINE, species_factor
from airledger.plans.fire.gridding import regridded_dry_matter
from airledger.sources.factor_file import parse_factors
from airledger.sources.inputs import load
from airledger.sources.rasters import (
    CARBON,
    DRY_MATTER,
    DRY_MATTER_SHARES,
    RasterArchive,
)
from airledger.vocabulary import FIRE_TYPES

# A cell's fire-type shares are valid if their sum is within this range.
VALID_SHARE_SUM_RANGE = (0.999, 1.001)
CARBON_LINE = "C"
GRAMS_PER_KG = 1000


def raster_profiles(strips: DataFrame) -> DataFrame:
    """Return the stored, missing and zero value counts, min, max and sum of absolute values per file and dataset."""
    value = nan_to_null("element")
    return (
        strips.select(
            "file_path",
            "dataset",
            F.posexplode_outer("vals").alias("position", "element"),
        )
        .groupBy("file_path", "dataset")
        .agg(
            F.count("position").alias("n_values"),
            (F.count("position") - F.count(value)).alias("n_missing"),
            F.count_if(value == 0).alias("n_zero"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(F.abs(value)).alias("abs_total"),
        )
    )


def find_invalid_shares(archive: RasterArchive) -> DataFrame:
    """Return burning cells whose shares are missing, all 0 or don't sum to 1, for each variable split by fire type."""
    strip_keys = ["yr", "month", "var_name", "iy", "ix0"]
    strips = repartition_by_keys(archive.variable_strips(), *strip_keys)
    cell_shares = pair_with_shares(strips).where(
        F.isnotnull("fire_type") & (F.col("value") > 0)
    )
    # Include the strip keys in the grouping to reuse the existing partitioning and avoid another shuffle.
    cells = cell_shares.groupBy(*strip_keys, "ix").agg(
        F.max("value").alias("amount"),
        total("share").alias("share_sum"),
        F.count_if(F.isnull("share")).cast("int").alias("n_missing"),
    )
    min_sum, max_sum = VALID_SHARE_SUM_RANGE
    problem = (
        F.when(F.col("n_missing") > 0, "missing")
        .when(F.col("share_sum") == 0, "none")
        .when(F.col("share_sum") < min_sum, "under")
        .when(F.col("share_sum") > max_sum, "over")
        .alias("problem")
    )
    checked_cells = cells.select(
        month_start(),
        "var_name",
        "iy",
        "ix",
        problem,
        "amount",
        "share_sum",
        "n_missing",
    )
    return checked_cells.where(F.isnotnull("problem"))


def mass_by_stage(fires: CountryFires) -> DataFrame:
    """Return yearly dry matter in kg per stage: source, split by fire type, regridded and attributed to countries."""
    archive = fires.archive
    grid = fires.bilinear.target
    cells = archive.cells_with_area({"dm": DRY_MATTER, **DRY_MATTER_SHARES}).where(
        F.col("dm") != 0
    )
    mass = F.col("dm") * F.col("area_m2")
    share_sum = sum(map(or_zero, FIRE_TYPES))
    source_totals = cells.groupBy("yr").agg(
        total(mass).alias("source_kg"), total(mass * share_sum).alias("split_kg")
    )

    # Add the full grid as an extra zone with a null ISO code to compute regridded and attributed totals in one pass.
    zones = align_mask(fires.mask, grid).unionByName(
        grid.with_area(grid.cells()), allowMissingColumns=True
    )
    # Collect months and fire types into an array so the mask join processes one row per cell and year.
    regridded = regridded_dry_matter(archive, fires.bilinear).where(
        F.isnotnull("amount")
    )
    monthly_amounts = F.collect_list(F.struct("month", "fire_type", "amount")).alias(
        "months"
    )
    target_totals = (
        regridded.groupBy("yr", grid.y, grid.x)
        .agg(monthly_amounts)
        .join(zones, [grid.y, grid.x])
        .select("iso", "yr", "area_m2", F.inline("months"))
        .groupBy("iso", "yr", "month", "fire_type")
        .agg(F.sum(F.col("amount") * F.col("area_m2")).alias("total"))
        .groupBy("yr")
        .agg(
            sum_if(F.isnull("iso"), "total").alias("regridded_kg"),
            sum_if(F.isnotnull("iso") & (F.col("total") > 0), "total").alias(
                "attributed_kg"
            ),
        )
    )

    all_years = explode_values(
        grid.spark.range(1, numPartitions=1).select(), "yr", archive.years, "int"
    )
    stage_totals = all_years.unionByName(source_totals, True).unionByName(
        target_totals, True
    )
    return sum_by(
        stage_totals, ["yr"], ["source_kg", "split_kg", "regridded_kg", "attributed_kg"]
    )


def carbon_consistency(
    archive: RasterArchive, factors: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare monthly stored carbon with carbon derived from dry matter, shares and factors, skipping incomplete cells.

    ``n_off`` counts the cells where the two differ by more than ``tolerance`` times the stored value.
    """
    carbon_content = F.try_divide(
        species_factor(CARBON_LINE), species_factor(DRY_MATTER_LINE)
    ).alias("content")
    content_by_type = factors.groupBy("fire_type").agg(carbon_content)
    pivoted_content = content_by_type.agg(
        F.struct(
            *(
                F.max(F.when(F.col("fire_type") == name, F.col("content"))).alias(name)
                for name in FIRE_TYPES
            )
        )
    )
    weighted_content = sum(F.col(name) * F.col("contents")[name] for name in FIRE_TYPES)
    cells = (
        archive.cells_with_area(
            {"dm": DRY_MATTER, "stored": CARBON, **DRY_MATTER_SHARES}
        )
        .where(F.col("dm") > 0)
        .dropna(subset=["stored", *FIRE_TYPES])
        .withColumn("contents", pivoted_content.scalar())
        .select(
            "yr",
            "month",
            "area_m2",
            "stored",
            (GRAMS_PER_KG * F.col("dm") * weighted_content).alias("implied"),
        )
    )
    stored = F.col("stored")
    implied = F.col("implied")
    return cells.groupBy(month_start()).agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.abs(stored - implied) > tolerance * stored).alias("n_off"),
        (F.sum(stored * F.col("area_m2")) / GRAMS_PER_KG).alias("stored_kg"),
        (F.sum(implied * F.col("area_m2")) / GRAMS_PER_KG).alias("implied_kg"),
    )


def profile_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every raster in the fire files.

    Useful for detecting truncated, empty or rescaled rasters. Only stored elements are counted.
    """
    return raster_profiles(load(spark, data_dir, "fire_rasters"))


def audit_fire_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report burning cells whose fire-type shares are missing or don't sum to 1.

    Shares are not normalized before splitting, so these cells lose or gain mass. Returns each cell's ``problem``,
    unsplit ``amount`` and ``share_sum``.
    """
    return find_invalid_shares(RasterArchive.load(spark, data_dir))


def audit_fire_mass_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly burned mass across the stages of the fire job to show where it is lost or gained.

    A change from ``source_kg`` to ``split_kg`` is caused by the shares, from ``split_kg`` to ``regridded_kg`` by
    interpolation, and from ``regridded_kg`` to ``attributed_kg`` by the mask.
    """
    return mass_by_stage(CountryFires.load(spark, data_dir))


def audit_carbon_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the carbon rasters with carbon derived from the dry matter rasters and emission factors.

    A month with a high ``n_off``, or a large difference between ``stored_kg`` and ``implied_kg``, suggests a version
    mismatch between the fire files and the factors.
    """
    factors = parse_factors(
        load(spark, data_dir, "factor_lines"), [DRY_MATTER_LINE, CARBON_LINE]
    )
    return carbon_consistency(RasterArchive.load(spark, data_dir), factors)
