"""Country-level totals of burned dry matter and fire emissions by species."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import relabel
from airledger.functions.periods import month_start
from airledger.functions.units import mass_factor
from airledger.operators.aggregate import sum_by
from airledger.operators.bounded import broadcast_if_small
from airledger.operators.grid import SPHERE, Earth
from airledger.operators.regrid import Bilinear
from airledger.operators.reshape import (
    explode_values,
    select_wide,
    to_long,
    to_wide,
    year_columns,
)
from airledger.operators.zones import align_mask, unusable_mask_rows, zonal_sum
from airledger.plans.fire.factors import EmissionFactors
from airledger.plans.fire.gridding import (
    load_source_and_target_grids,
    regridded_dry_matter,
)
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.rasters import RAW_FOLDER, RasterArchive
from airledger.sources.wide_csv import read_wide_csv, write_wide_csv
from airledger.sources.workspace import run_folder
from airledger.vocabulary import FIRE_TYPES, SPECIES, VOC_AS_MASS

COUNTRY_TABLE = "fire_countries"
COUNTRY_LABELS = ("country", "fire_type", "em", "unit")


@dataclass(frozen=True)
class CountryFires:
    """An archive's dry matter, interpolated onto the grid of a country mask and summed by country."""

    archive: RasterArchive
    bilinear: Bilinear
    mask: DataFrame

    @classmethod
    def of(
        cls,
        archive: RasterArchive,
        template: DataFrame,
        mask: DataFrame,
        earth: Earth = SPHERE,
    ) -> "CountryFires":
        """Create an instance from an archive and a mask defined on the template grid."""
        archive = replace(archive, counted=True)
        return cls(
            archive,
            Bilinear(*load_source_and_target_grids(archive, template, earth)),
            mask,
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str = RAW_FOLDER,
        earth: Earth = SPHERE,
    ) -> "CountryFires":
        """Create an instance from the input tables in ``data_dir``."""
        archive = RasterArchive.load(spark, data_dir, folder)
        return cls.of(
            archive,
            load(spark, data_dir, "grid_template"),
            load(spark, data_dir, "country_mask"),
            earth,
        )

    def monthly(self) -> DataFrame:
        """Return the positive monthly totals as ``country, yr, month, fire_type, dm_kg, n_cells``."""
        totals = self._by_country(
            regridded_dry_matter(self.archive, self.bilinear),
            "yr",
            "month",
            "fire_type",
        )
        return totals.where(F.col("dm_kg") > 0)

    def yearly(self) -> DataFrame:
        """Return yearly totals as ``country, yr, fire_type, dm_kg``.

        Months are summed after interpolation, so a missing value drops one month of a cell rather than its whole
        year, and before the mask join, so the join only processes yearly rows.
        """
        grid = self.bilinear.target
        cells = sum_by(
            regridded_dry_matter(self.archive, self.bilinear),
            ["yr", "fire_type", grid.y, grid.x],
        )
        return self._by_country(cells, "yr", "fire_type").drop("n_cells")

    def emissions(
        self, factors: EmissionFactors, voc_unit: str = VOC_AS_MASS
    ) -> DataFrame:
        """Return a zero-filled wide table of yearly emissions in kt for every mask country, fire type and species."""
        keys = ["country", "fire_type"]
        all_keys = explode_values(
            self.mask.select(F.col("iso").alias("country")).distinct(),
            "fire_type",
            FIRE_TYPES,
        )
        yearly_totals = self.yearly().unionByName(all_keys, allowMissingColumns=True)
        dry_matter = to_wide(yearly_totals, keys, self.archive.years, "dm_kg").fillna(
            0.0
        )
        emissions_kt = factors.apply(
            dry_matter, year_columns(dry_matter), "kt", voc_unit
        )
        substance = relabel("em", {"BC": "C", "NMVOC": voc_unit.removeprefix("kg ")})
        return select_wide(
            emissions_kt.withColumn("unit", F.concat(F.lit("kt "), substance)),
            COUNTRY_LABELS,
        )

    def _by_country(self, cells: DataFrame, *group_cols: str) -> DataFrame:
        grid = self.bilinear.target
        totals = zonal_sum(cells, align_mask(self.mask, grid), grid, group_cols)
        return totals.withColumnsRenamed({"iso": "country", "total": "dm_kg"})


def load_fires_and_factors(
    spark: SparkSession,
    data_dir: str,
    folder: str = RAW_FOLDER,
    earth: Earth = SPHERE,
    species: Sequence[str] = SPECIES,
) -> tuple[CountryFires, EmissionFactors]:
    """Load the fire data and emission factors from ``data_dir`` concurrently."""
    fires, factors = run_concurrently(
        spark,
        lambda: CountryFires.load(spark, data_dir, folder, earth),
        lambda: EmissionFactors.load(spark, data_dir, species),
    )
    return fires, factors


def write_country_table(
    fires: CountryFires,
    factors: EmissionFactors,
    output: str,
    voc_unit: str = VOC_AS_MASS,
    **parameters,
) -> None:
    """Write emissions by country as a wide CSV, along with a report of unusable mask rows."""
    emissions = fires.emissions(factors, voc_unit)
    reports = {
        f"{output}/reports/unusable_mask_rows": unusable_mask_rows(
            fires.mask, fires.bilinear.target
        )
    }
    write_wide_csv(
        emissions,
        f"{output}/{COUNTRY_TABLE}",
        reports=reports,
        voc_unit=voc_unit,
        **parameters,
    )


def organic_compounds(fires: CountryFires, factors: EmissionFactors) -> DataFrame:
    """Return yearly emissions in kt of each NMVOC compound, by country."""
    yearly_totals = sum_by(fires.monthly(), ["country", "yr", "fire_type"], ["dm_kg"])
    amount_kt = F.sum(F.col("dm_kg") * F.col("factor")) * mass_factor("kg", "kt")
    return (
        yearly_totals.join(broadcast_if_small(factors.compounds()), "fire_type")
        .groupBy("country", "compound", "yr")
        .agg(amount_kt.alias("amount_kt"), F.max("n_listed").alias("n_listed"))
    )


def country_monthly_dry_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute burned dry matter in kg by country, month and fire type.

    Border cells are allocated to countries by mask weight. Returns ``dm_kg`` and the burning cell count ``n_cells``;
    months without fire are omitted.
    """
    monthly_totals = CountryFires.load(spark, data_dir).monthly()
    return monthly_totals.select(
        "country", month_start(), "fire_type", "dm_kg", "n_cells"
    )


def grid_to_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly emissions in kt by country, fire type and species to the intermediate file and read them back.

    Returns ``country, fire_type, em, unit, yr, amount`` for every country in the mask, with 0 where nothing burned.
    Countries are not merged and no World total is added.
    """
    output = run_folder(spark, "fire-countries")
    write_country_table(*load_fires_and_factors(spark, data_dir), output)
    return to_long(read_wide_csv(spark, f"{output}/{COUNTRY_TABLE}"))


def speciate_fire_voc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's NMVOC fire emissions into individual organic compounds.

    Chemistry models need per-compound emissions rather than the total. Summing ``amount_kt * n_listed`` over the
    compounds reproduces the NMVOC total from ``grid_to_country``.
    """
    return organic_compounds(*load_fires_and_factors(spark, data_dir))
