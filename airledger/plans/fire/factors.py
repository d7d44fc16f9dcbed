"""Emission factors per kg of dry matter, with the organic compounds lumped into NMVOC."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.functions.labels import strip_alias
from airledger.functions.numbers import total
from airledger.functions.units import mass_factor
from airledger.operators.aggregate import scale
from airledger.operators.bounded import broadcast_if_small
from airledger.session import run_concurrently
from airledger.sources.factor_file import (
    parse_factors,
    read_factor_file,
    write_factor_file,
)
from airledger.sources.inputs import load
from airledger.sources.tables import read_table, write_table
from airledger.sources.workspace import run_folder
from airledger.vocabulary import SPECIES, VOC_AS_MASS, VOC_UNITS

LUMPED_SPECIES = "NMVOC"
DRY_MATTER_LINE = "DM"


def check_voc_unit(voc_unit: str) -> None:
    """Raise ``InputError`` if the VOC unit is not supported."""
    if voc_unit not in VOC_UNITS:
        raise InputError(f"the VOC unit must be one of {VOC_UNITS}, not {voc_unit!r}")


def species_factor(species: str) -> Column:
    """Return an aggregate expression that selects the factor for ``species`` from one fire type's parsed factors."""
    return F.max(F.when(F.col("species") == species, F.col("factor")))


@dataclass(frozen=True)
class EmissionFactors:
    """Parsed emission factors and the species sheet that flags which compounds are included in NMVOC."""

    factors: DataFrame
    sheet: DataFrame
    species: Sequence[str] = SPECIES

    @classmethod
    def from_lines(
        cls, lines: DataFrame, sheet: DataFrame, species: Sequence[str] = SPECIES
    ) -> "EmissionFactors":
        """Parse factor file lines; raise if the header is invalid, or dry matter or a requested species is missing."""
        return cls(
            parse_factors(lines, {DRY_MATTER_LINE, *species} - {LUMPED_SPECIES}),
            sheet,
            species,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, species: Sequence[str] = SPECIES
    ) -> "EmissionFactors":
        """Load the emission factors from ``data_dir``."""
        return cls.from_lines(
            load(spark, data_dir, "factor_lines"),
            load(spark, data_dir, "species_sheet"),
            species,
        )

    def by_fire_type(self, voc_unit: str = VOC_AS_MASS) -> DataFrame:
        """Return one row per ``fire_type`` with one factor column per species, in kg per kg of dry matter.

        NMVOC is computed as the weighted sum of its compounds, overriding any NMVOC line in the factor file.
        """
        check_voc_unit(voc_unit)
        nmvoc_factor = total(
            F.col("factor")
            * F.col("n_listed" if voc_unit == VOC_AS_MASS else "carbon_share")
        )
        factors_g = {
            em: nmvoc_factor if em == LUMPED_SPECIES else species_factor(em)
            for em in self.species
        }
        per_kg = (
            F.try_divide(factor, species_factor(DRY_MATTER_LINE)).alias(em)
            for em, factor in factors_g.items()
        )
        return (
            self.factors.join(self._members(), "species", "left")
            .groupBy("fire_type")
            .agg(*per_kg)
        )

    def per_dry_matter(self, voc_unit: str = VOC_AS_MASS) -> DataFrame:
        """Unpivot ``by_fire_type`` to long format: ``fire_type, em, factor``."""
        return self.by_fire_type(voc_unit).unpivot(
            "fire_type", list(self.species), "em", "factor"
        )

    def apply(
        self,
        df: DataFrame,
        value_cols: Sequence[str],
        mass_unit: str,
        voc_unit: str = VOC_AS_MASS,
    ) -> DataFrame:
        """Convert kg of dry matter to emitted mass, joining on ``fire_type`` to expand each row per species ``em``."""
        with_factors = df.join(
            broadcast_if_small(self.per_dry_matter(voc_unit)), "fire_type"
        )
        return scale(
            with_factors, F.col("factor") * mass_factor("kg", mass_unit), value_cols
        ).drop("factor")

    def compounds(self) -> DataFrame:
        """Return ``compound, fire_type, factor`` (kg per kg) and sheet row count ``n_listed`` for NMVOC compounds."""
        dry_matter = self.factors.where(F.col("species") == DRY_MATTER_LINE)
        compound_factors = self.factors.join(self._members(), "species").join(
            dry_matter.select("fire_type", F.col("factor").alias("dry_matter")),
            "fire_type",
        )
        factor = F.try_divide("factor", "dry_matter").alias("factor")
        return compound_factors.select(
            F.col("species").alias("compound"), "fire_type", factor, "n_listed"
        )

    def unmatched_members(self) -> DataFrame:
        """Return the flagged sheet rows that have no matching factor and therefore don't contribute to NMVOC."""
        return self._flagged().join(self.factors, "species", "left_anti")

    def _flagged(self) -> DataFrame:
        return self.sheet.where(F.col("nmvoc_flag") == "y").withColumn(
            "species", strip_alias("species_name")
        )

    def _members(self) -> DataFrame:
        carbon_share = total(F.try_divide("carbon_weight", "molecular_weight")).alias(
            "carbon_share"
        )
        return (
            self._flagged()
            .groupBy("species")
            .agg(F.count("*").alias("n_listed"), carbon_share)
        )


def run_factor_job(factor_path: str, sheet: DataFrame, output: str) -> DataFrame:
    """Parse a factor file and write its factors in both VOC units, plus a report of unmatched NMVOC species."""
    spark = sheet.sparkSession
    factors = EmissionFactors.from_lines(read_factor_file(spark, factor_path), sheet)
    factors_by_unit = (
        factors.per_dry_matter(unit).withColumn("voc_unit", F.lit(unit))
        for unit in VOC_UNITS
    )
    factor_table = reduce(DataFrame.unionByName, factors_by_unit).select(
        "voc_unit", "em", "fire_type", "factor"
    )
    run_concurrently(
        spark,
        lambda: write_table(factor_table, f"{output}/factors"),
        lambda: write_table(
            factors.unmatched_members(), f"{output}/reports/unmatched_species"
        ),
    )
    return read_table(spark, f"{output}/factors")


def prepare_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' emission factor in kg per kg of dry matter, by fire type and VOC unit.

    The source text file is first reconstructed from the stored lines. Returns ``voc_unit, em, fire_type,
    factor``.
    """
    folder = run_folder(spark, "factors")
    write_factor_file(load(spark, data_dir, "factor_lines"), f"{folder}/factors.txt")
    return run_factor_job(
        f"{folder}/factors.txt", load(spark, data_dir, "species_sheet"), folder
    )
