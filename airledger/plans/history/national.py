"""National history: inventory and fire emissions in one table, with common country codes, species and units."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import CheckFailed
from airledger.functions.labels import format_label, group_label
from airledger.operators.aggregate import scale, sum_with_world
from airledger.operators.reshape import select_wide, to_long, year_columns
from airledger.plans.fire.countries import load_fires_and_factors
from airledger.plans.fire.report import map_to_burning_sectors
from airledger.plans.inventory.prepare import build_national_inventory
from airledger.scope import Scope
from airledger.session import run_concurrently
from airledger.sources.release import Release
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.tables import write_table
from airledger.sources.wide_csv import write_wide_csv
from airledger.sources.workspace import checkpoint, run_folder
from airledger.vocabulary import NO2_PER_NO, WORLD

HISTORY_TABLE = "national_history"
INVENTORY, FIRE = "inventory", "fire"
SERIES_KEY = ("origin", "country", "em", "sector")
YEARLY_UNIT = "Mt {em}/yr"

# Allowed difference between World and the sum of the countries, relative to the sum of their absolute values.
SUM_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Sources:
    """The two wide source tables for the history: the prepared inventory and fire emissions by country."""

    inventory: DataFrame
    fire_countries: DataFrame
    scope: Scope = field(default_factory=Scope)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Build both sources from the input tables in ``data_dir``."""

        def build_inventory() -> DataFrame:
            release = Release.load(spark, data_dir)
            sector_mapping = load_sector_mapping(spark, data_dir)
            return build_national_inventory(release, sector_mapping, with_world=False)

        def build_fire_emissions() -> DataFrame:
            fires, factors = load_fires_and_factors(spark, data_dir)
            return fires.emissions(factors)

        return cls(*run_concurrently(spark, build_inventory, build_fire_emissions))

    @property
    def common_years(self) -> list[str]:
        """The year columns present in both sources."""
        return [
            year
            for year in year_columns(self.inventory)
            if year in self.fire_countries.columns
        ]

    def inventory_rows(self) -> DataFrame:
        """Return the inventory's national series in Mt."""
        national = self.inventory.where(F.col("country") != WORLD).withColumnRenamed(
            "gas", "em"
        )
        return national.withColumn("origin", F.lit(INVENTORY)).drop("unit")

    def fire_rows(self) -> DataFrame:
        """Return the unaggregated fire series in the inventory's conventions: Mt, merged country codes, NOx as NO2."""
        years = year_columns(self.fire_countries)
        labels = {
            "origin": F.lit(FIRE),
            "country": group_label("country", self.scope.country_groups),
        }
        no2_factor = F.when(F.col("em") == "NOx", NO2_PER_NO).otherwise(1.0)
        with_sector = map_to_burning_sectors(
            self.fire_countries, self.scope.burning_sectors
        )
        return scale(with_sector, no2_factor, years).withColumns(labels).drop("unit")

    def stacked(self, years: Sequence[str]) -> DataFrame:
        """Union the national rows of both sources, keeping the given year columns."""
        inventory, fires = (
            select_wide(df, SERIES_KEY, years)
            for df in (self.inventory_rows(), self.fire_rows())
        )
        return inventory.union(fires)

    def history(self) -> DataFrame:
        """Return a wide table of Mt/yr by origin, country, species and sector, with World totals, for common years."""
        years = self.common_years
        totals = sum_with_world(self.stacked(years), SERIES_KEY, years)
        return totals.select(
            *SERIES_KEY, format_label(YEARLY_UNIT).alias("unit"), *years
        )


def single_origin_countries(history: DataFrame) -> DataFrame:
    """Return the countries present in only one source, with that source as ``origin``."""
    national = history.where(F.col("country") != WORLD)
    countries = national.groupBy("country").agg(
        F.collect_set("origin").alias("origins")
    )
    return countries.where(F.array_size("origins") == 1).select(
        "country", F.col("origins")[0].alias("origin")
    )


def check_unique_keys(history: DataFrame) -> None:
    """Raise ``CheckFailed`` if any series key is duplicated."""
    duplicate = history.groupBy(*SERIES_KEY).count().where(F.col("count") > 1).first()
    if duplicate:
        raise CheckFailed(f"a series comes more than once: {duplicate.asDict()}")


def check_world_totals(history: DataFrame) -> None:
    """Raise ``CheckFailed`` unless World equals the sum of the countries, within tolerance, per series and year."""
    signed_amount = F.when(F.col("country") == WORLD, -F.col("amount")).otherwise(
        F.col("amount")
    )
    mismatch = (
        to_long(history)
        .groupBy("origin", "em", "sector", "yr")
        .agg(
            F.sum(signed_amount).alias("difference"),
            F.sum(F.abs("amount")).alias("size"),
        )
        .where(F.abs("difference") > SUM_TOLERANCE * F.col("size"))
        .first()
    )
    if mismatch:
        raise CheckFailed(
            f"{WORLD} isn't the sum of the countries: {mismatch.asDict()}"
        )


def publish_history(sources: Sources, output: str, **parameters) -> DataFrame:
    """Validate the history, publish it as a wide CSV and return it. Also report countries found in only one source."""
    history = checkpoint(sources.history())
    run_concurrently(
        history.sparkSession,
        lambda: check_unique_keys(history),
        lambda: check_world_totals(history),
        lambda: write_table(
            single_origin_countries(history),
            f"{output}/reports/single_origin_countries",
        ),
    )
    write_wide_csv(history, f"{output}/{HISTORY_TABLE}", **parameters)
    return history


def build_national_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine inventory and fire emissions into one table by country, species, sector and year.

    Covers the years common to both sources, in Mt/yr, with the same merged countries and NOx expressed as NO2.
    ``origin`` identifies the source, and each source has its own World rows.
    """
    return to_long(
        publish_history(Sources.load(spark, data_dir), run_folder(spark, "history"))
    )
