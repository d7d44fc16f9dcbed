"""Resumable entry point that runs the inventory job, the fire job and the combined history."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import array_sum, total
from airledger.operators.reshape import to_long, year_array, year_columns
from airledger.plans.fire.countries import COUNTRY_TABLE, load_fires_and_factors
from airledger.plans.fire.factors import EmissionFactors
from airledger.plans.fire.report import FIRE_INPUTS, REPORT_TABLE, FireJob
from airledger.plans.history.national import HISTORY_TABLE, Sources, publish_history
from airledger.plans.inventory.prepare import (
    INVENTORY_INPUTS,
    INVENTORY_TABLE,
    run_inventory_job,
)
from airledger.scope import Scope
from airledger.session import run_concurrently
from airledger.sources.inputs import fingerprint_inputs, input_path, require_inputs
from airledger.sources.outputs import is_current, published
from airledger.sources.release import Release
from airledger.sources.sheets import read_sector_mapping
from airledger.sources.wide_csv import read_wide_csv
from airledger.sources.workspace import run_folder
from airledger.vocabulary import FIRE_RELEASE, INVENTORY_RELEASE, VOC_AS_MASS, WORLD

OUTPUTS = (INVENTORY_TABLE, COUNTRY_TABLE, REPORT_TABLE, HISTORY_TABLE)

# Example custom scope: carbon and NOx only, with land clearing reported separately from forest fires.
LAND_USE_SCOPE = Scope(
    inventory_species=("CH4", "CO2", "NOx"),
    fire_species=("C", "CH4", "NOx"),
    country_groups={
        "group_a": ("xla", "sdn", "ssd"),
        "group_b": ("srb", "srb (kosovo)"),
    },
    burning_sectors={
        "BORF": "Forest Burning",
        "TEMF": "Forest Burning",
        "DEFO": "Land Clearing",
        "PEAT": "Land Clearing",
        "SAVA": "Grassland Burning",
    },
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshJob:
    """Refreshes the four wide CSV outputs under ``output`` from the tables in ``data_dir``.

    Publishing an output records its parameters and a fingerprint of its inputs. These records form the run log: an
    output is rebuilt unless its record matches, and downstream outputs read the published files of upstream ones.
    """

    spark: SparkSession
    data_dir: str
    output: str
    release: str = INVENTORY_RELEASE
    voc_unit: str = VOC_AS_MASS
    fire_release: str = FIRE_RELEASE
    scope: Scope = field(default_factory=Scope)

    def run(self) -> list[str]:
        """Publish all missing or stale outputs and return their names."""
        return list(self.steps())

    def steps(self) -> Iterator[str]:
        """Like ``run``, but yield each name as its output is published. Safe to interrupt at any point."""
        for name, (parameters, publish) in self._checked_steps().items():
            if is_current(self.spark, f"{self.output}/{name}", parameters):
                logger.info("%s is up to date", name)
            else:
                publish()
                yield name

    def run_log(self) -> dict[str, dict]:
        """Return the recorded parameters of each published output."""
        publications = {
            name: published(self.spark, f"{self.output}/{name}") for name in OUTPUTS
        }
        return {
            name: publication.parameters
            for name, publication in publications.items()
            if publication
        }

    def describe(self) -> DataFrame:
        """Read each published output and summarise its size, year range and sum of absolute values."""
        return reduce(
            DataFrame.unionByName,
            (_summarise_output(name, self._read(name)) for name in OUTPUTS),
        )

    def _checked_steps(self) -> dict[str, tuple[dict, Callable[[], object]]]:
        """Return each output's parameters and publish function, failing fast on missing or invalid inputs."""
        spark = self.spark
        data_dir = self.data_dir
        scope = self.scope
        require_inputs(spark, data_dir, {*INVENTORY_INPUTS, *FIRE_INPUTS})
        fire_job = FireJob(
            spark, data_dir, self.output, self.fire_release, self.voc_unit, scope=scope
        )
        release, mapping, input_fingerprint, _, country_params = run_concurrently(
            spark,
            lambda: Release.load(
                spark, data_dir, self.release, scope.inventory_species
            ),
            lambda: read_sector_mapping(spark, input_path(data_dir, "sector_map")),
            lambda: fingerprint_inputs(spark, data_dir, INVENTORY_INPUTS),
            lambda: EmissionFactors.load(spark, data_dir, scope.fire_species),
            fire_job.checked_parameters,
        )
        inventory_params = {
            "inventory_release": self.release,
            "inventory_species": scope.inventory_species,
            "country_groups": scope.country_groups,
            "inventory_inputs": input_fingerprint,
        }
        history_params = (
            inventory_params
            | country_params
            | {"burning_sectors": scope.burning_sectors, "voc_unit": VOC_AS_MASS}
        )
        return {
            INVENTORY_TABLE: (
                inventory_params,
                lambda: run_inventory_job(
                    release, mapping, self.output, **inventory_params
                ),
            ),
            COUNTRY_TABLE: (
                country_params,
                lambda: fire_job.save_countries(country_params),
            ),
            REPORT_TABLE: (
                country_params | fire_job.report_settings(),
                fire_job.save_report,
            ),
            HISTORY_TABLE: (
                history_params,
                lambda: publish_history(self._sources(), self.output, **history_params),
            ),
        }

    def _sources(self) -> Sources:
        """Load the history's sources. The inventory reports VOCs by mass, so carbon-based fire emissions are recomputed."""
        if self.voc_unit == VOC_AS_MASS:
            return Sources(
                self._read(INVENTORY_TABLE), self._read(COUNTRY_TABLE), self.scope
            )
        fires, factors = load_fires_and_factors(
            self.spark, self.data_dir, species=self.scope.fire_species
        )
        return Sources(
            self._read(INVENTORY_TABLE), fires.emissions(factors), self.scope
        )

    def _read(self, name: str) -> DataFrame:
        return read_wide_csv(self.spark, f"{self.output}/{name}")


def _summarise_output(name: str, wide_df: DataFrame) -> DataFrame:
    years = year_columns(wide_df)
    abs_sum = array_sum(F.transform(year_array(wide_df), lambda amount: F.abs(amount)))
    return wide_df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("n_series"),
        F.count_distinct(F.nullif("country", F.lit(WORLD))).alias("n_countries"),
        F.lit(min(map(int, years), default=None)).cast("int").alias("first_yr"),
        F.lit(max(map(int, years), default=None)).cast("int").alias("last_yr"),
        total(abs_sum).alias("abs_total"),
    )


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarise all four outputs, interrupting the run after the first output and then resuming it.

    Returns one row per ``output_name`` with its series and country counts, year range and ``abs_total``, which
    serves as a checksum.
    """
    output = run_folder(spark, "outputs")
    next(RefreshJob(spark, data_dir, output).steps())
    resumed_job = RefreshJob(spark, data_dir, output)
    resumed_job.run()
    return resumed_job.describe()


def build_configured_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs and build the national history with custom species, country groups and burning sectors.

    Publishes all four outputs for ``LAND_USE_SCOPE`` and returns the history, with the same schema as the default one.
    """
    output = run_folder(spark, "outputs")
    RefreshJob(spark, data_dir, output, scope=LAND_USE_SCOPE).run()
    return to_long(read_wide_csv(spark, f"{output}/{HISTORY_TABLE}"))
