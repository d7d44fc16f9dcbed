"""The fire job: aggregate yearly raster files into yearly emissions in Mt by country and report variable."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import format_label, relabel
from airledger.functions.units import rewrite_unit, unit_factor
from airledger.operators.aggregate import scale, sum_with_world
from airledger.operators.grid import SPHERE, Earth
from airledger.operators.profile import summarise_labels
from airledger.operators.reshape import label_columns, to_long, year_columns
from airledger.plans.fire.countries import (
    COUNTRY_TABLE,
    load_fires_and_factors,
    write_country_table,
)
from airledger.plans.fire.factors import check_voc_unit
from airledger.plans.fire.intake import require_one_file_per_year
from airledger.scope import Scope
from airledger.session import run_concurrently
from airledger.sources.inputs import find_missing_inputs, fingerprint_inputs, load
from airledger.sources.outputs import is_current, require_published
from airledger.sources.rasters import DELIVERIES_TABLE, RAW_FOLDER, RasterArchive
from airledger.sources.tables import write_table
from airledger.sources.wide_csv import read_wide_csv, write_wide_csv
from airledger.sources.workspace import checkpoint, run_folder
from airledger.vocabulary import (
    BURNING_SECTORS,
    FIRE_RELEASE,
    REPORT_MODEL,
    REPORT_SPECIES,
    VARIABLE_ROOT,
    VOC_AS_CARBON,
    VOC_AS_MASS,
)

REPORT_TABLE = "fire_report"
FIRE_INPUTS = (
    "fire_rasters",
    "grid_template",
    "country_mask",
    "factor_lines",
    "species_sheet",
)


def map_to_burning_sectors(
    countries: DataFrame, sector_mapping: Mapping[str, str] = BURNING_SECTORS
) -> DataFrame:
    """Convert the wide country table to Mt and replace ``fire_type`` with its ``sector``, without aggregating."""
    emissions_mt = scale(countries, unit_factor("unit", "Mt"), year_columns(countries))
    labels = {
        "unit": rewrite_unit("unit", "Mt"),
        "sector": relabel("fire_type", sector_mapping),
    }
    return emissions_mt.withColumns(labels).drop("fire_type")


def format_report(
    countries: DataFrame,
    release: str = FIRE_RELEASE,
    sector_mapping: Mapping[str, str] = BURNING_SECTORS,
) -> DataFrame:
    """Aggregate the wide country table into a wide report in Mt by country and variable, with World totals."""
    years = year_columns(countries)
    variable = format_label(
        VARIABLE_ROOT + "|{em}|{sector}", em=relabel("em", REPORT_SPECIES)
    )
    with_variable = map_to_burning_sectors(countries, sector_mapping).withColumn(
        "variable", variable
    )
    totals = sum_with_world(with_variable, ["country", "variable", "unit"], years)
    return totals.select(
        F.lit(REPORT_MODEL).alias("model"), F.lit(release).alias("scenario"), "*"
    )


@dataclass(frozen=True)
class FireJob:
    """Publishes ``fire_countries``, the ``fire_report`` derived from it, and ``reports/`` under ``output``.

    The first stage does nearly all the work, so it is skipped when its output is complete and was built from the
    same inputs and parameters. The second stage reads only that output, so it can run without the raw inputs.
    """

    spark: SparkSession
    data_dir: str
    output: str
    release: str = FIRE_RELEASE
    voc_unit: str = VOC_AS_MASS
    raw_folder: str = RAW_FOLDER
    earth: Earth = SPHERE
    scope: Scope = field(default_factory=Scope)

    def __post_init__(self) -> None:
        check_voc_unit(self.voc_unit)

    def run(self, resume: bool = True) -> DataFrame:
        """Run the job and return the published report. With ``resume``, skip the first stage if it is up to date."""
        if not (
            resume
            and is_current(
                self.spark, f"{self.output}/{COUNTRY_TABLE}", self.country_parameters()
            )
        ):
            self.save_countries()
        self.save_report()
        return read_wide_csv(self.spark, f"{self.output}/{REPORT_TABLE}")

    def country_parameters(self) -> dict:
        """Return the parameters the country table depends on, including input fingerprints if all inputs exist."""
        parameters = {
            "voc_unit": self.voc_unit,
            "raw_folder": self.raw_folder,
            "earth": asdict(self.earth),
            "fire_species": self.scope.fire_species,
        }
        if not find_missing_inputs(self.spark, self.data_dir, FIRE_INPUTS):
            parameters["fire_inputs"] = fingerprint_inputs(
                self.spark, self.data_dir, FIRE_INPUTS, [DELIVERIES_TABLE]
            )
        return parameters

    def report_settings(self) -> dict:
        """Return the settings the report depends on in addition to the country table."""
        return {
            "fire_release": self.release,
            "burning_sectors": self.scope.burning_sectors,
        }

    def check_files(self) -> None:
        """Raise ``InputError`` if the raw folder has no raster files or more than one for a year.

        Uses the ``source_files`` listing, falling back to the file paths in the raster table if it is missing.
        """
        if find_missing_inputs(self.spark, self.data_dir, ["source_files"]):
            strips = RasterArchive.load(
                self.spark, self.data_dir, self.raw_folder
            ).strips
            source_files = (
                strips.where(F.col("dataset") == "lat").select("file_path").distinct()
            )
        else:
            source_files = load(self.spark, self.data_dir, "source_files")
        require_one_file_per_year(source_files, self.raw_folder)

    def checked_parameters(self) -> dict:
        """Validate the inputs with ``check_files`` and return ``country_parameters``."""
        _, parameters = run_concurrently(
            self.spark, self.check_files, self.country_parameters
        )
        return parameters

    def save_countries(self, validated_parameters: dict | None = None) -> None:
        """Run the first stage: aggregate the rasters into emissions in kt by country, fire type and species.

        Pass the result of ``checked_parameters``, if already computed, to avoid scanning the inputs again.
        """
        spark = self.spark
        species = self.scope.fire_species
        parameters, (fires, factors) = run_concurrently(
            spark,
            lambda: validated_parameters or self.checked_parameters(),
            lambda: load_fires_and_factors(
                spark, self.data_dir, self.raw_folder, self.earth, species
            ),
        )
        write_country_table(fires, factors, self.output, **parameters)

    def save_report(self) -> None:
        """Run the second stage: build the report from the saved country table and write label summaries for both."""
        countries_path = f"{self.output}/{COUNTRY_TABLE}"
        reports_dir = f"{self.output}/reports"
        parameters = (
            require_published(self.spark, countries_path).parameters
            | self.report_settings()
        )
        countries = read_wide_csv(self.spark, countries_path)
        report, _ = run_concurrently(
            self.spark,
            lambda: checkpoint(
                format_report(countries, self.release, self.scope.burning_sectors)
            ),
            lambda: write_table(
                _summarise_wide_labels(countries),
                f"{reports_dir}/{COUNTRY_TABLE}_labels",
            ),
        )
        summary = {
            f"{reports_dir}/{REPORT_TABLE}_labels": _summarise_wide_labels(report)
        }
        write_wide_csv(
            report, f"{self.output}/{REPORT_TABLE}", reports=summary, **parameters
        )


def _summarise_wide_labels(wide_df: DataFrame) -> DataFrame:
    return summarise_labels(wide_df, label_columns(wide_df))


def prepare_fire_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fire job and return its report, one row per country, variable and year.

    Returns ``model, scenario, country, variable, unit, yr`` and ``amount`` in Mt for every country in the mask and
    for World, with 0 where nothing burned.
    """
    return to_long(
        FireJob(spark, data_dir, run_folder(spark, "fire")).run(resume=False)
    )


def resume_fire_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fire report with VOCs expressed as carbon, stopping after the first stage and then resuming.

    The resumed run reads the saved country table instead of the rasters. The output matches
    ``prepare_fire_report`` except for the VOC variables.
    """
    output = run_folder(spark, "fire")
    FireJob(spark, data_dir, output, voc_unit=VOC_AS_CARBON).save_countries()
    return to_long(FireJob(spark, data_dir, output, voc_unit=VOC_AS_CARBON).run())
