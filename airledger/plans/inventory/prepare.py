"""Inventory job: aggregate a release's wide CSV files to yearly Mt by gas, country and reporting sector.

Series stay in wide format from input to output, so the job's only large shuffle writes each combination of
labels once per task rather than once per year.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import CheckFailed
from airledger.functions.labels import group_label, look_up
from airledger.functions.units import mass_factor
from airledger.operators.aggregate import duplicate_for_world, scale, sum_by
from airledger.operators.labels import map_labels
from airledger.operators.reshape import select_wide, to_long, year_columns
from airledger.plans.inventory.audits import find_mapping_issues, find_unit_mismatches
from airledger.plans.inventory.intake import export_stored_release
from airledger.plans.inventory.rules import (
    REPORTING_PREFIX,
    flag_invalid_labels,
    flag_unmapped_sectors,
)
from airledger.sources.inputs import input_path
from airledger.sources.release import MALFORMED_REASONS, Release
from airledger.sources.sheets import read_sector_mapping
from airledger.sources.wide_csv import read_wide_csv, write_wide_csv
from airledger.sources.workspace import run_folder
from airledger.vocabulary import COUNTRY_GROUPS, INVENTORY_UNITS

INVENTORY_TABLE = "inventory"
INVENTORY_INPUTS = ("source_files", "inventory_lines", "sector_map")


def build_national_inventory(
    release: Release,
    mapping: DataFrame,
    units: Mapping[str, str] = INVENTORY_UNITS,
    country_groups: Mapping[str, Sequence[str]] = COUNTRY_GROUPS,
    with_world: bool = True,
) -> DataFrame:
    """Build a wide table of yearly Mt by ``gas``, merged ``country`` and reporting ``sector``, with optional World totals.

    Duplicate lines are summed, and a sector mapped to several targets counts fully towards each. Missing values and
    years absent from a file are treated as 0. ``units`` only labels the rows and does not affect conversion.
    """
    labels = {
        "gas": F.col("em"),
        "country": group_label("country", country_groups),
        "sector": F.col("report_sector"),
    }
    # Relabel lines while their amounts are still a single array, which is cheaper to copy than one column per year.
    lines = map_labels(
        flag_invalid_labels(release.lines).where(F.isnull("reason")), mapping
    ).withColumns(labels)
    series = release.with_lines(
        duplicate_for_world(lines) if with_world else lines
    ).wide(list(labels))
    years = year_columns(series)
    totals_mt = scale(
        sum_by(series, list(labels), years), mass_factor(REPORTING_PREFIX, "Mt"), years
    )
    return select_wide(
        totals_mt.withColumn("unit", look_up("gas", units)), [*labels, "unit"]
    )


def run_inventory_job(
    release: Release,
    mapping: DataFrame,
    output: str,
    units: Mapping[str, str] = INVENTORY_UNITS,
    strict: bool = False,
    country_groups: Mapping[str, Sequence[str]] = COUNTRY_GROUPS,
    **parameters,
) -> DataFrame:
    """Publish the wide CSV ``inventory`` under ``output`` and read it back.

    Rejected lines, sector mapping issues and unit mismatches are written to ``reports/``. With ``strict``, a line
    with an unmapped sector fails the job instead of being dropped from the totals.
    """
    spark = mapping.sparkSession
    release = release.with_lines(
        flag_unmapped_sectors(flag_invalid_labels(release.lines), mapping)
    ).staged()
    parsed_lines = release.lines
    well_formed = parsed_lines.where(
        ~F.col("reason").isin(*MALFORMED_REASONS).eqNullSafe(True)
    )
    unmapped = (
        parsed_lines.where(F.col("reason") == "unmapped_sector")
        .select("sector")
        .first()
        if strict
        else None
    )
    if unmapped:
        raise CheckFailed(f"some sectors are unmapped, such as {unmapped['sector']!r}")
    reports = {
        f"{output}/reports/quarantined_lines": release.rejected(),
        f"{output}/reports/sector_mapping": find_mapping_issues(well_formed, mapping),
        f"{output}/reports/units": find_unit_mismatches(well_formed, units),
    }
    inventory = build_national_inventory(release, mapping, units, country_groups)
    path = f"{output}/{INVENTORY_TABLE}"
    write_wide_csv(
        inventory, path, reports=reports, country_groups=country_groups, **parameters
    )
    return read_wide_csv(spark, path)


def prepare_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full inventory job on the current release and return its output, one row per series and year.

    The stored release is first exported to CSV, the format in which releases are delivered. Returns ``gas, country,
    sector, unit, yr`` and ``amount`` in Mt, read back from the published file.
    """
    mapping = read_sector_mapping(spark, input_path(data_dir, "sector_map"))
    release = Release.from_files(spark, export_stored_release(spark, data_dir))
    return to_long(run_inventory_job(release, mapping, run_folder(spark, "inventory")))
