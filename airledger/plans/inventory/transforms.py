"""Individual inventory preparation steps, applied to the stored long-format table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import group_label, look_up
from airledger.functions.numbers import nan_to_null, or_zero
from airledger.functions.units import rewrite_unit, unit_factor
from airledger.operators.aggregate import append_world_totals, sum_by
from airledger.operators.bounded import distinct_values
from airledger.operators.labels import map_labels
from airledger.operators.reshape import to_long, to_wide
from airledger.operators.series import fill_missing_years, interpolate_gaps
from airledger.plans.inventory.rules import SERIES_KEY, sum_reportable_kt
from airledger.sources.inputs import load
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.wide_csv import read_wide_csv, write_wide_csv
from airledger.sources.workspace import run_folder
from airledger.vocabulary import COUNTRY_GROUPS, INVENTORY_LABELS

UNMAPPED = "Unmapped"


def aggregate_by_reporting_sector(values: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sum kt per species, country, reporting sector and year, grouping sectors with no target under ``Unmapped``."""
    mapped = map_labels(
        sum_reportable_kt(values, [*SERIES_KEY, "yr"]), mapping, UNMAPPED
    )
    return sum_by(
        mapped,
        ["em", "country", "report_sector", "yr"],
        ["amount_kt"],
        n_sectors=F.count("*"),
    )


def convert_to_unit(values: DataFrame, prefix: str = "Mt") -> DataFrame:
    """Convert ``amount`` from each row's ``units`` to ``prefix`` per year, adding ``unit`` and ``status``.

    Rows without a recognised mass prefix keep their original amount and unit string.
    """
    factor = unit_factor("units", prefix)
    status = (
        F.when(F.isnull("units"), "no_unit")
        .when(factor.isNull(), "unknown_unit")
        .otherwise("converted")
    )
    return values.withColumns(
        {
            "unit": F.coalesce(rewrite_unit("units", prefix, "/yr"), "units"),
            "amount": nan_to_null("amount") * F.coalesce(factor, F.lit(1.0)),
            "status": status,
        }
    )


def merge_countries(
    values: DataFrame, groups: Mapping[str, Sequence[str]] = COUNTRY_GROUPS
) -> DataFrame:
    """Replace member countries with their group and sum the amounts, counting distinct members in ``n_members``.

    Rows with a null label are dropped.
    """
    # Count distinct members with a bitmask (one bit each, in as many 64-bit words as needed) to avoid a second shuffle.
    bit_positions = {
        member: bit
        for members in groups.values()
        for bit, member in enumerate(members, 1)
    }
    words = range(max(bit_positions.values(), default=0) // 64 + 1)
    bitmasks = (
        F.expr(f"bit_or(if(place div 64 = {word}, shiftleft(1L, place % 64), 0L))")
        for word in words
    )
    n_members = sum(map(F.bit_count, bitmasks))
    columns = {
        "place": or_zero(look_up("country", bit_positions)),
        "country": group_label("country", groups),
    }
    relabelled = values.dropna(subset=list(INVENTORY_LABELS)).withColumns(columns)
    return sum_by(
        relabelled, [*INVENTORY_LABELS, "yr"], n_members=n_members.cast("long")
    )


def export_series(values: DataFrame, path: str) -> None:
    """Write rows with no null or empty labels to a wide CSV, leaving the field empty for years without an amount."""
    for label in INVENTORY_LABELS:
        values = values.where(F.col(label) != "")
    # Ingestion stores the years of a series contiguously, as they appeared in the source row.
    write_wide_csv(
        to_wide(values, INVENTORY_LABELS, distinct_values(values, "yr"), dense=True),
        path,
    )


def map_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detailed sectors into reporting sectors using the mapping sheet.

    Unlike the inventory job, this keeps sectors without a target and sums them as ``Unmapped``. Returns
    ``amount_kt`` and the number of contributing sectors, ``n_sectors``, per ``em, country, report_sector, yr``.
    """
    return aggregate_by_reporting_sector(
        load(spark, data_dir, "inventory_values"), load_sector_mapping(spark, data_dir)
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored value from its own mass unit to Mt per year.

    No rows are dropped. Rows whose ``status`` is ``no_unit`` or ``unknown_unit`` must not be summed with the
    ``converted`` ones.
    """
    converted = convert_to_unit(load(spark, data_dir, "inventory_values"))
    return converted.select("series_id", "yr", "em", "unit", "amount", "status")


def combine_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge countries in the stored inventory that other datasets only report as a group.

    Returns one row per combination of labels and year, with its ``amount`` and ``n_members``. Units are never mixed
    and totals are preserved.
    """
    return merge_countries(load(spark, data_dir, "inventory_values"))


def add_world_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append World totals to the national rows of the stored inventory.

    Each World row sums all countries, including unnamed ones, for one species, sector, unit and year. Existing
    World rows in the input are replaced.
    """
    values = load(spark, data_dir, "inventory_values").select(
        *INVENTORY_LABELS, "yr", "amount"
    )
    return append_world_totals(values, ["em", "sector", "units", "yr"])


def complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing years for every series with no null labels.

    Intended for tools that need a dense series-by-year table. ``is_filled`` distinguishes filled zeros from
    reported ones.
    """
    return fill_missing_years(
        load(spark, data_dir, "inventory_values").dropna(subset=list(INVENTORY_LABELS)),
        INVENTORY_LABELS,
    )


def fill_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill interior gaps in each stored series by linear interpolation.

    Returns ``series_id, yr, amount`` and ``gap_years``, the length of the interpolated gap. Does not extrapolate
    beyond the first or last known year.
    """
    return interpolate_gaps(load(spark, data_dir, "inventory_values"))


def wide_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored series to a wide CSV and read them back.

    Returns one row per series and year column, with null for empty fields. Compare the result with the stored
    values to verify that the export is lossless for both text and numbers.
    """
    path = run_folder(spark, "series-export")
    export_series(load(spark, data_dir, "inventory_values"), path)
    return to_long(read_wide_csv(spark, path))
