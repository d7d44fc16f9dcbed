"""Release ingestion: validate the files, load them into a long-format table and quarantine invalid lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import format_label, look_up
from airledger.functions.numbers import or_zero
from airledger.operators.reshape import explode_values
from airledger.plans.inventory.rules import flag_invalid_labels, flag_unmapped_sectors
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.release import (
    FILE_NAME,
    RAW_FOLDER,
    Release,
    ReleaseFiles,
    parse_headers,
    export_release,
    parse_lines,
)
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.tables import read_table, write_table
from airledger.sources.workspace import run_folder
from airledger.vocabulary import INVENTORY_RELEASE, SPECIES

_PATH_TEMPLATE = f"{RAW_FOLDER}/{FILE_NAME}"


def get_release_names(source_files: DataFrame) -> DataFrame:
    """Extract the distinct ``release_name`` values from the listed inventory file paths."""
    pattern = (
        re.escape(_PATH_TEMPLATE)
        .replace(r"\{em\}", "[^/]+")
        .replace(r"\{release\}", "([^/]+)")
    )
    names = source_files.select(
        F.regexp_extract("file_path", rf"\A{pattern}\z", 1).alias("release_name")
    )
    return names.where(F.col("release_name") != "").distinct()


def get_release_status(
    source_files: DataFrame, lines: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Return the file status per release and species: ``absent``, ``bad_header``, ``year_gap`` or ``ok``."""
    expected_files = (
        explode_values(get_release_names(source_files), "em", species)
        .withColumn(
            "file_path", format_label(_PATH_TEMPLATE, release=F.col("release_name"))
        )
        .join(parse_headers(source_files), "file_path", "left")
        .join(lines.groupBy("file_path").count(), "file_path", "left")
    )
    has_valid_header = F.col("is_sound")
    first_year = F.array_min("years")
    last_year = F.array_max("years")
    status = (
        F.when(has_valid_header.isNull(), "absent")
        .when(~has_valid_header, "bad_header")
        .when(last_year - first_year + 1 > F.array_size("years"), "year_gap")
        .otherwise("ok")
    )
    return expected_files.select(
        "release_name",
        "em",
        status.alias("status"),
        F.when(has_valid_header, first_year).alias("first_yr"),
        F.when(has_valid_header, last_year).alias("last_yr"),
        or_zero(F.when(has_valid_header.isNotNull(), F.col("count"))).alias("n_lines"),
    )


def find_invalid_lines(
    source_files: DataFrame, lines: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Find the lines in any release that fail validation, each with its first rejection reason."""
    flagged = flag_unmapped_sectors(
        flag_invalid_labels(parse_lines(lines, parse_headers(source_files))), mapping
    )
    return flagged.where(F.isnotnull("reason")).select(
        "line_id", "file_path", "reason", "line_text"
    )


def publish_release(release: Release, output: str) -> DataFrame:
    """Publish a release's ``values``, partitioned by species, and a ``quarantine`` table of its malformed lines."""
    spark, release = release.lines.sparkSession, release.staged()
    run_concurrently(
        spark,
        lambda: write_table(release.long(), f"{output}/values", ["species"]),
        lambda: write_table(release.rejected(), f"{output}/quarantine"),
    )
    return read_table(spark, f"{output}/values")


def export_stored_release(
    spark: SparkSession, data_dir: str, release: str = INVENTORY_RELEASE
) -> ReleaseFiles:
    """Export a release from a data folder's tables to CSV files in a new folder."""
    source_files = load(spark, data_dir, "source_files")
    lines = load(spark, data_dir, "inventory_lines")
    return export_release(
        source_files, lines, ReleaseFiles(release), run_folder(spark, "release")
    )


def check_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each release has files for all ten species, with valid headers.

    Run this before a job, since jobs fail on the first error. Returns one row per ``release_name`` and ``em``, with
    its ``status``, header year range and line count.
    """
    return get_release_status(
        load(spark, data_dir, "source_files"), load(spark, data_dir, "inventory_lines")
    )


def quarantine_inventory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw inventory lines and their rejection reasons to the quarantine table and read it back.

    The result can be sent to the data supplier: ``line_id, file_path, line_text`` and the first ``reason`` found.
    Checks run in order: line format, labels, then sector mapping.
    """
    source_files = load(spark, data_dir, "source_files")
    lines = load(spark, data_dir, "inventory_lines")
    path = run_folder(spark, "line-quarantine")
    write_table(
        find_invalid_lines(source_files, lines, load_sector_mapping(spark, data_dir)),
        path,
    )
    return read_table(spark, path)


def read_inventory_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current release's CSV files, whose headers differ, into one typed long-format table.

    Returns one row per well-formed line and year in its file, with the listed path, the original labels and a null
    ``amount`` for missing values. Nothing is aggregated or mapped, so this shows the data as delivered.
    """
    release = Release.from_files(spark, export_stored_release(spark, data_dir))
    values = publish_release(release, run_folder(spark, "release-values"))
    return values.withColumn(
        "file_path", look_up("species", ReleaseFiles().paths)
    ).drop("species")
