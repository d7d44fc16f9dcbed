"""Ingest the published source files into the fire job's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import format_label
from airledger.plans.fire.factors import DRY_MATTER_LINE
from airledger.plans.fire.intake import require_one_file_per_year
from airledger.sources.factor_file import parse_factors, read_factor_file
from airledger.sources.inputs import add_to_listing, input_path, load_or_empty
from airledger.sources.raster_files import (
    list_files,
    read_fire_files,
    read_mask_file,
    read_template_file,
)
from airledger.sources.rasters import EXTENSION, RAW_FOLDER
from airledger.sources.tables import write_table


def import_fire_lookups(
    spark: SparkSession,
    data_dir: str,
    factor_path: str | None = None,
    species_sheet: DataFrame | None = None,
    mask_path: str | None = None,
    template_path: str | None = None,
) -> None:
    """Import each lookup table whose source is provided into ``data_dir``, overwriting any previous import."""
    tables = {}
    if factor_path:
        tables["factor_lines"] = read_factor_file(spark, factor_path)
        parse_factors(tables["factor_lines"], [DRY_MATTER_LINE])
    if species_sheet is not None:
        tables["species_sheet"] = species_sheet
    if mask_path:
        tables["country_mask"] = read_mask_file(spark, mask_path)
    if template_path:
        tables["grid_template"] = read_template_file(spark, template_path)
    for name, df in tables.items():
        write_table(df, input_path(data_dir, name))


def import_fire_files(
    spark: SparkSession, raster_folder: str, data_dir: str, folder: str = RAW_FOLDER
) -> None:
    """Decode and append the yearly files whose names aren't in ``data_dir`` yet, recording them under ``folder``.

    A second file for an existing year is rejected before decoding; revised files belong in the incoming folder.
    """
    file_path = format_label(
        folder + "/{name}", name=F.substring_index("path", "/", -1)
    )
    listing = list_files(spark, raster_folder, f"*{EXTENSION}").withColumn(
        "file_path", file_path
    )
    existing_files = (
        load_or_empty(spark, data_dir, "fire_rasters")
        .where(F.col("dataset") == "lat")
        .select("file_path")
    )
    require_one_file_per_year(
        listing.select("file_path").union(existing_files).distinct(), folder
    )
    strips = read_fire_files(
        listing.join(existing_files.distinct(), "file_path", "left_anti"), folder
    )
    strips.write.parquet(input_path(data_dir, "fire_rasters"), mode="append")
    null_header = F.lit(None).cast("string").alias("header_line")
    add_to_listing(listing.select("file_path", null_header, "modified_at"), data_dir)
