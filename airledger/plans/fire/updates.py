"""Incremental ingestion of array files: decode each new file once, then update the stored years and the report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.bounded import broadcast_if_few_rows
from airledger.operators.reshape import to_long
from airledger.plans.fire.report import FIRE_INPUTS, FireJob
from airledger.session import run_concurrently
from airledger.sources.array_archives import (
    AXIS,
    CLAIM,
    FILE,
    STRIP,
    decode_grid_files,
    decode_yearly_files,
)
from airledger.sources.inputs import input_path, load, require_inputs
from airledger.sources.outputs import published
from airledger.sources.rasters import DELIVERIES_TABLE, RasterArchive
from airledger.sources.tables import read_table, replace_partitions, write_table
from airledger.sources.workspace import run_folder


def ingest_new_files(
    files: DataFrame, path: str, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode files into the table at ``path``, skipping those already ingested, and return the full table.

    Each file's partition is published atomically, so an interrupted run never leaves a file partially ingested.
    """
    spark = files.sparkSession
    if published(spark, path):
        ingested_ids = (
            read_table(spark, path).where(F.col("kind") == FILE).select("file_id")
        )
        files = files.join(broadcast_if_few_rows(ingested_ids), "file_id", "left_anti")
    replace_partitions(decode(files), path, ["file_id", "kind"])
    return read_table(spark, path)


def get_quarantined_files(ingested: DataFrame) -> DataFrame:
    """Return the quarantined files in a table written by ``ingest_new_files``, with the failure ``reason``."""
    return ingested.where((F.col("kind") == FILE) & F.isnotnull("reason")).select(
        "file_id", "file_path", "reason"
    )


def ingest_delivered_files(files: DataFrame, data_dir: str) -> DataFrame:
    """Ingest yearly files into ``data_dir``, which must contain ``fire_rasters``, and return all quarantined files.

    Ingestion is append-only. ``RasterArchive.load`` overlays the latest file for each year and tile on the imported
    rasters, so arrival order doesn't matter.
    """
    require_inputs(files.sparkSession, data_dir, ["fire_rasters"])
    return get_quarantined_files(
        ingest_new_files(
            files, input_path(data_dir, DELIVERIES_TABLE), decode_yearly_files
        )
    )


def validate_mask_coordinates(ingested: DataFrame) -> DataFrame:
    """Return the decoded mask rows with an ``on_grid`` flag, true if both coordinates lie on a template's axes."""
    mask_rows = ingested.where(F.col("kind") == CLAIM).select(
        "file_id", "iso", "lat", "lon", "weight"
    )
    joined = mask_rows
    for axis in ("lat", "lon"):
        points = (
            ingested.where(F.col("kind") == AXIS)
            .select(F.col(axis).alias(f"grid_{axis}"))
            .dropna()
            .distinct()
        )
        joined = joined.join(
            broadcast_if_few_rows(points), F.col(axis) == F.col(f"grid_{axis}"), "left"
        )
    return joined.select(
        *mask_rows.columns,
        (F.isnotnull("grid_lat") & F.isnotnull("grid_lon")).alias("on_grid"),
    )


def ingest_raster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode whole yearly array files into a table of raster strips, quarantining corrupt files.

    Returns ``file_id`` and the strip columns. Months that contain only zeros produce no strips.
    """
    ingested = ingest_new_files(
        load(spark, data_dir, "raster_files"),
        run_folder(spark, "raster-strips"),
        decode_yearly_files,
    )
    return ingested.where(F.col("kind") == STRIP).select(
        "file_id", "file_path", "dataset", "iy", "ix0", "vals"
    )


def scan_zone_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the country mask's array files into a sparse table, validating them against the grid template's axes.

    Returns ``file_id, iso, lat, lon``, ``weight`` (null if missing) and ``on_grid``. Off-grid rows are kept
    unchanged but are excluded from all totals.
    """
    output = run_folder(spark, "zone-mask")
    ingested = ingest_new_files(
        load(spark, data_dir, "grid_files"), f"{output}/files", decode_grid_files
    )
    write_table(validate_mask_coordinates(ingested), f"{output}/mask")
    return read_table(spark, f"{output}/mask")


def add_fire_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files in two batches, adding new years and replacing existing ones, and return the report.

    ``data_dir`` isn't modified: the required inputs are first copied to a staging directory. The output schema
    matches ``prepare_fire_report``.
    """
    staging_dir = run_folder(spark, "fire-store")
    tables = {name: load(spark, data_dir, name) for name in FIRE_INPUTS}
    tables["fire_rasters"] = RasterArchive(tables["fire_rasters"]).report_strips()
    run_concurrently(
        spark,
        *(
            partial(write_table, df, input_path(staging_dir, name))
            for name, df in tables.items()
        ),
    )
    files = load(spark, data_dir, "raster_files")
    for batch in (files.where(F.col("file_id") % 2 == 0), files):
        ingest_delivered_files(batch, staging_dir)
    return to_long(FireJob(spark, staging_dir, f"{staging_dir}/output").run())
