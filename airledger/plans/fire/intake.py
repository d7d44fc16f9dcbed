"""Fire file ingestion: list source files, decode raster chunks and replace provisional years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.functions.labels import look_up
from airledger.functions.numbers import or_zero, total
from airledger.functions.periods import MONTHS, month_start, year_from_filename
from airledger.operators.reshape import explode_values
from airledger.operators.strips import partition_by_tile, merge_layers, row_band
from airledger.session import run_concurrently
from airledger.sources.files import list_partition_folders
from airledger.sources.inputs import load
from airledger.sources.raster_chunks import decode_chunks
from airledger.sources.rasters import (
    DRY_MATTER,
    EXTENSION,
    INCOMING_FOLDER,
    RAW_FOLDER,
    RasterArchive,
    in_folder,
    is_provisional,
)
from airledger.sources.tables import read_table, replace_partitions
from airledger.sources.workspace import run_folder


def require_one_file_per_year(
    source_files: DataFrame, folder: str = RAW_FOLDER
) -> None:
    """Raise ``InputError`` if the folder has no raster files or a duplicate year, which would be double-counted."""
    file_years = (
        source_files.where(in_folder(folder))
        .select(year_from_filename("file_path").alias("yr"))
        .dropna()
    )
    most_frequent_year = (
        file_years.groupBy("yr").count().orderBy(F.desc("count"), "yr").first()
    )
    if most_frequent_year is None:
        raise InputError(f"{folder} has no yearly {EXTENSION} file")
    if most_frequent_year["count"] > 1:
        raise InputError(
            f"{folder} has more than one file for {most_frequent_year['yr']}"
        )


def describe_fire_files(source_files: DataFrame, strips: DataFrame) -> DataFrame:
    """Return one row per listed raster file with its year, provisional flag, content counts and duplicate-year flag."""
    path = F.col("file_path")
    raster_files = source_files.where(
        path.startswith("fire/") & path.endswith(EXTENSION)
    ).select("file_path")
    content_counts = (
        strips.groupBy("file_path", "dataset")
        .count()
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("n_strips"),
            F.count("*").alias("n_datasets"),
            F.count_if(
                F.col("dataset").rlike(rf"\A{DRY_MATTER.format(month='[0-9][0-9]')}\z")
            ).alias("n_months"),
        )
    )
    static_file = (
        raster_files.where(path.startswith(f"{RAW_FOLDER}/"))
        .orderBy("file_path")
        .limit(1)
    )
    manifest = (
        raster_files.withColumn("yr", year_from_filename("file_path"))
        .withColumn("repeated_year", F.count("yr").over(Window.partitionBy("yr")) > 1)
        .join(content_counts, "file_path", "left")
        .join(static_file.withColumn("gives_static", F.lit(True)), "file_path", "left")
    )
    return manifest.select(
        "file_path",
        "yr",
        is_provisional().alias("is_beta"),
        *(or_zero(name).alias(name) for name in ("n_strips", "n_datasets", "n_months")),
        "repeated_year",
        F.isnotnull("gives_static").alias("gives_static"),
    )


def ingest_chunks(chunks: DataFrame, path: str) -> None:
    """Decode chunks into the table at ``path``, skipping files that are already ingested.

    A file's decoded rows and quarantined chunks are partitions of the same table. They are written in one pass and
    published atomically, so an interrupted run never leaves a file partially ingested.
    """
    ingested_paths = list(list_partition_folders(chunks.sparkSession, path))
    decoded = decode_chunks(chunks.where(~F.col("file_path").isin(ingested_paths)))
    status = F.when(F.isnull("reason"), "decoded").otherwise("quarantined")
    replace_partitions(
        decoded.withColumn("status", status), path, ["file_path", "status"]
    )


def read_ingested_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the decoded raster rows written by ``ingest_chunks``."""
    return (
        read_table(spark, path)
        .where(F.col("status") == "decoded")
        .drop("status", "reason")
    )


def read_quarantined_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunks quarantined by ``ingest_chunks``, with the failure reason."""
    quarantined = read_table(spark, path).where(F.col("status") == "quarantined")
    return quarantined.select("chunk_id", "file_path", "dataset", "reason")


def load_yearly_mass(archive: RasterArchive, path: str) -> None:
    """Write burned mass per cell, overwriting the partitions for the archive's years. Other years are unchanged."""
    cells = (
        archive.yearly_mass()
        .where(F.col("dm_kg") > 0)
        .withColumn("band", row_band("iy"))
    )
    rebalanced = cells.hint("rebalance", "yr", "band").drop("band")
    source_file = look_up("yr", archive.files).cast("string")
    replace_partitions(
        rebalanced.withColumn("file_path", source_file), path, ["yr"], archive.years
    )


def compare_issues(old: RasterArchive, new: RasterArchive) -> DataFrame:
    """Compare monthly burned mass and count cell-level changes for the years common to both archives."""
    spark = old.all_strips.sparkSession
    old_files, new_files = run_concurrently(spark, lambda: old.files, lambda: new.files)
    years = sorted(old_files.keys() & new_files.keys())
    file_filter = F.col("file_path").isin(
        [paths[year] for paths in (old_files, new_files) for year in years]
    )
    old_strips = old.where(file_filter).monthly_strips({"old": DRY_MATTER})
    new_strips = new.where(file_filter).monthly_strips({"new": DRY_MATTER})
    merged = merge_layers(
        partition_by_tile(old_strips.union(new_strips)), ["old", "new"]
    )
    non_negative = merged.withColumns(
        {name: F.greatest(name, F.lit(0.0)) for name in ("old", "new")}
    )
    cells = old.with_area(non_negative.where(F.greatest("old", "new") > 0))

    one_row = spark.range(1, numPartitions=1).select()
    month_spine = explode_values(
        explode_values(one_row, "yr", years, "int"), "month", MONTHS, "int"
    )
    before, after = F.col("old"), F.col("new")
    return (
        cells.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(month_start())
        .agg(
            total(before * F.col("area_m2")).alias("old_kg"),
            total(after * F.col("area_m2")).alias("new_kg"),
            F.count_if(after == 0).alias("n_lost"),
            F.count_if(before == 0).alias("n_gained"),
            F.count_if((before > 0) & (after > 0) & (before != after)).alias(
                "n_changed"
            ),
            F.count_if(before == after).alias("n_same"),
        )
    )


def fire_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly raster files with their year, provisional status and content counts, flagging duplicate years.

    Use this before a run to find empty files, missing months and conflicting files for a year, and to see which
    file supplies the coordinates (``gives_static``).
    """
    return describe_fire_files(
        load(spark, data_dir, "source_files"), load(spark, data_dir, "fire_rasters")
    )


def ingest_raster_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode compressed raster chunks into a table of raster rows, quarantining corrupt chunks.

    Returns ``chunk_id`` and the strip columns. A corrupt chunk produces no raster rows and doesn't fail the job.
    """
    path = run_folder(spark, "raster-rows")
    ingest_chunks(load(spark, data_dir, "raster_chunks"), path)
    return read_ingested_rows(spark, path)


def replace_beta_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yearly burned mass per cell, overwriting provisional years with the incoming final files.

    Returns ``yr, iy, ix, dm_kg`` and each year's current source ``file_path``. A year never mixes data from two files.
    """
    path = run_folder(spark, "yearly-mass")
    for folder in (RAW_FOLDER, INCOMING_FOLDER):
        load_yearly_mass(RasterArchive.load(spark, data_dir, folder), path)
    return read_table(spark, path)


def compare_beta_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming file with the provisional file for the same year, month by month.

    Review this before replacing a year. Returns both burned masses and the number of cells that stopped burning,
    started burning, changed or were unchanged.
    """
    return compare_issues(
        RasterArchive.load(spark, data_dir),
        RasterArchive.load(spark, data_dir, INCOMING_FOLDER),
    )
