"""Streaming queries over fire raster strips."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.numbers import or_zero
from airledger.functions.periods import month_start, year_from_filename
from airledger.operators.bounded import distinct_values
from airledger.plans.fire.countries import CountryFires, load_fires_and_factors
from airledger.plans.fire.factors import EmissionFactors
from airledger.sources.files import list_partition_folders
from airledger.sources.rasters import RasterArchive, in_folder, is_provisional
from airledger.sources.tables import read_table, replace_partitions
from airledger.sources.workspace import stage_as_parquet
from airledger.streaming.feed import Feed, backfill

ALERTS_SCHEMA = (
    "month_start date, iy int, ix int, dm double, record_dm double, first_fire boolean"
)


def start_country_totals(
    feed: Feed, fires: CountryFires, factors: EmissionFactors
) -> StreamingQuery:
    """Start a query that writes yearly emissions (kt) by country, fire type and species to ``totals``.

    Uses the grids and country mask from ``fires``. All strips of a raster file must arrive together. The size-limited
    micro-batches are only used to discover file paths; files for years not yet stored are then read in full from the
    inbox. The query is therefore stateless and never rewrites or recomputes a stored year, regardless of batch
    boundaries or retries.
    """
    folder = fires.archive.folder
    path = feed.path("totals")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_stored = year_from_filename("file_path").isin(
            list(map(int, list_partition_folders(feed.spark, path)))
        )
        new_files = distinct_values(batch_df.distinct().where(~is_stored), "file_path")
        strips = feed.delivered("fire_rasters").where(
            F.col("file_path").isin(new_files)
        )
        emissions = factors.apply(
            replace(fires, archive=RasterArchive(strips, folder)).yearly(),
            ["dm_kg"],
            "kt",
        )
        totals = emissions.select(
            "country", "fire_type", "em", "yr", F.col("dm_kg").alias("amount_kt")
        )
        replace_partitions(totals.where(F.col("amount_kt") > 0), path, ["yr"])

    dm_strips = feed.read("fire_rasters").where(
        in_folder(folder) & F.col("dataset").endswith("/DM")
    )
    return feed.start(
        dm_strips.select("file_path").writeStream.foreachBatch(write_batch)
    )


def compute_cell_maxima(archive: RasterArchive) -> DataFrame:
    """Return the maximum monthly dry matter (``record_dm``) per burned cell, excluding provisional files."""
    return (
        archive.where(~is_provisional())
        .burning_cells()
        .groupBy("iy", "ix")
        .agg(F.max("dm").alias("record_dm"))
    )


def start_alerts(feed: Feed, cell_maxima: DataFrame) -> StreamingQuery:
    """Start a query that emits an alert when a cell's provisional monthly dry matter exceeds its historical maximum.

    ``cell_maxima`` is static. Spark's built-in Parquet sink appends each alert to ``alerts`` exactly once.
    """
    monthly_cells = (
        RasterArchive(feed.read("fire_rasters")).where(is_provisional()).burning_cells()
    )
    joined = monthly_cells.join(cell_maxima, ["iy", "ix"], "left").withColumn(
        "record_dm", or_zero("record_dm")
    )
    alerts = joined.where(F.col("dm") > F.col("record_dm")).select(
        month_start(),
        "iy",
        "ix",
        "dm",
        "record_dm",
        (F.col("record_dm") == 0).alias("first_fire"),
    )
    return feed.start(
        alerts.writeStream.format("parquet").option("path", feed.path("alerts"))
    )


def stream_fire_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all yearly files, in any order, and return fire emissions by country.

    The result matches the non-zero rows of ``grid_to_country``. Each year is computed only once.
    """
    fires, factors = load_fires_and_factors(spark, data_dir)
    start_query = partial(start_country_totals, fires=fires, factors=factors)
    feed = backfill(spark, data_dir, "fire_rasters", start_query)
    return read_table(spark, feed.path("totals"))


def stream_fire_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raster strips and return the resulting alerts.

    Each alert includes ``dm`` and the historical maximum it exceeded, ``record_dm``. ``first_fire`` flags cells that
    had never burned.
    """
    cell_maxima = stage_as_parquet(
        compute_cell_maxima(RasterArchive.load(spark, data_dir))
    )
    feed = backfill(
        spark, data_dir, "fire_rasters", lambda feed: start_alerts(feed, cell_maxima)
    )
    return spark.read.schema(ALERTS_SCHEMA).parquet(feed.path("alerts"))
