"""Streaming queries over inventory lines and yearly values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.numbers import array_sum, is_known, or_zero
from airledger.functions.units import mass_factor
from airledger.operators.labels import map_labels
from airledger.operators.partitions import has_hot_key
from airledger.plans.inventory.rules import filter_reportable, flag_invalid_labels
from airledger.session import run_concurrently
from airledger.sources.inputs import load
from airledger.sources.release import parse_headers, parse_lines
from airledger.sources.sheets import load_sector_mapping
from airledger.sources.tables import append_batch, read_table, read_upserted
from airledger.streaming.feed import Feed, backfill, deduplicate_stream
from airledger.vocabulary import INVENTORY_LABELS

SECTOR_TOTALS_KEY = ("em", "country", "report_sector", "yr")


def start_line_intake(feed: Feed, source_files: DataFrame) -> StreamingQuery:
    """Start a query that ingests lines into the ``accepted``, ``quarantine`` and ``tallies`` tables.

    Lines are parsed using their file's header. Writes are idempotent: each table tracks its last committed batch, so
    retrying a failed batch adds no duplicates.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        accepted = lines.where(F.isnull("reason")).select(
            "line_id", "file_path", *INVENTORY_LABELS, "years", "amounts"
        )
        rejected = lines.where(F.isnotnull("reason")).select(
            "line_id", "file_path", "reason", "line_text"
        )
        lines.persist()
        try:
            append_batch(accepted, feed.path("accepted"), batch_id)
            run_concurrently(
                lines.sparkSession,
                lambda: append_batch(rejected, feed.path("quarantine"), batch_id),
                lambda: append_batch(
                    _count_lines_by_file(lines), feed.path("tallies"), batch_id
                ),
            )
        finally:
            lines.unpersist()

    validated = flag_invalid_labels(
        parse_lines(feed.read("inventory_lines"), parse_headers(source_files))
    )
    return feed.start(validated.writeStream.foreachBatch(write_batch))


def read_file_totals(feed: Feed) -> DataFrame:
    """Return running totals per file, summed over all batches written by ``start_line_intake``."""
    return _sum_counts_by_file(read_table(feed.spark, feed.path("tallies")))


def start_sector_totals(
    feed: Feed, mapping: DataFrame, salted: bool = True
) -> StreamingQuery:
    """Start a query that upserts emissions (Mt) by species, country, reporting sector and year into ``totals``.

    Each series is counted once per year. ``salted`` is passed to ``deduplicate_stream``; it does not affect the totals
    but must stay the same across restarts.
    """
    values = filter_reportable(feed.read("inventory_values")).select(
        "series_id", "yr", "em", "country", "sector", "amount"
    )
    totals = (
        deduplicate_stream(
            map_labels(values, mapping).drop("sector"),
            ["series_id", "yr", "report_sector"],
            salted,
        )
        .groupBy(*SECTOR_TOTALS_KEY)
        .agg(
            (F.sum("amount") * mass_factor("kt", "Mt")).alias("amount_mt"),
            F.count("*").alias("n_series"),
        )
    )
    return feed.start_upserts(totals, "totals", SECTOR_TOTALS_KEY)


def _count_lines_by_file(lines: DataFrame) -> DataFrame:
    is_accepted = F.isnull("reason")
    values = F.when(is_accepted, F.filter("amounts", is_known))
    counts = lines.withColumn("values", values).select(
        "file_path",
        is_accepted.cast("int").alias("n_accepted"),
        (~is_accepted).cast("int").alias("n_rejected"),
        F.array_size("values").alias("n_values"),
        (F.array_size("amounts") - F.array_size("values")).alias("n_missing"),
        array_sum("values").alias("total_kt"),
    )
    return _sum_counts_by_file(counts)


def _sum_counts_by_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_path").agg(
        *(or_zero(F.sum(name)).alias(name) for name in counts.columns[1:])
    )


def stream_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all inventory lines and return totals per file.

    The result has each file's accepted and rejected line counts, plus ``n_values``, ``n_missing`` and ``total_kt``
    for the accepted lines.
    """
    source_files = load(spark, data_dir, "source_files")
    feed = backfill(
        spark,
        data_dir,
        "inventory_lines",
        lambda feed: start_line_intake(feed, source_files),
    )
    return read_file_totals(feed)


def stream_inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored inventory values and return totals by country and reporting sector.

    Unlike the batch job, this deduplicates values before aggregating. The result includes ``amount_mt`` and
    ``n_series``.
    """
    mapping = load_sector_mapping(spark, data_dir)
    # A stored table can be checked for skew up front, and scanning its keys is much cheaper than salting them.
    salted = has_hot_key(load(spark, data_dir, "inventory_values"), "series_id", "yr")
    feed = backfill(
        spark,
        data_dir,
        "inventory_values",
        lambda feed: start_sector_totals(feed, mapping, salted),
    )
    return read_upserted(spark, feed.path("totals"), SECTOR_TOTALS_KEY)
