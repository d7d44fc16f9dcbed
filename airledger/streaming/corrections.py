"""Streaming jobs for corrections, which can arrive out of order, weeks late and more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.periods import SECONDS_PER_DAY, seconds_between
from airledger.operators.aggregate import latest_by
from airledger.plans.inventory.corrections import (
    DELETE,
    MERGE_KEY,
    PRECEDENCE_COLUMNS,
    prepare_valid_fixes,
)
from airledger.sources.tables import read_upserted
from airledger.streaming.feed import Feed, backfill, deduplicate_stream

ACTIVITY_KEY = ("country", "window_start")


def start_latest_fixes(feed: Feed) -> StreamingQuery:
    """Start a query that upserts the latest fix for each series and year into ``latest``.

    Deletes are retained as tombstones, so an older fix can't restore a deleted key.
    """
    fixes = prepare_valid_fixes(feed.read("inventory_fixes")).select(
        *MERGE_KEY, "fix_id", "op", "issued_at", "amount"
    )
    latest = latest_by(
        deduplicate_stream(fixes, ["fix_id"]),
        MERGE_KEY,
        PRECEDENCE_COLUMNS,
        n_fixes=F.count("*"),
    )
    return feed.start_upserts(latest, "latest", MERGE_KEY)


def start_fix_activity(feed: Feed) -> StreamingQuery:
    """Start a query that upserts fix counts and delays per country into ``activity``.

    Uses 7-day windows on ``issued_at``, with a new window starting every midnight.
    """
    fixes = (
        feed.read("inventory_fixes")
        .where(F.isnotnull("country"))
        .select(
            "fix_id",
            "country",
            "op",
            "issued_at",
            seconds_between("issued_at", "received_at").alias("delay"),
        )
    )
    weekly_activity = (
        deduplicate_stream(fixes, ["fix_id"])
        .groupBy(
            "country",
            F.window("issued_at", "7 days", "1 day")["start"]
            .cast("date")
            .alias("window_start"),
        )
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_if(F.col("op") == DELETE).alias("n_deletes"),
            F.count_if(F.col("delay") > SECONDS_PER_DAY).alias("n_late"),
            F.max(F.floor("delay").cast("long")).alias("max_delay_s"),
        )
    )
    return feed.start_upserts(weekly_activity, "activity", ACTIVITY_KEY)


def stream_latest_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all fixes as a stream and return the latest correction for each series and year.

    Each row has the latest fix's ``fix_id, op, issued_at, amount`` and ``n_fixes``, the number of fixes for that
    key, including the latest.
    """
    feed = backfill(spark, data_dir, "inventory_fixes", start_latest_fixes)
    return read_upserted(spark, feed.path("latest"), MERGE_KEY)


def stream_fix_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all fixes as a stream and return correction metrics per country over 7-day sliding windows.

    Returns ``n_fixes``, ``n_deletes``, ``n_late`` (fixes that took over a day to arrive) and ``max_delay_s`` per
    ``country`` and ``window_start``.
    """
    feed = backfill(spark, data_dir, "inventory_fixes", start_fix_activity)
    return read_upserted(spark, feed.path("activity"), ACTIVITY_KEY)
