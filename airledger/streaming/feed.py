"""Shared streaming utilities: Parquet file source, checkpointing, and backfills from a stored table."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airledger.operators.partitions import task_count
from airledger.sources.inputs import SCHEMAS, input_path, require_inputs
from airledger.sources.tables import upsert_batch
from airledger.sources.workspace import run_folder

# These streams accept arbitrarily late data, so no watermark bounds their state. Use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()

# Each open state store partition holds off-heap write buffers. availableNow queries unload a partition when its task
# finishes, so executor memory scales with the number of cores rather than the number of partitions.
_UNLOAD_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

# Maximum number of tasks that one key's duplicates are spread across during salted deduplication.
_DEDUP_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Feed:
    """Configuration for a stream that reads Parquet from ``inbox`` and writes to ``output``.

    Files or directories must appear in ``inbox`` atomically. With a trigger ``interval`` such as ``"5 minutes"``, the
    query keeps running; without one, it processes the available data and stops. Both modes resume from the checkpoint
    on restart. ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first
    run. A backlog is processed in micro-batches of ``batch_bytes``, so a failure reprocesses at most one batch.
    """

    spark: SparkSession
    inbox: str
    output: str
    interval: str | None = None
    state_partitions: int | None = None
    batch_bytes: int = 256 * 1024**3

    def read(self, table: str) -> DataFrame:
        """Read the inbox as a stream, using the given input table's schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.batch_bytes
        ).parquet(self.inbox)

    def delivered(self, table: str) -> DataFrame:
        """Read the current contents of the inbox as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def path(self, name: str) -> str:
        """Return the output path for the named table."""
        return f"{self.output}/{name}"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
            .start()
        )

    def start_upserts(
        self, aggregates: DataFrame, name: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch's updated aggregates into the named table."""
        path = self.path(name)
        writer = aggregates.writeStream.outputMode("update")
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        unload_conf = {} if self.interval else {_UNLOAD_SETTING: "true"}
        with _SETTINGS_LOCK, _temporary_settings(
            self.spark, _STATE_SETTINGS | partition_conf | unload_conf
        ):
            return self.start(
                writer.foreachBatch(
                    lambda df, batch_id: upsert_batch(df, path, keys, batch_id)
                )
            )


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], salted: bool = True
) -> DataFrame:
    """Deduplicate a stream by ``keys``, keeping the first row seen across all micro-batches.

    Spark's streaming deduplication sends all rows with the same key to one task. To avoid stragglers on hot keys,
    rows are first deduplicated with a salt derived from the input partition. This shuffles and stores every key
    twice, so disable ``salted`` if the data is not skewed. The setting cannot change after the first run.
    """
    if salted:
        salt = F.spark_partition_id() % _DEDUP_SALT_BUCKETS
        df = df.withColumn("salt", salt).dropDuplicates([*keys, "salt"]).drop("salt")
    return df.dropDuplicates(list(keys))


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[[Feed], StreamingQuery],
) -> Feed:
    """Backfill a new stream from a stored table, reading its files in place.

    The query processes all available data, then restarts once from its checkpoint to pick up files that arrived in
    the meantime. The number of state partitions is derived from the table's row count.
    """
    require_inputs(spark, data_dir, [table])
    # Use a glob: the file source requires a directory or a glob pattern, and the table may be a single file.
    feed = Feed(
        spark,
        input_path(data_dir, f"{{{table}}}"),
        run_folder(spark, f"{table}-stream"),
    )
    feed = replace(
        feed, state_partitions=task_count(spark, feed.delivered(table).count())
    )
    for _ in range(2):
        start_query(feed).awaitTermination()
    return feed


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit. A query started in the block keeps its own copy."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
