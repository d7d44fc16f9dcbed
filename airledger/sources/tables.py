"""Parquet result tables that support full overwrite, partition overwrite, append and upsert.

Each folder is published atomically (see ``outputs``), so an interrupted job can safely be rerun.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.operators.aggregate import latest_by
from airledger.operators.labels import upsert_rows
from airledger.sources import files
from airledger.sources.outputs import (
    PublicationMetadata,
    new_staging_folder,
    publish,
    publish_folders,
    published,
    require_published,
)

# Above this many batch folders, the most recent ones are compacted to keep reads cheap.
MAX_BATCH_FOLDERS = 16


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table's published rows."""
    return _read_batches(spark, path, _list_batch_ranges(spark, path))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **parameters: Any
) -> None:
    """Overwrite the entire table with ``rows``."""
    staging_dir = new_staging_folder(rows.sparkSession, path)
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    publish(
        rows.sparkSession,
        staging_dir,
        path,
        PublicationMetadata(parameters, rows.schema.jsonValue()),
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], values: Iterable[Any] = ()
) -> None:
    """Overwrite the partitions present in ``rows``, by the first ``partition_by`` column, leaving others untouched.

    Partitions listed in ``values`` are always overwritten, so they are emptied if ``rows`` has no data for them.
    """
    spark = rows.sparkSession
    if published(spark, path) is None:
        write_table(rows, path, partition_by)
        return
    staging_dir = new_staging_folder(spark, path)
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    existing = files.list_partition_folders(spark, path)
    to_clear = (existing[value] for value in map(str, values) if value in existing)
    publish_folders(
        spark,
        staging_dir,
        path,
        sorted({*files.list_partition_folders(spark, staging_dir).values(), *to_clear}),
    )


def overwrite_with_batch(rows: DataFrame, path: str, batch_id: int = 0) -> None:
    """Overwrite the table, writing ``rows`` as its first batch."""
    staging_dir = new_staging_folder(rows.sparkSession, path)
    rows.write.parquet(f"{staging_dir}/{_batch_folder_name((batch_id, batch_id))}")
    publish(
        rows.sparkSession,
        staging_dir,
        path,
        PublicationMetadata(schema=rows.schema.jsonValue()),
    )


def append_batch(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append rows to the table. A batch whose ID isn't greater than the last written ID is skipped as a replay."""
    _add_batch(rows, path, batch_id, keys=())


def upsert_batch(
    rows: DataFrame, path: str, keys: Sequence[str], batch_id: int | None = None
) -> None:
    """Upsert rows, one per key, into a table that is read with ``read_upserted``.

    Only changed rows are written. Older rows are compacted only once the changes reach a comparable size, so the
    cost scales with the volume of changes rather than the size of the table.
    """
    _add_batch(rows, path, batch_id, keys)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read the most recently written row for each key."""
    return _merge_batches(spark, path, _list_batch_ranges(spark, path), keys)


def _add_batch(
    rows: DataFrame, path: str, batch_id: int | None, keys: Sequence[str]
) -> None:
    spark = rows.sparkSession
    batches = _list_batch_ranges(spark, path)
    if not batches:
        overwrite_with_batch(rows, path, batch_id or 0)
        return
    next_id = batches[-1][1] + 1
    if batch_id is not None and batch_id < next_id:
        # A stateful stream commits its state only when the batch is computed, so a replayed batch must still run.
        rows.write.format("noop").mode("append").save()
        return
    batches.append((batch_id or next_id,) * 2)
    _write_batches(rows, path, batches[-1])
    if len(batches) > MAX_BATCH_FOLDERS:
        sizes = [
            files.size_in_bytes(spark, f"{path}/{_batch_folder_name(span)}")
            for span in batches
        ]
        start = len(batches) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        to_compact = batches[start:]
        _write_batches(
            _merge_batches(spark, path, to_compact, keys),
            path,
            (to_compact[0][0], to_compact[-1][1]),
            in_place_of=to_compact,
        )


def _write_batches(
    rows: DataFrame, path: str, span: tuple[int, int], in_place_of: Sequence[tuple] = ()
) -> None:
    staging_dir = new_staging_folder(rows.sparkSession, path)
    rows.write.parquet(f"{staging_dir}/{_batch_folder_name(span)}")
    publish_folders(
        rows.sparkSession,
        staging_dir,
        path,
        [_batch_folder_name(span), *map(_batch_folder_name, in_place_of)],
    )


def _list_batch_ranges(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """List each folder's batch ID range in order, skipping superseded folders left by an interrupted compaction."""
    matches = (
        re.fullmatch(r"batches-(\d+)-(\d+)", name)
        for name in files.list_names(spark, path)
    )
    spans = sorted((int(match[1]), int(match[2])) for match in matches if match)
    return [
        (start, end)
        for start, end in spans
        if sum(first <= start and end <= last for first, last in spans) == 1
    ]


def _batch_folder_name(span: tuple[int, int]) -> str:
    return "batches-{}-{}".format(*span)


def _merge_batches(
    spark: SparkSession, path: str, batches: Sequence[tuple], keys: Sequence[str]
) -> DataFrame:
    if not keys or len(batches) < 2:
        return _read_batches(spark, path, batches)
    base, *deltas = (
        _read_batches(spark, path, [span]).withColumn("batch", F.lit(span[1]))
        for span in batches
    )
    changes = (
        latest_by(reduce(DataFrame.union, deltas), keys, ["batch"])
        if len(deltas) > 1
        else deltas[0]
    )
    return upsert_rows(base, changes, keys).drop("batch")


def _read_batches(
    spark: SparkSession, path: str, batches: Sequence[tuple]
) -> DataFrame:
    schema = StructType.fromJson(require_published(spark, path).schema)
    folders = [f"{path}/{_batch_folder_name(span)}" for span in batches] or [path]
    return spark.read.schema(schema).parquet(*folders).select(*schema.names)
