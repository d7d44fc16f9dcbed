"""Repartitioning with a partition count derived from the row count.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. Strips and series
compress well but explode into many rows, so the tasks that sort or aggregate them are sized by row count instead.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import look_up
from airledger.functions.numbers import or_zero
from airledger.operators.bounded import collect_bounded, size_limit

ROWS_PER_TASK_SETTING = "spark.airledger.rowsPerTask"
ROWS_PER_TASK = 500_000

# Number of hash buckets for counting keys. Caps the partial counts each task shuffles, regardless of key cardinality.
_KEY_BUCKETS = 1024


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to bound the rows per task and keep every core busy."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def has_hot_key(df: DataFrame, *keys: str) -> bool:
    """Check for skew: whether any key has enough rows to double its task's load in a shuffle on ``keys``."""
    bucket_counts = df.groupBy(F.pmod(F.hash(*keys), F.lit(_KEY_BUCKETS))).count()
    n_rows, max_bucket_size = bucket_counts.agg(
        or_zero(F.sum("count")), or_zero(F.max("count"))
    ).first()
    return max_bucket_size - n_rows / _KEY_BUCKETS > n_rows / task_count(
        df.sparkSession, n_rows
    )


def repartition_by_keys(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, deriving the number of partitions from the row count.

    If ``n_rows`` is not given, counting the rows costs an extra scan.
    """
    return df.repartition(
        task_count(df.sparkSession, df.count() if n_rows is None else n_rows), *keys
    )


def repartition_within_years(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition each year by ``keys`` in proportion to its row count, and add the partition ID as ``part``.

    Each partition holds a single year, so it writes one file to a table partitioned by year. Windows and
    aggregations whose keys include ``part`` need no further shuffle.
    """
    spark = df.sparkSession
    counts = collect_bounded(
        df.groupBy("yr").count().dropna(), size_limit(spark, "maxFiles"), "years"
    ).to_pydict()
    n_rows = sum(counts["count"])
    n_tasks = task_count(spark, n_rows)
    parts_per_year = {
        year: math.ceil(n_tasks * count / n_rows)
        for year, count in zip(*counts.values(), strict=True)
    }
    offsets = dict(
        zip(
            parts_per_year, accumulate(parts_per_year.values(), initial=0), strict=False
        )
    )
    offset, n_parts = (
        look_up("yr", by_year).cast("int") for by_year in (offsets, parts_per_year)
    )
    with_part_id = df.withColumn(
        "part", or_zero(offset + F.pmod(F.hash(*keys), n_parts))
    )
    return with_part_id.repartitionById(max(sum(parts_per_year.values()), 1), "part")
