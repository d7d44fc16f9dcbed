"""Running sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.sources.workspace import checkpoint


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    look_ahead: str | None = None,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    If ``look_ahead`` is set, also add that column's value from the group's next row as ``following``. Keys must be
    non-null, and ``order_cols`` must uniquely identify each row within its group.

    A window partitioned by the keys would send an entire group to one task. Instead, rows are range-partitioned
    evenly, so a large group spans many partitions. Windows run within each partition, and one summary row per group
    and partition supplies the offset from the preceding partitions.
    """
    partitioned = df.withColumn("weight", weight).repartitionByRange(*keys, *order_cols)
    checkpointed = checkpoint(partitioned.withColumn("slice", F.spark_partition_id()))
    lead_value = F.struct(look_ahead) if look_ahead else F.lit(0)

    group_window = Window.partitionBy(*keys)
    partition_totals = checkpointed.groupBy(*keys, "slice").agg(
        F.sum("weight").alias("weight"),
        F.min_by(lead_value, F.struct(*order_cols)).alias("head"),
    )
    summaries = partition_totals.select(
        *keys,
        "slice",
        (F.sum("weight").over(group_window.orderBy("slice")) - F.col("weight")).alias(
            "carried"
        ),
        F.sum("weight").over(group_window).alias("group_total"),
        F.lead("head").over(group_window.orderBy("slice")).alias("next_head"),
    )

    local_window = Window.partitionBy(*keys, "slice").orderBy(*order_cols)
    new_cols = [
        (F.col("carried") + F.sum("weight").over(local_window)).alias("running"),
        "group_total",
    ]
    if look_ahead:
        new_cols.append(
            F.coalesce(F.lead(lead_value).over(local_window), "next_head")[
                look_ahead
            ].alias("following")
        )
    return checkpointed.join(summaries, [*keys, "slice"]).select(*df.columns, *new_cols)
