"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.labels import argmax_label
from airledger.functions.numbers import or_zero


def summarise_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per string column with its null count, distinct count, min, max and most frequent value.

    Values are compared exactly and ordered by code point. All columns are profiled in a single pass.
    """
    counts = (
        df.unpivot([], list(labels), "label_name", "label")
        .groupBy("label_name", "label")
        .count()
    )
    label_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("label_name")
    )
    non_null_count = F.when(F.isnotnull("label"), F.col("count"))
    return (
        counts.unionByName(label_names, allowMissingColumns=True)
        .groupBy("label_name")
        .agg(
            or_zero(F.sum(F.when(F.isnull("label"), F.col("count")))).alias("n_null"),
            F.count("label").alias("n_distinct"),
            F.min("label").alias("min_label"),
            F.max("label").alias("max_label"),
            argmax_label("label", non_null_count).alias("top_label"),
            or_zero(F.max(non_null_count)).alias("top_rows"),
        )
    )
