"""Joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.bounded import broadcast_if_few_rows


def fan_out_join(
    df: DataFrame, other: DataFrame, key: str, rows_per_task: int = 50_000
) -> DataFrame:
    """Run a salted inner join for distinct rows that each have hundreds of matches. ``df`` is scanned several times.

    Adaptive query execution sizes tasks by their input, which is a poor estimate when the output is much larger. Each
    key is instead salted in proportion to its row count, matching rows in ``other`` are replicated per salt value,
    and the number of tasks scales with the row count of ``df``.
    """
    n_salts = F.ceil(F.count("*") / rows_per_task).alias("n_slices")
    salts = broadcast_if_few_rows(df.groupBy(key).agg(n_salts))
    salted = df.join(salts, key).withColumn(
        "slice", F.pmod(F.xxhash64(*df.columns), F.col("n_slices"))
    )
    replicated = other.join(salts, key).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    n_tasks = max(
        df.count() // rows_per_task, df.sparkSession.sparkContext.defaultParallelism
    )
    left, right = (
        side.drop("n_slices").repartition(n_tasks, key, "slice")
        for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), [key, "slice"]).drop("slice")
