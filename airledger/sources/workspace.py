"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What lies there survives the loss of any executor.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a scratch folder in the session's warehouse."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    ).rstrip("/")


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a run with no explicit output path."""
    return f"{shared_folder(spark)}/airledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, for large results that benefit from filter pushdown or column pruning."""
    spark = rows.sparkSession
    path = run_folder(spark, "staged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
