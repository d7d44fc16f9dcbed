"""Cluster grid cells into fire regimes by their seasonal burning pattern."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.periods import MONTHS
from airledger.operators.bounded import broadcast_if_small
from airledger.plans.fire.cell_statistics import by_calendar_month
from airledger.sources.rasters import RasterArchive
from airledger.sources.tables import read_table, write_table
from airledger.sources.workspace import run_folder, stage_as_parquet

_MIN_TASKS = 8
_CELLS_PER_TASK = 250_000
_MAX_ATTEMPTS = 5


def build_seasonal_profiles(archive: RasterArchive) -> DataFrame:
    """Compute ``peak_month`` and ``profile`` (dry matter share per calendar month) for each cell that has burned."""
    sums = by_calendar_month(archive.burning_cells(), ["iy", "ix"])
    return sums.select(
        "iy",
        "ix",
        "peak_month",
        F.transform("months", lambda dm: dm / F.col("dm")).alias("profile"),
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, n_regimes: int = 6
) -> DataFrame:
    """Assign each cell a k-means ``regime`` and its ``distance`` to the centroid, and write out the centroids."""
    profiles = stage_as_parquet(profiles)
    n_cells = profiles.count()
    if n_cells:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_kmeans(vectors, n_cells, n_regimes).transform(vectors)
    else:
        clustered = profiles.withColumn("regime", F.lit(0))

    centroid = F.array(*(F.avg(F.col("profile")[month - 1]) for month in MONTHS)).alias(
        "mean_profile"
    )
    write_table(
        clustered.groupBy("regime").agg(centroid, F.count("*").alias("n_cells")),
        centroids_path,
    )
    distance = F.sqrt(
        sum(
            (F.col("profile")[month - 1] - F.col("mean_profile")[month - 1]) ** 2
            for month in MONTHS
        )
    )
    centroids = broadcast_if_small(read_table(profiles.sparkSession, centroids_path))
    return clustered.join(centroids, "regime").select(
        "iy", "ix", "peak_month", "regime", distance.alias("distance")
    )


def _fit_kmeans(vectors: DataFrame, n_cells: int, n_regimes: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialisation leaves a cluster empty.

    Initial centroids are sampled per partition, so partitioning and row order are derived from the data alone to
    keep runs reproducible.
    """
    partitioned = vectors.repartition(
        _MIN_TASKS + n_cells // _CELLS_PER_TASK, "iy", "ix"
    ).sortWithinPartitions("iy", "ix")
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=n_regimes,
            predictionCol="regime",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=60,
            tol=2e-3,
        )
        model = kmeans.fit(partitioned)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            n_nonempty == n_regimes
            or n_nonempty
            == vectors.select("profile").distinct().limit(n_regimes).count()
        ):
            break
    return model


def cluster_fire_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every cell that has burned to one of six regimes by its seasonal burning pattern.

    Returns ``iy, ix, peak_month, regime`` and the Euclidean ``distance`` between the cell's twelve monthly shares
    and its regime's centroid.
    """
    return cluster_profiles(
        build_seasonal_profiles(RasterArchive.load(spark, data_dir)),
        run_folder(spark, "fire-regimes"),
    )
