"""Anomalies, trends and uncertainty of burned dry matter by country.

The input is ``CountryFires.monthly``. Each time series has one value per year in the archive, with 0 for years
without fire, so it is stored as a short array in a single row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import median_of_sorted, or_zero
from airledger.functions.periods import MONTHS, month_start
from airledger.operators.aggregate import sum_by
from airledger.operators.reshape import explode_values, to_vectors, year_numbers
from airledger.plans.fire.countries import CountryFires

# Relative tolerance: two yearly values are tied if they differ by at most this fraction of the larger one.
TREND_TOLERANCE = 1e-6

_SERIES_PER_STEP = 512


def monthly_anomalies(monthly_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute monthly z-scores per country from each calendar month's mean and standard deviation over all years."""
    totals = sum_by(
        monthly_df.withColumn("month_start", month_start()),
        ["country", "month_start"],
        ["dm_kg"],
    )
    mass_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_start", "dm_kg"))
    ).alias("burned")
    all_months = explode_values(
        explode_values(
            totals.groupBy("country").agg(mass_by_month), "month", MONTHS, "int"
        ),
        "yr",
        years,
        "int",
    )
    zero_filled = all_months.select(
        "country",
        "month",
        month_start(),
        or_zero(F.try_element_at("burned", month_start())).alias("dm_kg"),
    )
    month_window = Window.partitionBy("country", "month")
    stats = zero_filled.withColumns(
        {
            "usual_kg": F.avg("dm_kg").over(month_window),
            "spread_kg": F.stddev_pop("dm_kg").over(month_window),
        }
    )
    return stats.withColumn(
        "z_score", F.try_divide(F.col("dm_kg") - F.col("usual_kg"), "spread_kg")
    ).drop("month")


def robust_trends(monthly_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the Theil-Sen slope and Mann-Kendall counts of increases and decreases per country and fire type."""
    points = F.arrays_zip(year_numbers(years).alias("yr"), F.col("series").alias("kg"))
    series = to_vectors(
        monthly_df, ["country", "fire_type"], years, "dm_kg"
    ).withColumn("points", points)

    def compute_pairwise_changes(later: Column, index: Column) -> Column:
        def compute_change(earlier: Column) -> Column:
            delta = later["kg"] - earlier["kg"]
            exceeds_tolerance = F.abs(delta) > TREND_TOLERANCE * F.greatest(
                later["kg"], earlier["kg"]
            )
            slope = delta / (later["yr"] - earlier["yr"])
            return F.struct(
                slope.alias("slope"),
                F.when(exceeds_tolerance, F.signum(delta)).alias("sign"),
            )

        return F.transform(F.slice("points", 1, index), compute_change)

    return series.withColumn(
        "changes", F.flatten(F.transform("points", compute_pairwise_changes))
    ).select(
        "country",
        "fire_type",
        F.array_size(F.array_remove("series", 0.0)).alias("n_fire_years"),
        median_of_sorted(F.sort_array("changes.slope")).alias("slope_kg"),
        F.array_size(F.filter("changes.sign", lambda sign: sign > 0)).alias("n_rising"),
        F.array_size(F.filter("changes.sign", lambda sign: sign < 0)).alias(
            "n_falling"
        ),
    )


def bootstrap_means(
    monthly_df: DataFrame, years: Sequence[int], n_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Return each country's mean yearly dry matter with its bootstrap standard error and 90% confidence interval.

    All countries use the same seeded draws, so the result doesn't depend on row order or partitioning.
    """
    n_years = len(years)

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.random.default_rng(seed).multinomial(
                n_years, np.full(n_years, 1 / n_years), n_resamples
            )
            for start in range(0, batch.num_rows, _SERIES_PER_STEP):
                chunk = batch.slice(start, _SERIES_PER_STEP)
                series = chunk["series"].flatten().to_numpy().reshape(-1, n_years)
                # Subtract the minimum so that a constant series has a standard error of exactly 0.
                series_min = series.min(axis=1)
                shifted_means = (series - series_min[:, None]) @ draws.T / n_years
                low, high = (
                    np.quantile(
                        shifted_means, [0.05, 0.95], axis=1, method="inverted_cdf"
                    )
                    + series_min
                )
                estimates = {
                    "mean_kg": series.mean(axis=1),
                    "error_kg": shifted_means.std(axis=1),
                }
                yield pa.record_batch(
                    {
                        "country": chunk["country"],
                        **estimates,
                        "low_kg": low,
                        "high_kg": high,
                    }
                )

    schema = (
        "country string, mean_kg double, error_kg double, low_kg double, high_kg double"
    )
    means = to_vectors(monthly_df, ["country"], years, "dm_kg").mapInArrow(
        resample, schema
    )
    return means.select("country", F.lit(n_years).alias("n_years"), *means.columns[1:])


def fire_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly burned dry matter with the long-term mean for that calendar month.

    ``z_score`` distinguishes anomalous months from normal seasonality. Months without fire count as 0.
    """
    fires = CountryFires.load(spark, data_dir)
    return monthly_anomalies(fires.monthly(), fires.archive.years)


def fire_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate robust long-term trends in burned dry matter for each country and fire type.

    ``slope_kg`` is the median change per year over all pairs of years, so it is robust to a single extreme fire.
    """
    fires = CountryFires.load(spark, data_dir)
    return robust_trends(fires.monthly(), fires.archive.years)


def bootstrap_fire_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for each country's mean yearly burned dry matter by resampling years.

    Returns ``mean_kg``, its standard error ``error_kg``, and the 5% and 95% quantiles ``low_kg`` and ``high_kg``.
    """
    fires = CountryFires.load(spark, data_dir)
    return bootstrap_means(fires.monthly(), fires.archive.years)
