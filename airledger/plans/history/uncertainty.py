"""Uncertainty ranges for national and world totals.

Each amount is modelled as its estimate times two independent errors with mean 1. One is country-specific (activity
data or dry matter). The other is shared by all countries for a given species and sector (the emission factor).
National errors average out in the world total, while shared errors do not. Under this model, variances can be
computed exactly from sums and sums of squares, so no Monte Carlo sampling is needed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.labels import look_up
from airledger.functions.numbers import sum_if
from airledger.operators.aggregate import sum_by, sum_with_world
from airledger.operators.reshape import to_long
from airledger.plans.history.national import FIRE, INVENTORY, SERIES_KEY, Sources

# Assumed relative standard errors of emission factors: small for CO2, which is determined by fuel carbon content,
# and large for particulates, which depend on combustion conditions.
FACTOR_ERRORS = {
    "CO2": 0.05,
    "SO2": 0.15,
    "NOx": 0.2,
    "CH4": 0.25,
    "CO": 0.25,
    "BC": 0.5,
    "OC": 0.5,
}


@dataclass(frozen=True)
class ErrorModel:
    """Relative standard errors. The defaults are plausible assumptions; override them with your own estimates."""

    inventory_value: float = 0.15
    dry_matter: float = 0.35
    factors: Mapping[str, float] = field(default_factory=FACTOR_ERRORS.copy)
    other_factors: float = 0.4


def compute_uncertainty_ranges(
    series: DataFrame, error_model: ErrorModel, confidence_level: float = 0.95
) -> DataFrame:
    """Compute totals with standard errors and uncertainty ranges by country (including World), species and year.

    ``series`` is in long format, with one row per origin, country, species, sector and year. Ranges use a lognormal
    distribution with the total's mean and variance, or a normal distribution if the total includes sinks.
    """
    moments = sum_with_world(
        series.withColumns(
            {"square": F.col("amount") ** 2, "sinks": F.least("amount", F.lit(0.0))}
        ),
        [*SERIES_KEY, "yr"],
        ["amount", "square", "sinks"],
    )
    national_rel_var = (
        F.when(F.col("origin") == FIRE, error_model.dry_matter).otherwise(
            error_model.inventory_value
        )
        ** 2
    )
    shared_rel_var = (
        F.coalesce(look_up("em", error_model.factors), F.lit(error_model.other_factors))
        ** 2
    )
    variance = shared_rel_var * F.col("amount") ** 2 + national_rel_var * (
        1 + shared_rel_var
    ) * F.col("square")
    totals = moments.groupBy("country", "em", "yr").agg(
        *(
            sum_if(F.col("origin") == origin, "amount").alias(f"{origin}_mt")
            for origin in (INVENTORY, FIRE)
        ),
        F.sum("amount").alias("total_mt"),
        F.sqrt(F.sum(variance)).alias("error_mt"),
        F.sum("sinks").alias("sinks"),
    )

    mean = F.col("total_mt")
    std_error = F.col("error_mt")
    log_variance = F.log1p((std_error / mean) ** 2)
    z_critical = NormalDist().inv_cdf((1 + confidence_level) / 2)
    bounds = {
        name: F.when(
            (mean > 0) & (F.col("sinks") == 0),
            mean * F.exp(z * F.sqrt(log_variance) - log_variance / 2),
        ).otherwise(mean + z * std_error)
        for name, z in (("low_mt", -z_critical), ("high_mt", z_critical))
    }
    return totals.withColumns(bounds).drop("sinks")


def propagate_emission_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate inventory, dry matter and emission factor errors to 95% ranges for national and world totals.

    Returns each source's contribution, ``total_mt``, its standard error ``error_mt`` and the bounds ``low_mt`` and
    ``high_mt``, using the default ``ErrorModel``.
    """
    sources = Sources.load(spark, data_dir)
    years = sources.common_years
    return compute_uncertainty_ranges(
        to_long(sum_by(sources.stacked(years), SERIES_KEY, years)), ErrorModel()
    )
