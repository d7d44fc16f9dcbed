"""Estimate burned area for provisional years, whose files do not include it.

Dry matter is burned area times the fuel consumed per unit area, and that fuel load depends on the fire type. The
regression target is therefore the log of burned fraction per unit of dry matter.
"""

import math
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import or_zero
from airledger.functions.periods import month_start
from airledger.plans.models.linear import LinearModel
from airledger.session import run_concurrently
from airledger.sources.rasters import (
    BURNED_FRACTION,
    DRY_MATTER,
    DRY_MATTER_SHARES,
    RasterArchive,
)
from airledger.sources.workspace import run_folder, stage_as_parquet
from airledger.vocabulary import FIRE_TYPES

LAST_TRAINING_YEAR = 2013


def build_labelled_cells(archive: RasterArchive) -> DataFrame:
    """Return burning cell-months with their shares, coordinates and ``observed`` fraction (null unless positive)."""
    cells = archive.monthly_cells(
        {"dm": DRY_MATTER, "observed": BURNED_FRACTION, **DRY_MATTER_SHARES}
    )
    burning = cells.where(F.col("dm") > 0).withColumn(
        "observed", F.when(F.col("observed") > 0, F.col("observed"))
    )
    staged, grid = run_concurrently(
        cells.sparkSession, lambda: stage_as_parquet(burning), lambda: archive.grid
    )
    return grid.with_coordinates(staged)


def fit_burned_fraction(cells: DataFrame) -> LinearModel:
    """Fit a ridge regression on the labelled cells."""
    label = F.log("observed") - F.log("dm")
    return LinearModel.fit(
        cells.where(F.isnotnull("observed")), _build_features(), label, ridge=0.1
    )


def predict_burned_fraction(cells: DataFrame, model: LinearModel) -> DataFrame:
    """Add the ``estimated`` burned fraction, clipped to (0, 1]."""
    fraction = F.col("dm") * F.exp(model.predict(_build_features()))
    return cells.withColumn(
        "estimated",
        F.greatest(F.least(fraction, F.lit(1.0)), F.lit(sys.float_info.min)),
    )


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Missing shares default to 0, so cells without any rely on the other features."""
    shares = {name: or_zero(name) for name in FIRE_TYPES}
    month_angle = F.col("month") * (2 * math.pi / 12)
    return {
        "intercept": F.lit(1.0),
        **shares,
        **{f"{name}_squared": share * share for name, share in shares.items()},
        "log_dry_matter": F.log("dm"),
        "latitude": F.col("lat") / 90,
        "longitude": F.col("lon") / 180,
        "season_sine": F.sin(month_angle),
        "season_cosine": F.cos(month_angle),
    }


def estimate_burned_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on years before 2014, then estimate burned fraction for each later burning cell-month.

    Returns ``estimated`` alongside ``observed``, so accuracy can be evaluated on the finalised years that have both.
    """
    cells = build_labelled_cells(RasterArchive.load(spark, data_dir))
    path = run_folder(spark, "burned-fraction-model")
    fit_burned_fraction(cells.where(F.col("yr") <= LAST_TRAINING_YEAR)).save(
        spark, path
    )
    estimates = predict_burned_fraction(
        cells.where(F.col("yr") > LAST_TRAINING_YEAR), LinearModel.load(spark, path)
    )
    return estimates.select(month_start(), "iy", "ix", "observed", "estimated")
