"""Predict the dominant fire type of burning cells whose dry matter has no valid shares.

The fire type at a location is fairly stable, so the model uses type frequencies in increasingly specific contexts:
all fires of the same month and intensity, fires in the surrounding block, and fires in the cell itself. Each
context's counts are smoothed using the previous context's estimate as a prior. A cell with no fire history falls
back to that prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import or_zero
from airledger.functions.periods import month_start
from airledger.sources.rasters import DRY_MATTER, DRY_MATTER_SHARES, RasterArchive
from airledger.sources.workspace import stage_as_parquet
from airledger.vocabulary import FIRE_TYPES

LAST_TRAINING_YEAR = 2020
CONTEXT_KEYS = (("month", "intensity"), ("block_y", "block_x"), ("iy", "ix"))
BLOCK_SIZE = 8

# Weight of the prior from the broader context, as a pseudocount of fires.
SMOOTHING = 2.0

_TYPES = sorted(FIRE_TYPES)


def label_dominant_fire_type(archive: RasterArchive) -> DataFrame:
    """Label each burning cell-month with the fire type that has the largest share.

    The label, ``observed``, is null if any share is missing or all are 0.
    """
    cells = archive.monthly_cells({"dm": DRY_MATTER, **DRY_MATTER_SHARES}).where(
        F.col("dm") > 0
    )
    is_valid = sum(map(F.col, _TYPES)).isNotNull() & (F.greatest(*_TYPES) > 0)
    return cells.select(
        "yr",
        "month",
        "iy",
        "ix",
        "dm",
        F.when(is_valid, _argmax_fire_type()).alias("observed"),
    )


@dataclass(frozen=True)
class FireTypeModel:
    """Frequency-based classifier with one table per context, holding ``counts`` of labelled fires by type."""

    tables: list[DataFrame]

    @classmethod
    def fit(cls, cells: DataFrame) -> "FireTypeModel":
        """Fit the model on the labelled cells."""
        labelled = _add_context_features(cells.where(F.isnotnull("observed")))
        type_counts = (
            F.count_if(F.col("observed") == name).alias(name) for name in _TYPES
        )
        counts = F.struct(*type_counts, F.count("*").alias("all")).alias("counts")
        seasonal_table, *spatial_tables = (
            labelled.groupBy(*keys).agg(counts) for keys in CONTEXT_KEYS
        )
        # Safe to broadcast: at most 12 months x 2,098 intensity buckets (the powers of two a double can represent).
        return cls([F.broadcast(seasonal_table), *spatial_tables])

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add the most likely type as ``predicted``."""
        scored = _add_context_features(cells).withColumns(
            {name: F.lit(1 / len(_TYPES)) for name in _TYPES}
        )
        smoothed_total = or_zero("counts.all") + SMOOTHING
        posteriors = {
            name: (or_zero(f"counts.{name}") + SMOOTHING * F.col(name)) / smoothed_total
            for name in _TYPES
        }
        for keys, table in zip(CONTEXT_KEYS, self.tables, strict=True):
            scored = (
                scored.join(table, list(keys), "left")
                .withColumns(posteriors)
                .drop("counts")
            )
        return scored.select(*cells.columns, _argmax_fire_type().alias("predicted"))


def _add_context_features(cells: DataFrame) -> DataFrame:
    blocks = {f"block_{axis}": F.floor(F.col(f"i{axis}") / BLOCK_SIZE) for axis in "yx"}
    return cells.withColumns({"intensity": F.floor(F.log2("dm")), **blocks})


def _argmax_fire_type() -> Column:
    """Return the fire type whose column has the largest value, breaking ties alphabetically."""
    return F.get(
        F.lit(_TYPES),
        F.array_position(F.array(*_TYPES), F.greatest(*_TYPES)).cast("int") - 1,
    )


def predict_fire_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dominant fire type of each burning cell-month that is from 2021 onwards or has no valid shares.

    Returns ``predicted`` alongside ``observed``, which is null where the shares are invalid and otherwise serves as
    ground truth for evaluation.
    """
    cells = stage_as_parquet(
        label_dominant_fire_type(RasterArchive.load(spark, data_dir))
    )
    is_training = F.col("yr") <= LAST_TRAINING_YEAR
    predictions = FireTypeModel.fit(cells.where(is_training)).predict(
        cells.where(~is_training | F.isnull("observed"))
    )
    return predictions.select(month_start(), "iy", "ix", "observed", "predicted")
