"""Regridding of sparse cell tables.

Both methods are separable: a source cell's weight in a target cell is a row weight times a column weight. Two
axis-sized lookup tables therefore replace a grid-sized weight matrix, and zero-valued cells need no processing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import is_nonzero_or_missing
from airledger.operators.bounded import lookup_table
from airledger.operators.grid import Axis, Grid


@dataclass(frozen=True)
class Bilinear:
    """Bilinear interpolation, in degrees, between the four source centres around each target centre.

    Corners with zero weight are ignored; any other missing corner makes the result missing. Targets outside the
    source's range produce no rows, and longitudes don't wrap around.
    """

    source: Grid
    target: Grid

    def apply(self, cells: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Interpolate ``amount`` for each combination of the labels."""
        return self.combine(self.assign_rows(cells), labels)

    def assign_rows(self, df: DataFrame) -> DataFrame:
        """Join cells, or whole strips, to each target row they contribute to. This is the first step of ``apply``."""
        return df.join(
            self._weights("lat", self.source.y, self.target.y, "row_weight"),
            self.source.y,
        )

    def count_assigned(self, counts: Mapping[int, int]) -> int:
        """Return the output row count of ``assign_rows``, given the input count for each source grid row."""
        source_indices, _, _ = linear_weights(self.source.lat, self.target.lat)
        return sum(counts.get(index, 0) for index in source_indices.tolist())

    def combine(self, cells: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Sum the weighted corners, the second step of ``apply``. Needs no shuffle if partitioned by target row."""
        corners = cells.join(
            self._weights("lon", self.source.x, self.target.x, "column_weight"),
            self.source.x,
        )
        weighted_sum = F.sum(
            F.col("amount") * F.col("row_weight") * F.col("column_weight")
        )
        amount = F.when(F.bool_and(F.isnotnull("amount")), weighted_sum).alias("amount")
        return (
            corners.groupBy(*labels, self.target.y, self.target.x)
            .agg(amount)
            .where(is_nonzero_or_missing("amount"))
        )

    def full_map(self, cells: DataFrame) -> DataFrame:
        """Interpolate a single field to every target cell, with 0 for empty cells and null outside the source range."""
        grid = self.target
        lat = self.source.lat.coord
        lon = self.source.lon.coord
        in_range = F.col("lat").between(lat[0], lat[-1]) & F.col("lon").between(
            lon[0], lon[-1]
        )
        values = self.apply(cells, []).withColumn("is_stored", F.lit(True))
        amount = (
            F.when(F.col("is_stored"), F.col("amount"))
            .when(in_range, 0.0)
            .alias("amount")
        )
        return grid.with_coordinates(
            grid.cells().join(values, [grid.y, grid.x], "left")
        ).select("lat", "lon", amount)

    def _weights(self, axis: str, *col_names: str) -> DataFrame:
        columns = linear_weights(getattr(self.source, axis), getattr(self.target, axis))
        return lookup_table(
            self.target.spark, dict(zip(col_names, columns, strict=True))
        )


def linear_weights(
    source: Axis, target: Axis
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return source index, target index and weight for the one or two source points around each in-range target."""
    lower = np.searchsorted(source.coord, target.coord, side="right") - 1
    upper = np.searchsorted(source.coord, target.coord, side="left")
    in_range = (lower >= 0) & (upper < len(source.coord))
    lower = lower[in_range]
    upper = upper[in_range]
    coord = target.coord[in_range]
    index = target.index[in_range]
    spacing = source.coord[upper] - source.coord[lower]
    fraction = np.divide(
        coord - source.coord[lower],
        spacing,
        out=np.zeros_like(spacing),
        where=spacing > 0,
    )
    weight = np.concatenate([1 - fraction, fraction])
    has_weight = weight > 0
    return (
        source.index[np.concatenate([lower, upper])][has_weight],
        np.tile(index, 2)[has_weight],
        weight[has_weight],
    )


def with_overlaps(cells: DataFrame, source: Grid, target: Grid) -> DataFrame:
    """Join each source cell to every target cell it overlaps, and add the overlap area as ``shared_m2``."""
    source_y, target_y, south, north = _overlaps(source.lat, target.lat)
    source_x, target_x, west, east = _overlaps(source.lon, target.lon)
    lat_overlaps = {
        source.y: source_y,
        target.y: target_y,
        "band_m2": target.earth.band_area(south, north),
    }
    lon_overlaps = {
        source.x: source_x,
        target.x: target_x,
        "radians": np.radians(east - west),
    }
    return (
        cells.join(
            lookup_table(target.spark, lat_overlaps).where(F.col("band_m2") > 0),
            source.y,
        )
        .join(lookup_table(target.spark, lon_overlaps), source.x)
        .withColumn("shared_m2", F.col("band_m2") * F.col("radians"))
        .drop("band_m2", "radians")
    )


def _overlaps(
    source: Axis, target: Axis
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return source index, target index, and lower and upper overlap bounds for each pair of overlapping cells."""
    (source_low, source_high), (target_low, target_high) = (
        source.edges(),
        target.edges(),
    )
    first_source = np.searchsorted(source_high, target_low, side="right")
    n_overlaps = np.searchsorted(source_low, target_high, side="left") - first_source
    targets = np.repeat(np.arange(len(n_overlaps)), n_overlaps)
    sources = np.arange(n_overlaps.sum()) + np.repeat(
        first_source - (np.cumsum(n_overlaps) - n_overlaps), n_overlaps
    )
    low = np.maximum(source_low[sources], target_low[targets])
    high = np.minimum(source_high[sources], target_high[targets])
    return source.index[sources], target.index[targets], low, high
