"""Rectilinear latitude-longitude grids.

A grid is defined by its two axes. They grow with the square root of the cell count, so they are stored as arrays
and joined to cell tables as lookups. Per-cell data always stays in a DataFrame.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.operators.bounded import collect_bounded, lookup_table, size_limit


@dataclass(frozen=True)
class Earth:
    """Reference ellipsoid for computing cell areas, defined by its equatorial radius in metres and its flattening."""

    radius: float
    flattening: float = 0.0

    def band_area(self, south: np.ndarray, north: np.ndarray) -> np.ndarray:
        """Return the area in m² between two latitudes, per radian of longitude."""
        return self._area_from_equator(north) - self._area_from_equator(south)

    def _area_from_equator(self, latitude: np.ndarray) -> np.ndarray:
        sin_lat = np.sin(np.radians(np.clip(latitude, -90.0, 90.0)))
        if not self.flattening:
            return self.radius**2 * sin_lat
        eccentricity = np.sqrt(self.flattening * (2 - self.flattening))
        polar_radius = self.radius * (1 - self.flattening)
        e_sin_lat = eccentricity * sin_lat
        return (
            polar_radius**2
            / 2
            * (sin_lat / (1 - e_sin_lat**2) + np.arctanh(e_sin_lat) / eccentricity)
        )


SPHERE = Earth(6_371_000.0)
WGS84 = Earth(6_378_137.0, 1 / 298.257223563)
EARTHS = {"sphere": SPHERE, "wgs84": WGS84}


@dataclass(frozen=True, eq=False)
class Axis:
    """Cell centres in degrees, in ascending order, and the index that identifies each one in cell tables."""

    coord: np.ndarray
    index: np.ndarray

    @classmethod
    def of(cls, coord, index=None) -> "Axis":
        """Build an axis from cell centres in any order. Indices default to their zero-based sorted positions."""
        order = np.argsort(coord)
        index = np.arange(len(order)) if index is None else np.asarray(index)[order]
        return cls(np.asarray(coord, dtype=np.float64)[order], index.astype(np.int32))

    @property
    def step(self) -> float:
        """The cell width, taken as the minimum spacing between centres."""
        if len(self.coord) == 1:
            raise InputError(
                "an axis with a single point doesn't tell the size of its cells"
            )
        return float(np.diff(self.coord).min(initial=np.inf))

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of each cell."""
        return self.coord - self.step / 2, self.coord + self.step / 2


@dataclass(frozen=True, eq=False)
class Grid:
    """The Cartesian product of two axes. ``y`` and ``x`` name the index columns of cell tables on this grid."""

    spark: SparkSession
    lat: Axis
    lon: Axis
    y: str = "ty"
    x: str = "tx"
    earth: Earth = SPHERE

    @classmethod
    def from_template(cls, template: DataFrame, earth: Earth = SPHERE) -> "Grid":
        """Build a grid from the distinct ``lat`` values and distinct ``lon`` values of a DataFrame."""
        points = template.select(
            F.posexplode(F.array("lat", "lon")).alias("axis", "coord")
        ).distinct()
        limit = size_limit(template.sparkSession, "maxAxisPoints")
        table = collect_bounded(
            points, limit, "distinct coordinates in the grid template"
        )
        is_lat = table["axis"].to_numpy() == 0
        coord = table["coord"].to_numpy()
        return cls(
            template.sparkSession,
            Axis.of(coord[is_lat]),
            Axis.of(coord[~is_lat]),
            earth=earth,
        )

    def cells(self) -> DataFrame:
        """Return the indices of every cell. Assumes zero-based indexing."""
        width = len(self.lon.coord)
        cell_ids = self.spark.range(len(self.lat.coord) * width)
        return cell_ids.selectExpr(
            f"int(id div {width}) AS {self.y}", f"int(id % {width}) AS {self.x}"
        )

    def with_coordinates(self, cells: DataFrame) -> DataFrame:
        """Add ``lat`` and ``lon`` by joining on the grid indices."""
        return cells.join(self.rows(), self.y).join(self.columns(), self.x)

    def with_indices(self, points: DataFrame) -> DataFrame:
        """Add the grid indices by joining on ``lat`` and ``lon``. Each index is null without an exact match."""
        return points.join(self.rows(), "lat", "left").join(
            self.columns(), "lon", "left"
        )

    def with_area(self, cells: DataFrame) -> DataFrame:
        """Add each cell's area as ``area_m2``. The area depends only on the grid row."""
        area = self.earth.band_area(*self.lat.edges()) * np.radians(self.lon.step)
        return cells.join(
            lookup_table(self.spark, {self.y: self.lat.index, "area_m2": area}), self.y
        )

    def rows(self) -> DataFrame:
        """Return a lookup table from row index to ``lat``."""
        return lookup_table(self.spark, {self.y: self.lat.index, "lat": self.lat.coord})

    def columns(self) -> DataFrame:
        """Return a lookup table from column index to ``lon``."""
        return lookup_table(self.spark, {self.x: self.lon.index, "lon": self.lon.coord})
