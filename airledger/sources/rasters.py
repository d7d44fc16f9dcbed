"""Read a folder's yearly fire files from a table of raster strips.

A strip is ``(file_path, dataset, iy, ix0, vals)``. Datasets are filtered by exact name wherever possible, so that
Parquet predicate pushdown can skip the rasters a job doesn't need.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.functions.labels import look_up
from airledger.functions.numbers import is_positive
from airledger.functions.periods import MONTHS, year_from_filename
from airledger.operators.aggregate import latest_by
from airledger.operators.bounded import (
    broadcast_if_few_rows,
    collect_bounded,
    size_limit,
)
from airledger.operators.grid import Axis, Grid
from airledger.operators.strips import (
    attach_layer,
    split_at_tile_borders,
    partition_by_tile,
    merge_layers,
    split_by_fire_type,
    to_cells,
)
from airledger.sources.array_archives import FILE, STRIP
from airledger.sources.inputs import find_missing_inputs, input_path, load
from airledger.sources.tables import read_table
from airledger.vocabulary import FIRE_TYPES

RAW_FOLDER = "fire/data_raw"
INCOMING_FOLDER = "fire/incoming"
EXTENSION = ".hdf5"
PROVISIONAL_ENDING = "_beta.hdf5"

# Table in the data folder that holds the decoded files delivered after the initial import.
DELIVERIES_TABLE = "fire_deliveries"

# Dataset names within a file; {month} is the two-digit month.
CELL_AREA = "ancill/grid_cell_area"
DRY_MATTER = "emissions/{month}/DM"
CARBON = "emissions/{month}/C"
BURNED_FRACTION = "burned_area/{month}/burned_fraction"
PLANT_GROWTH = "biosphere/{month}/NPP"
DRY_MATTER_SHARES = {
    fire_type: f"emissions/{{month}}/partitioning/DM_{fire_type}"
    for fire_type in FIRE_TYPES
}


def in_folder(folder: str) -> Column:
    """Return whether ``file_path`` is a raster file directly under ``folder``."""
    path = F.col("file_path")
    relative_path = F.substr(path, F.lit(len(folder) + 2))
    return (
        path.startswith(f"{folder}/")
        & path.endswith(EXTENSION)
        & ~relative_path.contains("/")
    )


def is_provisional() -> Column:
    """Return whether ``file_path`` is a provisional version of a yearly file."""
    return F.col("file_path").endswith(PROVISIONAL_ENDING)


@dataclass(frozen=True)
class RasterArchive:
    """An archive with one raster file per year. All files share coordinates and cell areas, which are read from one.

    Set ``counted`` if the job needs ``dry_matter_counts``, so that one scan computes the counts and lists the files.
    """

    all_strips: DataFrame
    folder: str = RAW_FOLDER
    counted: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, folder: str = RAW_FOLDER
    ) -> "RasterArchive":
        """Load the archive from the ``fire_rasters`` table. For the raw folder, also apply any later deliveries."""
        archive = cls(load(spark, data_dir, "fire_rasters"), folder)
        if folder != RAW_FOLDER or find_missing_inputs(
            spark, data_dir, [DELIVERIES_TABLE]
        ):
            return archive
        return archive.with_deliveries(
            read_table(spark, input_path(data_dir, DELIVERIES_TABLE))
        )

    def with_deliveries(self, deliveries: DataFrame) -> "RasterArchive":
        """Return an archive in which the latest valid delivery for each year and tile replaces the existing strips."""
        valid = deliveries.where((F.col("kind") == FILE) & F.isnull("reason"))
        with_year = valid.select(
            "file_id",
            "modified_at",
            "ix0",
            "n_cols",
            year_from_filename("file_path").alias("yr"),
        )
        default_path = F.format_string(f"{self.folder}/delivered_%04d{EXTENSION}", "yr")
        latest = latest_by(
            with_year.dropna(), ["yr", "ix0"], ["modified_at", "file_id"]
        ).select(
            "file_id",
            F.coalesce(look_up("yr", self.files), default_path).alias("stands_for"),
            F.col("ix0").alias("first_ix"),
            (F.col("ix0") + F.col("n_cols") - 1).alias("last_ix"),
        )
        latest = broadcast_if_few_rows(latest)
        cols = ("dataset", "iy", "ix0", "vals")
        in_tile = F.expr("file_path = stands_for AND ix0 BETWEEN first_ix AND last_ix")
        retained = (
            split_at_tile_borders(self.all_strips)
            .join(latest, in_tile, "left_anti")
            .select("file_path", *cols)
        )
        delivered = (
            deliveries.where(F.col("kind") == STRIP)
            .join(latest, "file_id")
            .select("stands_for", *cols)
        )
        return RasterArchive(retained.union(delivered), self.folder)

    def where(self, condition: Column) -> "RasterArchive":
        """Return an archive with only the strips that match ``condition``."""
        return RasterArchive(self.all_strips.where(condition), self.folder)

    @cached_property
    def strips(self) -> DataFrame:
        """The strips from the files in this archive's folder."""
        return self.all_strips.where(in_folder(self.folder))

    @cached_property
    def files(self) -> dict[int, str]:
        """The file paths, keyed by year."""
        return {
            file["yr"]: file["file_path"]
            for file in self._listing.sort_by("yr").to_pylist()
        }

    @property
    def years(self) -> list[int]:
        """The years that have a file, in ascending order."""
        return list(self.files)

    @cached_property
    def grid(self) -> Grid:
        """The grid defined by the ``lat`` and ``lon`` rasters, indexed by ``iy`` and ``ix``."""
        is_lat = F.col("dataset") == "lat"
        start = F.when(is_lat, F.col("iy")).otherwise(F.col("ix0")).alias("ix0")
        coords = (
            F.when(is_lat, F.slice("vals", 1, 1)).otherwise(F.col("vals")).alias("vals")
        )
        points = to_cells(
            self._static("lat", "lon")
            .select(is_lat.alias("is_lat"), start, coords)
            .distinct()
        )
        spark = self.all_strips.sparkSession
        table = collect_bounded(
            points,
            size_limit(spark, "maxAxisPoints"),
            "rows and columns in the fire grid",
        )
        lat_mask, indices, coord_values = (
            column.to_numpy() for column in table.columns
        )

        def build_axis(mask: np.ndarray) -> Axis:
            unique_indices, first_positions = np.unique(
                indices[mask], return_index=True
            )
            return Axis.of(coord_values[mask][first_positions], unique_indices)

        return Grid(spark, build_axis(lat_mask), build_axis(~lat_mask), "iy", "ix")

    def cell_area(self) -> DataFrame:
        """Return the stored ``area_m2`` of every cell ``(iy, ix)``."""
        return to_cells(self._static(CELL_AREA).drop("dataset"), "area_m2")

    def with_area(self, cells: DataFrame) -> DataFrame:
        """Add the stored ``area_m2`` to cells derived from ``partition_by_tile`` output, without shuffling them."""
        return attach_layer(cells, self._static(CELL_AREA).drop("dataset"), "area_m2")

    def cells_with_area(self, layers: Mapping[str, str]) -> DataFrame:
        """Return ``monthly_cells`` with the stored ``area_m2``, partitioned by ``iy`` and ``tile``."""
        return self.with_area(
            merge_layers(partition_by_tile(self.monthly_strips(layers)), list(layers))
        )

    def report_strips(self) -> DataFrame:
        """Return the input strips for the fire report: the grid, dry matter and dry matter shares."""
        grid_strips = self.strips.where(F.col("dataset").isin("lat", "lon", CELL_AREA))
        return grid_strips.union(
            self._all_months(DRY_MATTER, *DRY_MATTER_SHARES.values())
        )

    def monthly_strips(self, layers: Mapping[str, str]) -> DataFrame:
        """Return the given monthly datasets' strips with ``yr``, ``month`` and ``layer`` (the key in ``layers``)."""
        layer_by_suffix = {
            dataset.rpartition("/")[2]: layer for layer, dataset in layers.items()
        }
        layer = look_up(F.substring_index("dataset", "/", -1), layer_by_suffix)
        return self._dated(self._all_months(*layers.values()), layer.alias("layer"))

    def monthly_cells(self, layers: Mapping[str, str]) -> DataFrame:
        """Return one row per cell and month, with one column per layer. Zeros may be omitted."""
        strips = self.monthly_strips(layers)
        return merge_layers(
            partition_by_tile(strips) if len(layers) > 1 else strips, list(layers)
        )

    def burning_cells(self) -> DataFrame:
        """Return the cells and months with positive dry matter: ``yr, month, iy, ix, dm``, in kg/m^2."""
        return self.monthly_cells({"dm": DRY_MATTER}).where(is_positive("dm"))

    def yearly_dry_matter(self) -> DataFrame:
        """Sum dry matter per cell and year, ignoring missing months: ``yr, iy, ix, dm``, in kg/m^2."""
        monthly = self.monthly_cells({"dm": DRY_MATTER}).where(F.col("dm") != 0)
        return monthly.groupBy("yr", "iy", "ix").agg(F.sum("dm").alias("dm"))

    def yearly_mass(self) -> DataFrame:
        """Return ``yearly_dry_matter`` multiplied by the stored cell area: ``yr, iy, ix, dm_kg``."""
        monthly = self.cells_with_area({"dm": DRY_MATTER}).where(F.col("dm") != 0)
        mass = (F.sum("dm") * F.first("area_m2")).alias("dm_kg")
        return monthly.groupBy("yr", "iy", "tile", "ix").agg(mass).drop("tile")

    def dry_matter_strips(self) -> DataFrame:
        """Return the strips for total dry matter (null ``fire_type``) and for each fire type's share."""
        fire_type = F.when(
            ~F.col("dataset").endswith("/DM"), F.substring_index("dataset", "_", -1)
        )
        return self._dated(
            self._all_months(DRY_MATTER, *DRY_MATTER_SHARES.values()),
            fire_type.alias("fire_type"),
        )

    def dry_matter_counts(self) -> dict[int, int]:
        """Count ``dry_matter_strips`` per grid row ``iy``, omitting rows with no strips."""
        return {
            row["iy"]: row["count"]
            for row in self._counts.select(["iy", "count"]).drop_null().to_pylist()
        }

    def dry_matter_by_type(self) -> DataFrame:
        """Split dry matter by fire type: ``yr, month, fire_type, iy, ix, amount``. Amounts are nonzero or missing."""
        return split_by_fire_type(self.dry_matter_strips(), FIRE_TYPES)

    def variable_strips(self) -> DataFrame:
        """Like ``dry_matter_strips``, but for every emissions variable in the files, identified by ``var_name``."""
        subpath = F.substr("dataset", F.lit(len("emissions/MM/") + 1))
        name = F.substring_index("dataset", "/", -1)
        is_share = subpath.startswith("partitioning/")
        is_total_or_share = (subpath == name) | (
            subpath == F.concat(F.lit("partitioning/"), name)
        )
        fire_type = F.substring_index("dataset", "_", -1)
        variable = F.when(
            is_share, F.left(name, F.length(name) - F.length(fire_type) - 1)
        ).otherwise(name)
        strips = self.strips.where(
            F.col("dataset").startswith("emissions/") & is_total_or_share
        )
        return self._dated(
            strips,
            variable.alias("var_name"),
            F.when(is_share, fire_type).alias("fire_type"),
        )

    def _all_months(self, *templates: str) -> DataFrame:
        datasets = [
            template.format(month=f"{month:02}")
            for template in templates
            for month in MONTHS
        ]
        return self.strips.where(F.col("dataset").isin(datasets))

    def _dated(self, strips: DataFrame, *labels: Column) -> DataFrame:
        """Extract ``yr`` and ``month`` by position; running regexes on every strip would double the scan cost."""
        year = F.substring(
            "file_path", F.locate("_", "file_path", len(self.folder) + 1) + 1, 4
        ).try_cast("int")
        month = F.substring("dataset", F.locate("/", "dataset") + 1, 2).try_cast("int")
        return strips.select(
            year.alias("yr"), month.alias("month"), *labels, "iy", "ix0", "vals"
        )

    @cached_property
    def _counts(self) -> pa.Table:
        """The ``count`` of grid strips per file and of ``dry_matter_strips`` per ``iy``, computed in one scan."""
        spark = self.all_strips.sparkSession
        is_lat = F.col("dataset") == "lat"
        keys = F.when(is_lat, F.col("file_path")).alias("file_path"), F.when(
            ~is_lat, F.col("iy")
        ).alias("iy")
        counts = (
            self._all_months("lat", DRY_MATTER, *DRY_MATTER_SHARES.values())
            .groupBy(*keys)
            .count()
        )
        limit = size_limit(spark, "maxFiles") + size_limit(spark, "maxAxisPoints")
        return collect_bounded(
            counts.withColumn("yr", year_from_filename("file_path")),
            limit,
            "files and grid rows",
        )

    @cached_property
    def _listing(self) -> pa.Table:
        """The path, ``yr`` and grid strip count of each file."""
        limit = size_limit(self.all_strips.sparkSession, "maxFiles")
        if self.counted:
            listing = self._counts.filter(self._counts["file_path"].is_valid())
            if len(listing) > limit:
                raise InputError(f"found more than {limit:,} yearly files")
        else:
            counts = (
                self.strips.where(F.col("dataset") == "lat")
                .groupBy("file_path")
                .count()
            )
            listing = collect_bounded(
                counts.withColumn("yr", year_from_filename("file_path")),
                limit,
                "yearly files",
            )
        if len(listing["yr"].drop_null().unique()) < len(listing):
            raise InputError(
                f"the files in {self.folder} don't each have a year of their own in their name"
            )
        return listing

    def _static(self, *datasets: str) -> DataFrame:
        """Read static datasets from the first file with a complete grid; a newly delivered year may lack tiles."""
        by_size = self._listing.sort_by(
            [("count", "descending"), ("file_path", "ascending")]
        )
        first_file = next(iter(by_size["file_path"].to_pylist()), "")
        condition = (F.col("file_path") == first_file) & F.col("dataset").isin(
            *datasets
        )
        return self.all_strips.where(condition).select("dataset", "iy", "ix0", "vals")
