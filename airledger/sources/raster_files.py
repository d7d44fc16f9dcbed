"""Read array files into DataFrames: yearly fire files, a country mask and a grid template.

The format is detected from the file content: HDF5 or NetCDF-4 (requires ``h5py`` on the executors), or NumPy ``.npz``.
Work is split into bands of rows. HDF5 is read band by band; ``.npz`` arrays are decompressed one at a time.
"""

import re
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.session import register_module_by_value
from airledger.sources.inputs import SCHEMAS
from airledger.sources.workspace import checkpoint

register_module_by_value(__name__)

STRIP_WIDTH = 16
CELLS_PER_BAND = 8_000_000

# Matches the fire file datasets that the jobs use.
USED_DATASETS = (
    r"lat|lon|ancill/grid_cell_area|(emissions|burned_area)/\d\d/(partitioning/)?[^/]+"
)

Arrays = Mapping[str, Any]


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List ``path`` and ``modified_at`` for a file or a folder's matching files, without reading their contents."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    return listing.select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")
    )


def strips_with_content(raster: np.ndarray) -> np.ndarray:
    """Return a boolean mask, indexed by row and strip, of the strips that contain a nonzero value."""
    return np.logical_or.reduceat(
        raster != 0, np.arange(0, raster.shape[1], STRIP_WIDTH), axis=1
    )


def split_into_strips(
    raster: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, start column and values of each selected strip. Values are doubles, with NaN as null."""
    start_cols = np.arange(0, raster.shape[1], STRIP_WIDTH, dtype=np.int32)
    widths = np.diff(start_cols, append=raster.shape[1])
    row_indices, strip_indices = np.nonzero(keep_mask)
    values = pa.array(
        raster[np.repeat(keep_mask, widths, axis=1)].astype(np.float64),
        from_pandas=True,
    )
    offsets = np.append(0, widths[strip_indices].cumsum())
    return (
        row_indices.astype(np.int32),
        start_cols[strip_indices],
        pa.ListArray.from_arrays(offsets, values),
    )


def read_fire_files(
    listing: DataFrame,
    folder: str,
    dataset_pattern: str = USED_DATASETS,
    cells_per_band: int = CELLS_PER_BAND,
) -> DataFrame:
    """Read the listed files as strips in the ``fire_rasters`` schema, with ``file_path`` set to ``<folder>/<name>``.

    A month's rasters all keep the same strips: those that are nonzero in any of them. Other rasters keep every strip.
    """

    def list_raster_groups(arrays: Arrays, file: dict) -> Iterator[dict]:
        names_by_group: dict[str, list[str]] = {}
        for name in filter(re.compile(dataset_pattern).fullmatch, arrays):
            month_match = re.search(r"/(\d\d)/", name)
            names_by_group.setdefault(
                month_match[1] if month_match else name, []
            ).append(name)
        for key, names in names_by_group.items():
            n_rows, n_cols = arrays[names[0]].shape
            size_columns = {"n_rows": [n_rows], "row_cells": [n_cols * len(names)]}
            yield {
                "path": [file["path"]],
                "names": [names],
                "is_monthly": [key not in names],
                **size_columns,
            }

    def read_strips(arrays: Arrays, band: dict) -> Iterator[dict]:
        rasters = [
            np.array(arrays[name][band["start"] : band["stop"]])
            for name in band["names"]
        ]
        keep_mask = np.any(list(map(strips_with_content, rasters)), axis=0) | (
            not band["is_monthly"]
        )
        for name, raster in zip(band["names"], rasters, strict=True):
            iy, ix0, vals = split_into_strips(raster, keep_mask)
            yield {
                "file_path": pa.repeat(
                    f"{folder}/{band['path'].rpartition('/')[2]}", len(iy)
                ),
                "dataset": pa.repeat(name, len(iy)),
                "iy": iy + band["start"],
                "ix0": ix0,
                "vals": vals,
            }

    group_schema = "path string, names array<string>, is_monthly boolean, n_rows long, row_cells long"
    raster_groups = _map_files(listing.select("path"), list_raster_groups, group_schema)
    return _map_files(
        _split_into_bands(raster_groups, cells_per_band),
        read_strips,
        SCHEMAS["fire_rasters"],
    )


def read_mask_file(
    spark: SparkSession, path: str, cells_per_band: int = CELLS_PER_BAND
) -> DataFrame:
    """Read a file's single ``(iso, lat, lon)`` array into the ``country_mask`` schema, dropping zero weights."""

    def list_layers(arrays: Arrays, file: dict) -> Iterator[dict]:
        shape = tuple(arrays[axis].shape[0] for axis in ("iso", "lat", "lon"))
        names = [name for name, array in arrays.items() if array.shape == shape]
        if len(names) != 1:
            raise ValueError(
                f"{file['path']} has {len(names)} arrays over iso, lat and lon, not one"
            )
        codes = [
            code.decode() if isinstance(code, bytes) else str(code)
            for code in arrays["iso"][:]
        ]
        constants = {
            "path": file["path"],
            "name": names[0],
            "n_rows": shape[1],
            "row_cells": shape[2],
        }
        yield {key: [value] * len(codes) for key, value in constants.items()} | {
            "iso": codes,
            "layer": range(len(codes)),
        }

    def read_weights(arrays: Arrays, band: dict) -> Iterator[dict]:
        weights = np.asarray(
            arrays[band["name"]][band["layer"], band["start"] : band["stop"]],
            dtype=np.float64,
        )
        iy, ix = np.nonzero(weights)
        coordinates = {
            "lat": _read_axis(arrays, "lat")[iy + band["start"]],
            "lon": _read_axis(arrays, "lon")[ix],
        }
        yield {
            "iso": pa.repeat(band["iso"], len(iy)),
            **coordinates,
            "weight": weights[iy, ix],
        }

    layer_schema = (
        "path string, name string, n_rows long, row_cells long, iso string, layer long"
    )
    layers = _map_files(
        list_files(spark, path).select("path"), list_layers, layer_schema
    )
    return _map_files(
        _split_into_bands(layers, cells_per_band), read_weights, SCHEMAS["country_mask"]
    )


def read_template_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one row and one column of grid points, which together cover the file's ``lat`` and ``lon`` axes."""

    def read_points(arrays: Arrays, file: dict) -> Iterator[dict]:
        lat = _read_axis(arrays, "lat")
        lon = _read_axis(arrays, "lon")
        yield {"lat": lat, "lon": np.full(len(lat), lon[0])}
        yield {"lat": np.full(len(lon) - 1, lat[0]), "lon": lon[1:]}

    return _map_files(
        list_files(spark, path).select("path"), read_points, "lat double, lon double"
    )


def _split_into_bands(rasters: DataFrame, cells_per_band: int) -> DataFrame:
    """Split rasters into row bands ``[start, stop)``, scaling the partition count with the total number of cells."""
    rows_per_band = F.greatest(F.floor(cells_per_band / F.col("row_cells")), F.lit(1))
    bands = (
        rasters.where(F.col("n_rows") * F.col("row_cells") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1, rows_per_band))
        )
        .withColumn("stop", F.least(F.col("start") + rows_per_band, "n_rows"))
    )
    bands = checkpoint(bands)
    n_cells = (
        bands.agg(F.sum((F.col("stop") - F.col("start")) * F.col("row_cells"))).first()[
            0
        ]
        or 0
    )
    n_partitions = max(
        n_cells // (8 * cells_per_band),
        bands.sparkSession.sparkContext.defaultParallelism,
    )
    return bands.repartitionByRange(n_partitions, *bands.columns).sortWithinPartitions(
        *bands.columns
    )


def _map_files(
    work_items: DataFrame, reader: Callable[[Arrays, dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Call ``reader`` on each row with the arrays of the file at its ``path``, and return the output as a DataFrame."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_rows in groupby(rows, key=lambda row: row["path"]):
            with _open_arrays(path) as arrays:
                for row in file_rows:
                    yield from map(pa.record_batch, reader(arrays, row))

    return work_items.mapInArrow(read_batches, schema)


@contextmanager
def _open_arrays(path: str) -> Iterator[Arrays]:
    """Open a file and yield its arrays keyed by name. Each array supports ``shape`` and slicing."""
    fs, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )
    with fs.open_input_file(fs_path) as stream:
        if zipfile.is_zipfile(stream):
            stream.seek(0)
            with np.load(stream) as archive:
                yield _CachedArchive(archive)
            return
        try:
            import h5py
        except ImportError as error:
            raise ImportError(
                f"{path} isn't a NumPy archive, and reading HDF5 needs h5py on the executors"
            ) from error
        with h5py.File(stream, "r") as file:
            names: list[str] = []
            file.visit(names.append)
            yield {
                name: file[name]
                for name in names
                if isinstance(file[name], h5py.Dataset)
            }


def _read_axis(arrays: Arrays, name: str) -> np.ndarray:
    return np.asarray(arrays[name][:], dtype=np.float64)


class _CachedArchive(Mapping):
    """Archive wrapper with an LRU cache, which avoids decompressing the same mask again for every band."""

    def __init__(self, archive: Arrays) -> None:
        self._names = list(archive)
        self._unpack = lru_cache(maxsize=3)(lambda name: archive[name])

    def __getitem__(self, name: str) -> np.ndarray:
        return self._unpack(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
