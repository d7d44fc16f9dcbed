"""Decode NumPy ``.npz`` files stored in a binary ``payload`` column: yearly rasters, masks and templates.

Each file produces one status row with ``kind`` "file", whose ``reason`` holds the validation error, if any. Only valid
files produce data rows. Tasks decompress one array of a file at a time.
"""

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.session import register_module_by_value
from airledger.sources.raster_files import (
    STRIP_WIDTH,
    split_into_strips,
    strips_with_content,
)

register_module_by_value(__name__)

FILE = "file"
STRIP = "strip"
CLAIM = "claim"
AXIS = "axis"
TEMPLATE_NAME = "template.npz"

_STATIC_RASTERS = ("lat", "lon", "ancill/grid_cell_area")
_MONTH_PATTERN = re.compile(r"[^/]+/([0-9]{2})/")
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class _CorruptFileError(Exception):
    """Raised to reject an invalid file. The message is the reason code."""


def decode_yearly_files(files: DataFrame) -> DataFrame:
    """Decode each distinct ``.npz`` file into strips, dropping monthly strips that are zero in all that month's rasters.

    A file's status row holds its ``modified_at`` and its raster column range as ``ix0`` and ``n_cols``.
    """
    columns_ddl = "modified_at timestamp_ntz, n_cols int, dataset string, iy int, ix0 int, vals array<double>"
    return _decode_files(
        files.where(F.col("file_path").endswith(".npz")),
        _parse_yearly_file,
        columns_ddl,
    )


def decode_grid_files(files: DataFrame) -> DataFrame:
    """Return a claim row per nonzero ``mask_*.npz`` weight and an axis row per template ``lat`` or ``lon`` value."""
    file_name = F.substring_index("file_path", "/", -1)
    is_grid_file = (file_name == TEMPLATE_NAME) | (
        file_name.startswith("mask_") & file_name.endswith(".npz")
    )
    return _decode_files(
        files.where(is_grid_file),
        _parse_grid_file,
        "iso string, lat double, lon double, weight double",
    )


def _decode_files(
    files: DataFrame,
    parser: Callable[[dict], Iterator[tuple[str, dict]]],
    columns_ddl: str,
) -> DataFrame:
    """Deduplicate and decode files. ``parser`` must validate a file before yielding any ``(kind, columns)`` pairs."""
    schema = StructType.fromDDL(
        f"file_id long, file_path string, kind string, reason string, {columns_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_record_batch(file: dict, kind: str, columns: dict) -> pa.RecordBatch:
        constants = {
            "file_id": file["file_id"],
            "file_path": file["file_path"],
            "kind": kind,
        }
        n_rows = len(next(iter(columns.values())))
        arrays = (
            (
                pa.array(columns[field.name], field.type, from_pandas=True)
                if field.name in columns
                else pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)
            )
            for field in arrow_schema
        )
        return pa.record_batch(list(arrays), schema=arrow_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                yield from (
                    build_record_batch(file, *parsed) for parsed in parser(file)
                )
            except _CorruptFileError as error:
                yield build_record_batch(file, FILE, {"reason": [str(error)]})

    # Files expand about 100x when decompressed, so use one partition per file.
    n_files = files.select("file_id").distinct().count()
    return (
        files.dropDuplicates(["file_id"])
        .repartition(max(n_files, 1))
        .mapInArrow(decode_batches, schema)
    )


def _read_arrays(payload: bytes | None) -> Iterator[tuple[str, np.ndarray]]:
    if payload is None:
        raise _CorruptFileError("no_payload")
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except _READ_ERRORS as error:
        raise _CorruptFileError("no_archive") from error
    for name in archive.namelist():
        try:
            array = np.lib.format.read_array(
                io.BytesIO(archive.read(name)), allow_pickle=False
            )
        except _READ_ERRORS as error:
            raise _CorruptFileError("corrupt_array") from error
        yield name.removesuffix(".npy"), array


def _parse_yearly_file(file: dict) -> Iterator[tuple[str, dict]]:
    shapes, keep_mask_by_month = {}, {}
    for name, raster in _read_arrays(file["payload"]):
        shapes[name] = raster.shape
        if raster.ndim != 2 or len(set(shapes.values())) > 1:
            raise _CorruptFileError("wrong_shape")
        if month_match := _MONTH_PATTERN.match(name):
            keep_mask_by_month[month_match[1]] = strips_with_content(
                raster
            ) | keep_mask_by_month.get(month_match[1], False)
    if not shapes.keys() >= set(_STATIC_RASTERS):
        raise _CorruptFileError("absent_array")

    n_rows, n_cols = shapes["lat"]
    yield FILE, {
        "modified_at": [file["modified_at"]],
        "ix0": [file["ix0"]],
        "n_cols": [n_cols],
    }
    keep_all_mask = np.ones((n_rows, -(-n_cols // STRIP_WIDTH)), bool)
    for name, raster in _read_arrays(file["payload"]):
        month_match = _MONTH_PATTERN.match(name)
        iy, ix0, vals = split_into_strips(
            raster, keep_mask_by_month[month_match[1]] if month_match else keep_all_mask
        )
        yield STRIP, {
            "iy": iy,
            "ix0": ix0 + file["ix0"],
            "vals": vals,
            "dataset": pa.repeat(name, len(iy)),
        }


def _parse_grid_file(file: dict) -> Iterator[tuple[str, dict]]:
    is_template = file["file_path"].rpartition("/")[2] == TEMPLATE_NAME
    axes = ("lat", "lon") if is_template else ("iso", "lat", "lon")
    required_names = axes if is_template else (*axes, "weight")
    arrays = {
        name: array
        for name, array in _read_arrays(file["payload"])
        if name in required_names
    }
    if len(arrays) < len(required_names):
        raise _CorruptFileError("absent_array")
    expected_shape = tuple(arrays[axis].size for axis in axes)
    if any(arrays[axis].ndim != 1 for axis in axes) or not (
        is_template or arrays["weight"].shape == expected_shape
    ):
        raise _CorruptFileError("wrong_shape")

    yield FILE, {"reason": [None]}
    lat = arrays["lat"].astype(np.float64)
    lon = arrays["lon"].astype(np.float64)
    if is_template:
        yield from ((AXIS, {"lat": lat}), (AXIS, {"lon": lon}))
        return
    for iso, weights in zip(
        arrays["iso"].astype(str).tolist(), arrays["weight"], strict=True
    ):
        iy, ix = np.nonzero(weights)
        nonzero_weights = weights[iy, ix].astype(np.float64)
        yield CLAIM, {
            "iso": pa.repeat(iso, len(iy)),
            "lat": lat[iy],
            "lon": lon[ix],
            "weight": nonzero_weights,
        }
