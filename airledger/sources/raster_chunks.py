"""Decode compressed raster chunks: zlib streams of little-endian 32-bit floats in row-major order."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.session import register_module_by_value

register_module_by_value(__name__)

_FLOAT_DTYPE = np.dtype("<f4")


def decode_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks and decode them into strips: ``chunk_id, file_path, dataset, iy, ix0, vals, reason``.

    A valid chunk produces one row per raster row, with NaN converted to null and a null ``reason``. An invalid chunk
    produces a single row with null ``vals`` and an error code in ``reason``.
    """
    unique_chunks = chunks.dropDuplicates(["chunk_id"])
    schema = (
        unique_chunks.drop("payload")
        .selectExpr("*", "array(double(null)) AS block", "string(null) AS reason")
        .schema
    )
    decoded_chunks = unique_chunks.mapInArrow(_decode_batches, schema)

    is_valid = F.isnull("reason")
    row_numbers = F.sequence(
        F.lit(0), F.when(is_valid, F.col("n_rows") - 1).otherwise(0)
    )
    rows = decoded_chunks.where(~is_valid | (F.col("n_rows") > 0)).withColumn(
        "row_no", F.explode(row_numbers)
    )
    return rows.select(
        "chunk_id",
        "file_path",
        "dataset",
        (F.col("iy0") + F.col("row_no")).alias("iy"),
        "ix0",
        F.when(
            is_valid,
            F.slice("block", F.col("row_no") * F.col("n_cols") + 1, F.col("n_cols")),
        ).alias("vals"),
        "reason",
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decompressed = list(
            map(
                _unpack,
                *(batch[name].to_pylist() for name in ("payload", "n_rows", "n_cols"))
            )
        )
        values = np.frombuffer(
            b"".join(data for data, _ in decompressed), _FLOAT_DTYPE
        ).astype(np.float64)
        offsets = np.cumsum(
            [0, *(len(data) // _FLOAT_DTYPE.itemsize for data, _ in decompressed)]
        )
        blocks = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(values, mask=np.isnan(values))
        )
        reasons = pa.array([reason for _, reason in decompressed], pa.string())
        yield batch.drop_columns("payload").append_column(
            "block", blocks
        ).append_column("reason", reasons)


def _unpack(
    payload: bytes | None, n_rows: int, n_cols: int
) -> tuple[bytes, str | None]:
    """Decompress a payload and return ``(data, error_code)``. Output is capped at one byte over the expected size."""
    if payload is None:
        return b"", "no_payload"
    if min(n_rows, n_cols) < 0:
        return b"", "wrong_length"
    expected_size = n_rows * n_cols * _FLOAT_DTYPE.itemsize
    decompressor = zlib.decompressobj()
    try:
        data = decompressor.decompress(payload, expected_size + 1)
    except zlib.error:
        return b"", "corrupt"
    if len(data) <= expected_size and not decompressor.eof:
        return b"", "cut_off"
    return (data, None) if len(data) == expected_size else (b"", "wrong_length")
