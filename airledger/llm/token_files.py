"""Read and write token ids as bit-packed binary shards, using the minimum bit width for the vocabulary.

A dataset directory contains ``shards/*.bin`` and a Parquet ``manifest`` that lists them in order. Shard layout
(little-endian):

    blocks            ``BLOCK_IDS`` ids each (the last may have fewer), ``width`` bits per id, LSB first
    block offsets     int64: byte offset of each block, followed by the end offset of the last one
    document offsets  int64: token offset of each document, followed by the total token count
    document ids      int64, followed by a null mask with one byte per document (1 = null)
    trailer           ``MAGIC``, then bit width, ids per block, block count and document count as int64

Each task attempt writes a uniquely named file, and readers only use files listed in the manifest, which Spark commits.
Executor loss or speculative execution can therefore leave orphaned files but cannot corrupt the result.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.llm.documents import doc_id, sanitised_text
from airledger.llm.tasks import lengths_to_offsets, split_ranges_by_size, text_slices
from airledger.llm.tokens import ID_TYPE, to_id_column, shared_encoder, vocabulary_size
from airledger.sources import files

MAGIC = b"TOKBITS1"
BLOCK_IDS = 16_384

_TRAILER = "<8s4q"
_IDS_PER_READ = 1_000_000


def write_token_files(
    docs_df: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize documents and write them to a new directory in ``doc_id`` order, one shard per task.

    Each document ends with ``end_id``, so a null or empty text produces only that token. Null document ids sort first.
    Rows with duplicate ids are all written, ordered by text hash. The directory must be on a file system accessible
    to both Spark and PyArrow.
    """
    spark = docs_df.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise InputError(f"{output_dir} already holds token files")
    files.make_folder(spark, f"{output_dir}/shards")
    shards_uri = files.to_uri(spark, f"{output_dir}/shards")
    width = max(vocabulary_size(tokenizer_file) - 1, end_id, 1).bit_length()
    get_encoder = shared_encoder(spark, tokenizer_file)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text_slices(batches)
        if (first_batch := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(f"{shards_uri}/{file_name}")
        with fs.open_output_stream(path) as stream:
            writer = ShardWriter(stream, width)
            for batch in chain([first_batch], slices):
                writer.add(
                    batch["doc_id"].to_pylist(),
                    *get_encoder().encode(batch["text"], end_id),
                )
            n_tokens = writer.finish()
        yield pa.record_batch(
            {"shard": [partition_id], "file": [file_name], "n_tokens": [n_tokens]}
        )

    hashed_df = docs_df.select(doc_id(), F.xxhash64("text").alias("text_hash"), "text")
    sorted_df = hashed_df.orderBy("doc_id", "text_hash").select(
        "doc_id", sanitised_text()
    )
    shards_df = sorted_df.mapInArrow(
        write_shard, "shard long, file string, n_tokens long"
    )
    # An unpartitioned window is safe here because there is only one row per task.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read documents as ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset."""
    shards_uri = files.to_uri(spark, f"{input_dir}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(f"{shards_uri}/{entry['file']}")
            with fs.open_input_file(path) as stream:
                shard = Shard(stream)
                for start, end in split_ranges_by_size(
                    np.diff(shard.bounds), _IDS_PER_READ
                ):
                    offsets = shard.bounds[start : end + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[start:end],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_id_column(
                                shard.read(offsets[0], offsets[-1]),
                                offsets - offsets[0],
                            ),
                        }
                    )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardWriter:
    """Streaming writer for a single shard."""

    def __init__(self, stream: BinaryIO, width: int, block_ids: int = BLOCK_IDS):
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._pending = np.zeros(0, ID_TYPE)
        self._block_sizes: list[int] = []
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    def add(
        self, doc_ids: list[int | None], token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and the offsets that delimit them."""
        self._doc_ids += doc_ids
        self._lengths += np.diff(offsets).tolist()
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> int:
        """Flush the last block, write the metadata and return the shard's token count."""
        if len(self._pending):
            self._write_block()
        for table in (
            lengths_to_offsets(self._block_sizes),
            lengths_to_offsets(self._lengths),
            [i or 0 for i in self._doc_ids],
        ):
            self._stream.write(np.asarray(table, "<i8").tobytes())
        self._stream.write(bytes(i is None for i in self._doc_ids))
        trailer_fields = (
            self._width,
            self._block_ids,
            len(self._block_sizes),
            len(self._doc_ids),
        )
        self._stream.write(struct.pack(_TRAILER, MAGIC, *trailer_fields))
        return sum(self._lengths)

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        self._block_sizes.append(self._stream.write(pack_bits(block, self._width)))


class Shard:
    """Random-access reader for an open shard file. Works without Spark, so training data loaders can use it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = stream.seek(-struct.calcsize(_TRAILER), 2)
        magic, self.width, self._block_ids, n_blocks, n_docs = struct.unpack(
            _TRAILER, stream.read()
        )
        if magic != MAGIC:
            raise ValueError("this is no token shard, or it is cut off")
        n_entries = (n_blocks + 1) + (n_docs + 1) + n_docs
        stream.seek(trailer_offset - 8 * n_entries - n_docs)
        metadata = np.frombuffer(stream.read(8 * n_entries), "<i8")
        self._offsets, self.bounds, doc_ids = np.split(
            metadata, [n_blocks + 1, n_entries - n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.frombuffer(stream.read(n_docs), bool))

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"the shard has {self.bounds[-1]} ids")
        blocks = [np.zeros(0, ID_TYPE)]
        for block_index in range(start // self._block_ids, -(-end // self._block_ids)):
            self._stream.seek(self._offsets[block_index])
            packed = self._stream.read(
                self._offsets[block_index + 1] - self._offsets[block_index]
            )
            blocks.append(unpack_bits(packed, self.width)[: self._block_ids])
        return np.concatenate(blocks)[start % self._block_ids :][: end - start]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in this shard."""
        return self.read(self.bounds[index], self.bounds[index + 1])


def pack_bits(token_ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each (at most 32), zero-padding to a multiple of 64 ids for word alignment."""
    word_indices, shifts = _bit_positions(width)
    lanes = (
        np.append(token_ids, np.zeros(-len(token_ids) % 64, token_ids.dtype))
        .astype("<u8")
        .reshape(-1, 64)
    )
    first_lanes = np.searchsorted(word_indices, np.arange(width))
    words = np.bitwise_or.reduceat(lanes << shifts, first_lanes, axis=1)
    carry_lanes = first_lanes[1:] - 1
    words[:, 1:] |= lanes[:, carry_lanes] >> (64 - shifts[carry_lanes])
    return words.tobytes()


def unpack_bits(packed: bytes, width: int) -> np.ndarray:
    """Unpack the output of ``pack_bits``, including its zero padding."""
    word_indices, shifts = _bit_positions(width)
    words = np.frombuffer(packed, "<u8").reshape(-1, width)
    high_bits = (
        words.take(np.minimum(word_indices + 1, width - 1), axis=1)
        << 1
        << (63 - shifts)
    )
    return (
        ((words.take(word_indices, axis=1) >> shifts | high_bits) & (2**width - 1))
        .astype(ID_TYPE)
        .ravel()
    )


def _bit_positions(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and bit offset at which each of 64 consecutive ids starts."""
    word_indices, shifts = np.divmod(np.arange(64) * width, 64)
    return word_indices, shifts.astype(np.uint64)
