"""Utilities for processing Arrow batches of text in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Approximate size of each text slice. Arrays derived from a slice are roughly twenty times as large.
SLICE_BYTES = 2 * 1024 * 1024

_MAX_CACHE_CHUNKS = 500


def split_ranges_by_size(
    sizes: np.ndarray, size_limit: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total size, excluding the first item, is below ``size_limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // size_limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a single concatenated array of integers."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of bounded ``text`` size."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[start:end]
        pa.default_memory_pool().release_unused()


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute`` to texts in slices of bounded size. Texts must not be null."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(batch["text"])
                for batch in text_slices([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply, result_type)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and reuses the result."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


class WordCache:
    """Arrow-backed cache for an expensive per-word function. When full, it evicts all but the latest lookup's words."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        max_bytes: int = 48 * 1024 * 1024,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "result": compute([])}
        )

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing any cache misses. The words must be distinct."""
        words = words.cast(pa.string())
        word_indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_results = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())

        order = np.empty(len(words), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        results = pa.concat_arrays(
            [*self._known["result"].filter(word_indices.is_valid()).chunks, new_results]
        ).take(order)
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "result": new_results})]
        )
        if (
            self._known.nbytes > self._max_bytes
            or self._known["word"].num_chunks > _MAX_CACHE_CHUNKS
        ):
            self._known = pa.table({"word": words, "result": results})
        return results
