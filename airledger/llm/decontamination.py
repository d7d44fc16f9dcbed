"""Benchmark contamination detection using greedy string tiling (Wise 1993), which is robust to reordered passages.

Documents and benchmark items are joined on seeds: hashes of word n-grams of length ``min_match``. Pairs whose shared
seeds could reach the coverage threshold are then tiled by marking non-overlapping common word sequences, longest
first. Coverage is the fraction of the item's words covered by tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.documents import document_key, to_keyed_rows, sanitised_text
from airledger.llm.tasks import text_slices
from airledger.llm.words import RollingHash, split_words
from airledger.operators.bounded import broadcast_if_few_rows, collect_bounded
from airledger.sources.workspace import stage_as_parquet

# Seeds shared by more items than this are boilerplate, and are joined only for items that could otherwise be missed.
_COMMON_SEED_ITEMS = 8

# Maximum candidate items per row. A document's text is sent once per chunk of items.
_ITEMS_PER_ROW = 256

# Page size of Spark's bitmap aggregates, in bits.
_PAGE_BITS = 32_768

_KEY = "key struct<doc_id: long, text_hash: long>"
_TILES = "tiles array<struct<doc_start: int, item_start: int, length: int>>"


class Tile(NamedTuple):
    """A word sequence shared by a document and an item, with its zero-based word offset in each."""

    doc_start: int
    item_start: int
    length: int


@dataclass(frozen=True)
class Decontamination:
    """Flag documents where tiles of at least ``min_match`` words cover ``min_coverage`` or more of a benchmark item.

    Words are case-insensitive alphanumeric sequences. The benchmark has ``item_id`` and ``text`` columns. Items are
    deduplicated by text, keeping the smallest ID. Items that are null or shorter than ``min_match`` words never match.
    Each task uses a fixed-size bitmap of ``2 ** filter_bits`` bits to filter out most seeds absent from the benchmark.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    filter_bits: int = 27

    def __post_init__(self) -> None:
        if (
            self.min_match < 1
            or not 0 < self.min_coverage <= 1
            or 2**self.filter_bits < _PAGE_BITS
        ):
            raise ValueError(
                "min_match must be at least 1, min_coverage above 0 up to 1, and filter_bits at least 15"
            )

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``(key, item_id, coverage, tiles)`` for each distinct contaminated document-item pair."""
        deduplicated = benchmark.groupBy(sanitised_text()).agg(
            F.min(F.col("item_id").cast("long")).alias("item_id")
        )
        items = deduplicated.withColumn("item", F.xxhash64("text"))
        texts = docs.select(document_key(), sanitised_text())
        candidates = stage_as_parquet(
            self._candidates(texts, items.select(F.col("item").alias("key"), "text"))
        )
        candidate_docs = texts.join(
            broadcast_if_few_rows(candidates.select("key").distinct()),
            "key",
            "left_semi",
        )
        chunk_id = F.floor(
            F.row_number().over(Window.partitionBy("key").orderBy("item"))
            / _ITEMS_PER_ROW
        )
        item_chunks = (
            candidates.join(items, "item")
            .withColumn("bundle", chunk_id)
            .groupBy("key", "bundle")
        )
        pairs = candidate_docs.dropDuplicates(["key"]).join(
            item_chunks.agg(F.collect_list(F.struct("item_id", "text")).alias("items")),
            "key",
        )
        schema = f"{_KEY}, item_id long, coverage double, {_TILES}"
        tiled = pairs.mapInArrow(partial(_tile_pairs, self.min_match), schema)
        return tiled.where(F.col("coverage") >= self.min_coverage)

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``(doc_id, contaminated, n_items, item_id, coverage, tiles)`` for every input row.

        The last three columns describe the item with the highest coverage, with ties broken by the smallest ID.
        Clean documents have null ``item_id`` and ``tiles``, and a coverage of 0.
        """
        best = F.min_by(
            F.struct("item_id", "coverage", "tiles"),
            F.struct(-F.col("coverage"), "item_id"),
        )
        matches = (
            self.leaks(docs, benchmark)
            .groupBy("key")
            .agg(F.count("*").alias("n_items"), best.alias("best"))
        )
        joined = docs.select(document_key()).join(matches, "key", "left")
        report = joined.select(
            "key.doc_id", F.isnotnull("best").alias("contaminated"), "n_items", "best.*"
        )
        return report.fillna(0, ["n_items", "coverage"])

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents contaminated by any benchmark item."""
        contaminated_keys = broadcast_if_few_rows(
            self.leaks(docs, benchmark).select("key").distinct()
        )
        return (
            to_keyed_rows(docs)
            .join(contaminated_keys, "key", "left_anti")
            .select("row.*")
        )

    def _candidates(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return the ``(key, item)`` pairs that could reach ``min_coverage``.

        Every tiled word belongs to a shared seed, so seed coverage is an upper bound on tile coverage.
        """
        seeds = stage_as_parquet(
            _extract_seeds(items, "key long", self.min_match).withColumnRenamed(
                "key", "item"
            )
        )
        seed_flags = seeds.groupBy("seed").agg(
            (F.count_distinct("item") > _COMMON_SEED_ITEMS).alias("is_common")
        )
        word_positions = F.sequence("place", F.col("place") + self.min_match - 1)
        common_positions = F.collect_list(
            F.when(F.col("is_common"), word_positions)
        ).over(Window.partitionBy("item"))
        flagged_seeds = seeds.join(broadcast_if_few_rows(seed_flags), "seed")
        seeds_with_counts = flagged_seeds.withColumn(
            "n_common", F.size(F.array_distinct(F.flatten(common_positions)))
        )
        can_skip = F.col("n_common") / F.col("n_words") < self.min_coverage
        probes = seeds_with_counts.where(~(F.col("is_common") & can_skip)).select(
            "seed",
            "item",
            "place",
            "n_words",
            F.when(can_skip, F.col("n_common")).otherwise(0).alias("n_assumed"),
        )

        hits = (
            _extract_seeds(texts, _KEY, self.min_match, self._bitmap(seeds))
            .select("key", "seed")
            .distinct()
        )
        positions = F.sort_array(F.collect_set("place")).alias("places")
        seed_matches = (
            hits.join(probes, "seed")
            .groupBy("key", "item", "n_words", "n_assumed")
            .agg(positions)
        )
        covered = F.array_distinct(
            F.flatten(
                F.transform("places", lambda p: F.sequence(p, p + self.min_match - 1))
            )
        )
        max_coverage = (F.size(covered) + F.col("n_assumed")) / F.col("n_words")
        return seed_matches.where(max_coverage >= self.min_coverage).select(
            "key", "item"
        )

    def _bitmap(self, seeds: DataFrame) -> np.ndarray:
        """Build a byte-packed bitmap filter, indexed by the low bits of each seed."""
        bit = F.col("seed").bitwiseAND(2**self.filter_bits - 1)
        pages = seeds.groupBy(F.floor(bit / _PAGE_BITS)).agg(
            F.bitmap_construct_agg(bit % _PAGE_BITS)
        )
        bitmap = np.zeros(
            (2**self.filter_bits // _PAGE_BITS, _PAGE_BITS // 8), np.uint8
        )
        for page_index, page in zip(
            *collect_bounded(pages, len(bitmap), "pages").to_pydict().values(),
            strict=True,
        ):
            bitmap[page_index] = np.frombuffer(page, np.uint8)
        return bitmap.ravel()


def greedy_tiles(doc: np.ndarray, item: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two sequences of word hashes, longest match first, breaking ties by item offset and then document offset.

    Uses Running Karp-Rabin matching: binary search for the longest remaining match length by comparing the hashes
    of unmarked windows in both sequences, mark all matches of that length, and repeat.
    """
    item_words = _UnmarkedWords(item, np.ones(len(item), bool))
    seed_starts = np.flatnonzero(
        np.isin(RollingHash(doc).windows(min_match), item_words.windows(min_match)[1])
    )
    seed_mask = np.zeros(len(doc), bool)
    seed_mask[seed_starts[:, None] + np.arange(min_match)] = True
    # Tiles cannot contain words outside the shared seeds, so collapse each gap to a single separator word.
    doc_positions = np.flatnonzero(seed_mask | np.roll(seed_mask, 1))
    doc_words = _UnmarkedWords(doc[doc_positions], seed_mask[doc_positions])

    def has_match(length: int) -> bool:
        return (
            len(
                np.intersect1d(
                    item_words.windows(length)[1], doc_words.windows(length)[1]
                )
            )
            > 0
        )

    tiles = []
    upper_bound = min(len(doc_positions), len(item)) + 1
    while has_match(min_match):
        length = min_match
        while length + 1 < upper_bound:
            middle = (length + upper_bound) // 2
            length, upper_bound = (
                (middle, upper_bound) if has_match(middle) else (length, middle)
            )
        # Index document window offsets by hash, in reverse order so the earliest is popped first.
        starts_by_hash: dict[int, list[int]] = {}
        for start, window_hash in zip(
            *(column[::-1].tolist() for column in doc_words.windows(length)),
            strict=True,
        ):
            starts_by_hash.setdefault(window_hash, []).append(start)
        for start, window_hash in zip(
            *(column.tolist() for column in item_words.windows(length)), strict=True
        ):
            doc_starts = (
                starts_by_hash.get(window_hash, [])
                if item_words.is_free(start, length)
                else []
            )
            while doc_starts and not doc_words.is_free(doc_starts[-1], length):
                doc_starts.pop()
            if doc_starts:
                tiles.append(Tile(int(doc_positions[doc_starts[-1]]), start, length))
                doc_words.mark(doc_starts[-1], length)
                item_words.mark(start, length)
        upper_bound = length
    return tiles


def _extract_seeds(
    texts: DataFrame, key_schema: str, length: int, bitmap: np.ndarray | None = None
) -> DataFrame:
    """Return ``(key, seed, place, n_words)`` for every seed in each text, optionally filtered by a bitmap."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch["text"])
            seeds = RollingHash(words.hashes()).windows(length)
            starts = np.arange(len(seeds))
            if bitmap is not None:
                bits = seeds.view(np.int64) & (8 * len(bitmap) - 1)
                starts = np.flatnonzero(bitmap.take(bits >> 3) >> (bits & 7) & 1)
            row_ids = np.searchsorted(words.bounds, starts, side="right") - 1
            columns = {
                "key": batch["key"].take(row_ids),
                "seed": seeds[starts].view(np.int64),
                "place": starts - words.bounds[row_ids],
                "n_words": np.diff(words.bounds)[row_ids],
            }
            yield pa.record_batch(columns).filter(
                starts + length <= words.bounds[row_ids + 1]
            )

    return texts.mapInArrow(
        extract_batches, f"{key_schema}, seed long, place long, n_words long"
    )


def _tile_pairs(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))
    for batch in text_slices(batches):
        items, row_ids = (
            batch["items"].flatten(),
            batch["items"].value_parent_indices().to_numpy(),
        )
        tokenised = map(split_words, (batch["text"], items.field("text")))
        doc_words, item_words = (
            np.split(words.hashes(), words.bounds[1:-1]) for words in tokenised
        )
        tiles = [
            greedy_tiles(doc_words[row], item, min_match)
            for row, item in zip(row_ids, item_words, strict=True)
        ]
        n_covered = np.array(
            [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles]
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "item_id": items.field("item_id"),
                "coverage": n_covered / list(map(len, item_words)),
                "tiles": pa.array(tiles, tiles_type),
            }
        )


class _UnmarkedWords:
    """Track which words in a document or item are not yet covered by a tile."""

    def __init__(self, words: np.ndarray, is_free: np.ndarray):
        self._hashes = RollingHash(words)
        self._free = is_free

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all fully unmarked windows of the given length."""
        n_free = np.append(0, self._free.cumsum())
        starts = np.flatnonzero(n_free[length:] - n_free[:-length] == length)
        return starts, self._hashes.windows(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        return bool(self._free[start : start + length].all())

    def mark(self, start: int, length: int) -> None:
        self._free[start : start + length] = False
