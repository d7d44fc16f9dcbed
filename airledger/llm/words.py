"""Vectorized splitting of texts into lowercase words, and rolling hashes of word n-grams."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh64_intdigest

from airledger.llm.tasks import lengths_to_offsets

# Odd base for the Karp-Rabin polynomial hash, computed modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def _character_class(pattern: str) -> np.ndarray:
    """Return a boolean mask, indexed by Unicode code point, for a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


LETTERS = _character_class(r"[\p{L}\p{M}]")
LETTERS_AND_DIGITS = _character_class(r"[\p{L}\p{M}\p{N}]")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    ``distinct`` is the dictionary, ``codes`` holds each word's index into it, and ``bounds`` holds the offsets of the
    texts in ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, encoded), np.uint64).take(self.codes)


def split_words(texts: pa.Array, characters: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """NFC-normalize and lowercase each text, then extract words as runs of code points in the ``characters`` mask."""
    normalized = [
        unicodedata.normalize("NFC", text).lower() for text in texts.to_pylist()
    ]
    code_points = np.frombuffer(" ".join(["", *normalized]).encode("utf-32-le"), "<u4")
    is_word_char = characters.take(code_points)
    word_starts = np.flatnonzero(is_word_char[1:] & ~is_word_char[:-1])
    delimited_text = (
        np.where(is_word_char, code_points, ord(" "))
        .tobytes()
        .decode("utf-32-le")
        .strip(" ")
    )
    words = (
        pc.ascii_split_whitespace(pa.array([delimited_text]))
        .flatten()[: len(word_starts)]
        .dictionary_encode()
    )
    offsets = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) + 1 for text in normalized])
    )
    return Words(words.dictionary, words.indices.to_numpy(), offsets)


class RollingHash:
    """Karp-Rabin rolling hash. After one pass over the sequence, a window of any length is hashed in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        inverse_powers = np.full(
            len(values), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.append(np.uint64(0), (values * inverse_powers).cumsum())

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length, indexed by start position."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._powers[: len(window_sums)]
