"""Tokenize text with a public tokenizer file. DataFrames store token ids as binary (little-endian uint32)."""

import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airledger.llm.tasks import (
    WordCache,
    lengths_to_offsets,
    split_ranges_by_size,
    cache_per_worker,
)

ID_TYPE = np.dtype("<u4")

_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_PROBE_TEXT = "It's a  test, isn't it?\n\n Yes.\nPi is 3.14 (or so); don't-care e.g. café à <b>x</b>...\t end "
_CHARACTERS_PER_CALL = 2000

# The space marker used by byte-level vocabularies, and the suffix used by vocabularies with end-of-word markers.
_SPACE_MARK, _WORD_END_MARK = "Ġ", "</w>"


def vocabulary_file(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def vocabulary_size(tokenizer_file: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) + 1


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], "Encoder"]:
    """Return a getter for the worker's cached encoder. The file is read on the driver, so executors don't need it."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def build_encoder() -> Encoder:
        # Each task has one core, so the tokenizer's thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(tokenizer_json)

    return cache_per_worker(spark, build_encoder)


def to_id_column(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert token ids to an Arrow binary array with one value per pair of consecutive offsets."""
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(token_ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Encoder:
    """Caching tokenizer wrapper that produces identical token ids while encoding each distinct word only once.

    Texts are split where common pre-tokenizers always start a token: before a word's leading space, and between a
    letter and punctuation. Splitting is disabled if it changes the token ids of a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = _token_mask(
            self._tokenizer, lambda token: token.startswith(_SPACE_MARK)
        )
        self._ends_word = _token_mask(
            self._tokenizer, lambda token: token.endswith(_WORD_END_MARK)
        )
        self._memo = WordCache(self._encode_words)
        self._cuts = _build_split_table(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
        )
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]), end_id=0)
        if (
            probe_ids[:-1].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._cuts[:] = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        data, text_offsets = _flatten(texts)
        split_rules = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: len(split_rules)] = split_rules == _CUT_BEFORE
        is_split[1 : len(split_rules) + 1] |= split_rules == _CUT_BETWEEN
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)

        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        id_bytes, word_offsets = _flatten(
            self._memo.look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> pa.Array:
        is_plain = np.array(
            [word[0] == " " and word[1:].isalpha() for word in words], bool
        )
        groups = {
            self._encode_joined: np.flatnonzero(is_plain),
            self._encode_apart: np.flatnonzero(~is_plain),
        }
        encoded_batches = [(np.zeros(0, ID_TYPE), np.zeros(0, np.int64))]
        for encode, indices in groups.items():
            group_words = [words[index] for index in indices.tolist()]
            batch_ranges = split_ranges_by_size(
                np.fromiter(map(len, group_words), np.int64), _CHARACTERS_PER_CALL
            )
            encoded_batches += [
                encode(group_words[start:end]) for start, end in batch_ranges
            ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches, strict=True))
        return to_id_column(ids, lengths_to_offsets(lengths)).take(
            np.argsort(np.concatenate(list(groups.values())))
        )

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words separately and return the concatenated token ids and the token count per word."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string, giving the same result as ``_encode_apart`` in half the time.

        Only applies to space-prefixed alphabetic words, whose boundaries can be recovered from the token markers.
        """
        if self._cuts.any():
            (encoding,) = self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            is_boundary = np.append(True, self._ends_word[ids]) | np.append(
                self._starts_word[ids], True
            )
            if len(lengths := np.diff(np.flatnonzero(is_boundary))) == len(words):
                return ids, lengths
        return self._encode_apart(words)


def _token_mask(tokenizer: Tokenizer, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that satisfy the predicate."""
    vocabulary = tokenizer.get_vocab()
    return np.bincount(list(vocabulary.values()), list(map(predicate, vocabulary))) > 0


def _build_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the split rule for each byte pair. Added tokens are never split."""
    letters = list(string.ascii_letters.encode())
    # None of the two-byte UTF-8 characters with these lead bytes is whitespace.
    utf8_lead_bytes = range(0xC3, 0xE0)
    table = np.zeros((256, 256), np.uint8)
    table[ord(" "), [*letters, *utf8_lead_bytes]] = _CUT_BEFORE
    table[np.ix_(letters, list(f"{string.punctuation}\n".encode()))] = _CUT_BETWEEN
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            table[pair] = 0
        table[ord(" "), token.encode()[0]] = table[token.encode()[-1], :] = 0
    return table.ravel()


def _flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
