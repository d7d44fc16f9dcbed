from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from airledger.llm.tasks import WordCache
from airledger.llm.tokens import Encoder, vocabulary_file

FRAGMENTS = [
    *"aZs' \n\t.,<|>=1éÉΣя汉😀\xa0\x85̸́ ",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "İ",
]


@cache
def both(name):
    return Encoder(Path(vocabulary_file(name)).read_text()), Tokenizer.from_file(
        vocabulary_file(name)
    )


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["not in the slice", *texts])[1:], end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert_matches_tokenizer(*both(name), texts)


def test_falls_back_to_full_text_encoding_for_unsupported_pre_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_tokenizer(
        Encoder(tokenizer.to_str()), tokenizer, ["Hello, world.\nAgain"]
    )


@pytest.mark.parametrize("max_bytes, computed", [(1, "abca"), (1000, "abc")])
def test_word_cache_recomputes_only_after_eviction(max_bytes, computed):
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return pa.array([word.upper() for word in words], pa.string())

    word_cache = WordCache(to_uppercase, max_bytes)
    for words in ("ab", "cb", "ca", ""):
        assert word_cache.look_up(
            pa.array(list(words), pa.string())
        ).to_pylist() == list(words.upper())
    assert "".join(cache_misses) == computed
