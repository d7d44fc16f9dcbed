import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.decontamination import Decontamination, greedy_tiles
from airledger.llm.queries import find_benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    sort_rows,
    generate_text,
    write_tables,
)
from tests.support import make_df, collect_sorted

WORD_HASHES = np.random.default_rng(1).integers(0, 2**64, 3, np.uint64)


def reference_tiles(doc, item, min_match):
    """Compute greedy string tiling by brute force, marking the longest match until none reaches ``min_match``."""
    doc, item, tiles = [*doc, "end of document"], [*item, "end of item"], []

    def match_length(d, i):
        return next(n for n in range(len(doc)) if doc[d + n] != item[i + n])

    while True:
        neg_length, i, d = min(
            (-match_length(d, i), i, d)
            for d in range(len(doc))
            for i in range(len(item))
        )
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((d, i, length))
        doc[d : d + length], item[i : i + length] = ["marked in document"] * length, [
            "marked in item"
        ] * length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_karp_rabin_tiling_matches_brute_force(doc, item, min_match):
    assert greedy_tiles(
        WORD_HASHES[doc], WORD_HASHES[item], min_match
    ) == reference_tiles(doc, item, min_match)


def test_seed_join_finds_all_pairs_despite_common_phrases(spark):
    rng = random.Random(2)
    common_phrase = "which of the following is true"
    items = [f"{common_phrase} {generate_text(i, 1 + i)}" for i in range(14)]
    texts = []
    for words in (rng.choice(items).split() for _ in range(40)):
        parts = [
            words[rng.randrange(len(words)) :][: rng.randint(3, 9)],
            words[: rng.choice([0, 6])],
        ]
        texts.append(" and ".join(map(" ".join, parts)))
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(str.split, items)):
            coverage = sum(
                length for *_, length in reference_tiles(text.split(), item, 4)
            ) / len(item)
            expected += [(doc_id, item_id, coverage)] * (coverage >= 0.5)
    benchmark = make_df(spark, SCHEMAS["benchmark"], enumerate(items))
    leaks = Decontamination(filter_bits=16).leaks(
        documents(spark, enumerate(texts)), benchmark
    )
    assert len(expected) > 40
    assert collect_sorted(leaks, "key.doc_id", "item_id", "coverage") == expected


def test_detects_reordered_and_embedded_passages(spark, tmp_path):
    first, second, third = (generate_text(seed, 8) for seed in range(3))
    item = f"{first}. {second}, {third}?"
    items = [(1, None), (2, ""), (3, "two texts"), (5, item), (4, item)]
    reordered = f"{third.upper()}! So: {first}\n{generate_text(7, 5)} {second}"
    contaminated = [
        (1, reordered),
        (1, reordered),
        (None, f"{generate_text(8, 20_000)} {item}"),
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (1, "another text under this id"),
        (2, f"{first} {first} {first}"),
    ]
    data_dir = write_tables(tmp_path, documents=contaminated + clean, benchmark=items)

    report = find_benchmark_leaks(spark, data_dir).collect()
    assert len(report) == len(contaminated + clean)
    reordered_row = (1, True, 1, 4, 1.0, [(9, 0, 8), (22, 8, 8), (0, 16, 8)])
    assert sort_rows(row for row in report if row[1]) == [
        (None, True, 1, 4, 1.0, [(20_000, 0, 24)]),
        reordered_row,
        reordered_row,
    ]

    docs = documents(spark, contaminated + clean)
    filtered = Decontamination().drop_contaminated(
        docs, make_df(spark, SCHEMAS["benchmark"], items)
    )
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted(filtered, "doc_id", "text") == sort_rows(clean)
