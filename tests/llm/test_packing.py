import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.errors import InputError
from airledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from airledger.llm.queries import PACKING_TOKENIZER, pack_documents
from airledger.llm.tokens import vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_token_ids,
    generate_text,
    read_rows,
    write_tables,
)


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence lengths."""
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fill_lengths if fill + length <= capacity), default=0
        )
        if best_fill:
            fill_lengths.remove(best_fill)
        fill_lengths.append(best_fill + length)
    return sorted(fill_lengths)


def get_validated_fill_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) placements, asserting no gaps or overlaps."""
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    assert list(fill_lengths) == list(range(len(fill_lengths)))
    return sorted(fill_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_slot_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            first_sequence + slot // per_sequence,
            offset + slot % per_sequence * length,
            length,
        )
        for length, _, n_slots, first_sequence, per_sequence, offset in plan_slots(
            Counter(lengths), 20
        )
        for slot in range(n_slots)
    ]
    assert get_validated_fill_lengths(placements) == best_fit_decreasing(lengths, 20)


def test_slot_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(InputError, match="1 to 20"):
        plan_slots({length: 1}, 20)


def test_splits_and_packs_every_document(spark, sample, tmp_path):
    rows = [
        *read_rows(sample, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (900, " a" * 2047),
        (901, " a" * 2048),
    ]
    expected = []
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids(PACKING_TOKENIZER, (text for _, text in rows), 0),
        strict=True,
    ):
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )

    packed = pack_documents(spark, write_tables(tmp_path, documents=rows)).collect()
    assert sort_rows(row[:5] for row in packed) == sort_rows(expected)
    fill_lengths = get_validated_fill_lengths(
        (row["sequence_id"], row["offset"], row["length"]) for row in packed
    )
    assert fill_lengths == best_fit_decreasing([row["length"] for row in packed], 2048)


def test_assembled_sequences_preserve_token_ids(spark):
    texts = [generate_text(seed, seed) for seed in range(12)] + ["the same length"] * 30
    pieces_df = split_into_pieces(
        documents(spark, enumerate(texts)),
        vocabulary_file(PACKING_TOKENIZER),
        0,
        capacity=16,
    )
    ids_by_piece = {}
    for _, ids, pieces in assemble_sequences(
        pack_pieces(pieces_df, capacity=16)
    ).collect():
        ids_by_piece |= {
            (p["doc_id"], p["piece"]): np.frombuffer(ids, "<u4")[p["offset"] :][
                : p["length"]
            ]
            for p in pieces
        }
    actual_ids = np.concatenate([ids_by_piece[key] for key in sorted(ids_by_piece)])
    assert actual_ids.tolist() == sum(
        reference_token_ids(PACKING_TOKENIZER, texts, 0), []
    )
