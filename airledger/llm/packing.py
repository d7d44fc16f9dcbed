"""Best-fit bin packing of documents into training sequences, planned from a histogram of their lengths.

Best fit is sequential, so it cannot be distributed directly. However, items of equal length are interchangeable, so
the plan needs at most ``capacity`` counts regardless of corpus size (Krell et al. 2021). Each piece is then assigned a
slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.errors import InputError
from airledger.llm.documents import doc_id, sanitised_text
from airledger.llm.tasks import expand_ranges, text_slices
from airledger.llm.tokens import to_id_column, shared_encoder
from airledger.operators.bounded import collect_bounded, lookup_table
from airledger.operators.ordering import running_sum
from airledger.sources.workspace import stage_as_parquet


class Slots(NamedTuple):
    """Slots for equal-length pieces with consecutive ranks, with ``per_sequence`` in each of a range of sequences."""

    slot_length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``capacity`` are split. Every piece but the first is full, so the end of the document
    gets a full context window. Null or empty text yields one piece containing only the end id. Duplicate rows are
    split independently.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            token_ids, doc_offsets = get_encoder().encode(batch["text"], end_id)
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (n_pieces[doc_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(piece_offsets),
                    "ids": to_id_column(token_ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), sanitised_text()).mapInArrow(encode_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, a ``piece`` and a ``length`` up to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Equal-length pieces are assigned slots in ``doc_id`` order,
    nulls first. They are ranked in slices, so a skewed length distribution does not overload a single task. Payload
    columns, such as the token ids, are not shuffled until the slots have been assigned.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("arrival")
    staged = stage_as_parquet(
        pieces.select("length", "doc_id", "piece", row_id, F.struct("*").alias("row"))
    )
    histogram = collect_bounded(
        staged.groupBy("length").count(), capacity, "lengths of pieces"
    ).to_pydict()
    plan = plan_slots(
        dict(zip(histogram["length"], histogram["count"], strict=True)), capacity
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    slots = lookup_table(
        pieces.sparkSession, dict(zip(Slots._fields, columns, strict=True))
    )

    ranked = running_sum(
        staged.drop("row"), ["length"], ["doc_id", "piece", "arrival"], F.lit(1)
    )
    slot_idx = F.col("running") - 1 - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("slot_length"))
        & (slot_idx >= 0)
        & (slot_idx < F.col("n_slots"))
    )
    assignments = ranked.join(slots, join_condition).select(
        "arrival",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_idx, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )
    return staged.join(assignments.hint("shuffle_hash"), "arrival").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ``pieces`` metadata used to build attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    token_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)")
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"), sorted_pieces.alias("pieces")
    )


def plan_slots(length_counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots using best-fit decreasing, given the number of pieces of each length.

    Sequences with the same layout so far are tracked as a single run. Each length splits at most one run, into three,
    so there are never more than ``2 * capacity`` runs.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise InputError(f"pieces must be 1 to {capacity} tokens long")
    plan: list[Slots] = []
    n_pieces = sum(length_counts.values())
    # Runs are (free space, first sequence, sequence count), fullest first. Start with one empty sequence per piece.
    runs = [(capacity, 0, n_pieces)]
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    runs, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan
