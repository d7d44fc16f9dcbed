import math
import zlib

import numpy as np

from airledger.llm.language import (
    LanguageModel,
    Vocabulary,
    fit_language_model,
    filter_by_language,
)
from airledger.llm.queries import predict_languages
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows, write_tables
from tests.support import sample_dir, collect_sorted

PIECES = [
    *(bytes([value]) for value in range(256)),
    b" a",
    b"ab",
    b"aba",
    b"bab",
    b" abab",
    "é".encode(),
]


def enumerate_segmentations(data):
    """Yield every segmentation of ``data`` as a list of piece IDs."""
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    model = LanguageModel(
        Vocabulary(PIECES),
        ["x", "y"],
        np.zeros(2),
        np.pad(probabilities, [(0, 1), (0, 0)]),
    )
    words = ["a", "ababab", "bébé", "babababa", "zz", "abbaba"]
    expected = [
        sum(
            probabilities[seg].prod(axis=0)
            for seg in enumerate_segmentations(f" {word}".encode())
        )
        for word in words
    ]
    np.testing.assert_allclose(model.word_log_likelihoods(words), np.log(expected))
    assert np.isfinite(model.word_log_likelihoods(["ab" * 5000])).all()


def test_em_iteration_counts_pieces_over_all_segmentations(spark):
    words = ["abab", "abab", "baba"]
    expected_counts = np.full(len(PIECES), 0.1)
    for word in words:
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        weights = [len(PIECES) ** -len(seg) for seg in segmentations]
        for seg, weight in zip(segmentations, weights, strict=True):
            np.add.at(expected_counts, seg, weight / math.fsum(weights))
    labelled = [
        (1, " ".join(words), "x"),
        (2, " ".join(words), "y"),
        (3, "zz zz", "z"),
        (4, "qq", None),
        (5, "12"),
    ]
    docs = documents(spark, labelled)
    model = fit_language_model(docs, Vocabulary(PIECES), passes=1)
    np.testing.assert_allclose(
        model.probabilities[:-1, 0], expected_counts / expected_counts.sum()
    )

    # Two languages tie on the first two documents; ties are broken alphabetically.
    filtered = filter_by_language(docs, model, min_score=0.45, languages=["x"])
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted(filtered, "doc_id") == [(1,), (2,)]
    assert collect_sorted(filter_by_language(docs, model, min_score=0.9), "doc_id") == [
        (3,)
    ]
    untrained_model = fit_language_model(
        docs.where("lang IS NULL"), Vocabulary(PIECES), passes=1
    )
    assert collect_sorted(filter_by_language(docs, untrained_model), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_predicts_language_of_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_rows(sample_dir("sf0.01"), "documents", "doc_id", "text", "lang")
    held_out = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_rows = [
        (doc_id, text, "hidden" if doc_id in held_out else lang)
        for doc_id, text, lang in rows
    ]
    mixed_text = " ".join(
        {
            lang: " ".join(text.split()[:300])
            for _, text, lang in rows
            if len(text) > 3000
        }.values()
    )
    edge_cases = [
        *EDGE_CASE_ROWS,
        (-7, mixed_text),
        (-6, "12 + 3 = 15 \N{COMBINING ACUTE ACCENT}", "en"),
    ]
    predictions = predict_languages(
        spark, write_tables(tmp_path, documents=masked_rows + edge_cases)
    ).collect()

    assert len(predictions) == len(rows) + len(edge_cases)
    assert all(
        row["held_out"] is not None and 0 <= row["score"] <= 1 for row in predictions
    )
    assert {row["doc_id"] for row in predictions if row["lang_pred"] == "und"} == {
        -6,
        -5,
        -4,
        -3,
    }
    assert next(row["score"] for row in predictions if row["doc_id"] == -7) < 0.5
    held_out_predictions = [row for row in predictions if row["doc_id"] in held_out]
    assert all(row["held_out"] for row in held_out_predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == held_out[row["doc_id"]]
                for row in held_out_predictions
            ]
        )
        > 0.98
    )
    assert np.mean([row["score"] >= 0.5 for row in held_out_predictions]) > 0.99
