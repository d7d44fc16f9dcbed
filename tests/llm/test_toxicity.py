import zlib

import numpy as np
import pytest

from airledger.llm.block_max import BlockMaxIndex, SparseVector
from airledger.llm.queries import score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_rows, write_tables
from tests.support import sample_dir


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    vectors, queries = np.split(
        rng.integers(1, 5, (650, 30)) / 4 * (rng.random((650, 30)) < 0.1), [600]
    )
    copy_counts = rng.integers(1, 4, len(vectors))

    def to_sparse(row):
        return SparseVector(np.flatnonzero(row), row[row > 0])

    index = BlockMaxIndex(
        list(map(to_sparse, vectors)), copy_counts, n_terms=30, block_size=8
    )
    for query in queries:
        scores = vectors @ query
        kth_score = np.sort(scores.repeat(copy_counts))[::-1][:k][-1]
        expected_ids = sorted(
            np.flatnonzero((scores >= kth_score) & (scores > 0)),
            key=lambda i: -scores[i],
        )
        actual_ids, actual_scores = index.nearest(to_sparse(query), k)
        assert (
            actual_ids.tolist() == expected_ids
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = sample_dir("sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    actual = score_toxicity(spark, data_dir).toArrow().to_pylist()
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in actual)
    evidence = {
        (example["doc_id"], example["toxic"])
        for row in actual
        for example in row["evidence"]
    }
    assert all(
        labels[doc_id] == toxic and not is_held_out(doc_id)
        for doc_id, toxic in evidence
    )

    eval_rows = [row for row in actual if row["held_out"] and row["doc_id"] in labels]
    y_true, y_pred, y_score = np.array(
        [(labels[row["doc_id"]], row["predicted"], row["score"]) for row in eval_rows]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.9
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_scores_depend_only_on_text_and_training_labels(spark, tmp_path):
    # "grobnak" is a synthetic insult; "flurble" is labelled toxic only in the held-out set.
    def make_text(doc_id):
        insult = "flurble" if is_held_out(doc_id) else "grobnak"
        return generate_text(doc_id, 40) + f" {insult}" * (doc_id % 3 == 0)

    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(120)]
    labels += [
        labels[0],
        (None, 1),
        (1, None),
        (999, 1),
        *((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    unlabelled_docs = {
        200: f"{generate_text(200, 40)} GROBNAKS!",
        201: f"{generate_text(201, 40)} flurble",
        202: make_text(0),
    }
    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(120)),
        *unlabelled_docs.items(),
        *EDGE_CASE_ROWS,
    ]
    actual = score_toxicity(
        spark, write_tables(tmp_path, documents=rows, labels=labels)
    ).collect()

    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    flagged_ids = {row["doc_id"] for row in actual if row["predicted"]}
    assert flagged_ids == {
        doc_id for doc_id, text in rows if "grobnak" in (text or "").lower()
    }
    assert len({row["score"] for row in actual if row["doc_id"] in (0, 202)}) == 1
