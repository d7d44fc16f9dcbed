"""Language identification using unigram models over a fixed public vocabulary, marginalised over segmentations.

Each language assigns a probability to every subword piece in the vocabulary. A word's likelihood is the product of its
piece probabilities, summed over all segmentations (Kudo 2018) with the forward algorithm. Pieces never cross word
boundaries, so a text's log-likelihood is the sum over its words, and each distinct word is scored only once.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.llm.documents import sanitised_text
from airledger.llm.tasks import (
    WordCache,
    lengths_to_offsets,
    expand_ranges,
    cache_per_worker,
    make_text_udf,
    text_slices,
)
from airledger.llm.words import LETTERS, split_words
from airledger.operators.bounded import collect_bounded, lookup_table
from airledger.sources.workspace import stage_as_parquet

UNDETERMINED = "und"

# Longer words are scored in chunks of this size to avoid floating-point underflow in the forward algorithm.
MAX_PART_BYTES = 32

# A word is foreign to a language if its likelihood ratio in favour of another language exceeds this threshold.
_FOREIGN_ODDS = 1000

_SMOOTHING = 0.1
_PARTS_PER_BATCH = 4096
_LETTER = regex.compile(r"\p{L}")


class Vocabulary:
    """A byte trie of subword pieces, with lookups vectorised over words and offsets. Every single byte is a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        valid_pieces = (piece for piece in pieces if 0 < len(piece) <= MAX_PART_BYTES)
        pieces = list(
            dict.fromkeys([*(bytes([value]) for value in range(256)), *valid_pieces])
        )
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        )
        node_ids = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.size = len(pieces)
        # This node order keeps the (parent, byte) edges sorted, and edge i leads to node i + 1.
        self._edges = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )
        self._piece_at = np.full(len(node_ids), self.size, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(self.size)

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a ``.tiktoken`` file."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def lattices(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the word indices and segmentation lattice for each batch of equal-length word chunks.

        Each word is prefixed with a space before chunking. ``lattice[k][start, chunk]`` is the id of the piece of
        ``k + 1`` bytes at that offset, or ``size`` if there is none.
        """
        encoded = [f" {word}".encode() for word in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = lengths_to_offsets(list(map(len, encoded)))
        n_chunks = -(-np.diff(offsets) // MAX_PART_BYTES)
        word_idx = np.repeat(np.arange(len(words)), n_chunks)
        starts = offsets[word_idx] + MAX_PART_BYTES * expand_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        lengths = np.minimum(offsets[word_idx + 1] - starts, MAX_PART_BYTES)
        for length in np.unique(lengths):
            bucket = np.flatnonzero(lengths == length)
            for chunk_idx in np.split(
                bucket, range(_PARTS_PER_BATCH, len(bucket), _PARTS_PER_BATCH)
            ):
                yield word_idx[chunk_idx], self._lattice(
                    data[starts[chunk_idx] + np.arange(length)[:, None]]
                )

    def _lattice(self, chunks: np.ndarray) -> list[np.ndarray]:
        lattice = []
        active_idx = np.arange(chunks.size)
        nodes = np.zeros(chunks.size, np.int64)
        while len(active_idx):
            next_bytes = chunks[len(lattice) :]
            edges = nodes * 256 + next_bytes.take(active_idx)
            edge_idx = np.searchsorted(self._edges, edges)
            has_edge = self._edges.take(edge_idx, mode="clip") == edges
            active_idx = active_idx[has_edge]
            nodes = edge_idx[has_edge] + 1
            lattice.append(np.full(next_bytes.shape, self.size, np.int32))
            lattice[-1].put(active_idx, self._piece_at[nodes])
            n_in_bounds = np.searchsorted(active_idx, next_bytes[1:].size)
            active_idx = active_idx[:n_in_bounds]
            nodes = nodes[:n_in_bounds]
        return lattice


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``probabilities`` has one column per language, one row per piece, and a final row of zeros for "no piece".
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def word_log_likelihoods(self, words: Sequence[str]) -> np.ndarray:
        """Return a log-likelihood matrix with one row per word and one column per language."""
        result = np.zeros((len(words), len(self.languages)))
        for word_idx, lattice in self.vocabulary.lattices(words):
            np.add.at(
                result, word_idx, np.log(_forward(lattice, self.probabilities)[-1])
            )
        return result

    def guess(self, spark: SparkSession, text: Column) -> Column:
        """Predict the most likely language, returning a struct of ``lang_pred`` and a ``score`` from 0 to 1.

        The score is the language's posterior probability times the fraction of words that are not clearly foreign to
        it. The posterior alone would saturate at 1 for any long text, even a mixed-language one. Ties are broken by
        language name. Returns ``und`` with score 0 if the text has no letters or the model has no languages.
        """

        def score_words(words: list[str]) -> pa.Array:
            scores = self.word_log_likelihoods(words).astype(np.float32)
            return pa.FixedSizeListArray.from_arrays(
                scores.ravel(), len(self.languages)
            )

        get_cache = cache_per_worker(spark, lambda: WordCache(score_words))
        n_languages = len(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors

        def predict_batch(texts: pa.Array) -> pa.Array:
            pred_idx = np.full(len(texts), n_languages)
            score = np.zeros(len(texts))
            rows = np.flatnonzero(
                [
                    bool(n_languages and _LETTER.search(text))
                    for text in texts.to_pylist()
                ]
            )
            if len(rows):
                words = split_words(texts.take(rows), LETTERS)
                word_scores = (
                    get_cache()
                    .look_up(words.distinct)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, n_languages)
                    .T
                )
                text_idx = words.owners()
                text_scores = [
                    np.bincount(text_idx, scores.take(words.codes), len(rows))
                    for scores in word_scores
                ]
                log_joint = np.transpose(text_scores) + log_priors
                pred_idx[rows] = log_joint.argmax(axis=1)
                is_native = word_scores >= word_scores.max(axis=0) - np.log(
                    _FOREIGN_ODDS
                )
                purity = np.bincount(
                    text_idx, is_native[pred_idx[rows][text_idx], words.codes]
                ) / np.diff(words.bounds)
                score[rows] = purity / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(pred_idx), score], ["lang_pred", "score"]
            )

        return make_text_udf(predict_batch, "struct<lang_pred: string, score: double>")(
            text
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_size: int = 2000,
    passes: int = 3,
    max_languages: int = 250,
) -> LanguageModel:
    """Fit a model by expectation maximisation (EM) on the ``text`` of rows with a non-null ``lang``.

    Priors are estimated from all labelled rows. Piece probabilities use a deterministic sample of about
    ``sample_size`` rows per language, or all rows for smaller languages. Raises an error if there are more than
    ``max_languages`` languages.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "doc_id", "text")
    languages = collect_bounded(
        labelled.groupBy("lang").count(), max_languages, "languages"
    ).sort_by("lang")
    n_languages = len(languages)

    indexed_languages = languages.append_column(
        "language", pa.array(range(n_languages), pa.int32())
    )
    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), F.col("count")) < sample_size
    sample = labelled.join(
        lookup_table(docs.sparkSession, indexed_languages), "lang"
    ).where(is_sampled)
    counts = sample.select("language", sanitised_text()).mapInArrow(
        _count_words, "language int, word string, n long"
    )
    word_counts = stage_as_parquet(
        counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )

    probabilities = _normalise(np.zeros((vocabulary.size, n_languages)))
    for _ in range(passes):
        probabilities = _normalise(
            _expected_piece_counts(word_counts, vocabulary, probabilities)
        )
    n_documents = languages["count"].to_numpy()
    log_priors = np.log(n_documents / n_documents.sum())
    return LanguageModel(
        vocabulary, languages["lang"].to_pylist(), log_priors, probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, using only its text. See ``LanguageModel.guess``."""
    prediction = model.guess(docs.sparkSession, sanitised_text())
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If it is omitted and the model has none, only texts without
    letters are dropped.
    """
    if not model.languages and languages is None:
        return docs.where(F.col("text").rlike(_LETTER.pattern))
    scored = docs.select(
        F.struct("*").alias("row"),
        evaluate_once(guess=model.guess(docs.sparkSession, sanitised_text())),
    )
    is_allowed = F.col("guess.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return scored.where(is_allowed & (F.col("guess.score") >= min_score)).select(
        "row.*"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        for language in pc.unique(batch["language"]):
            words = split_words(
                batch["text"].filter(pc.equal(batch["language"], language)), LETTERS
            )
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(counts)),
                    "word": words.distinct,
                    "n": counts,
                }
            )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language, weighting each segmentation by its probability (the E-step)."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(probabilities)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language))
                piece_probs = probabilities[:, language].copy()
                for word_idx, lattice in vocabulary.lattices(rows["word"].to_pylist()):
                    piece_counts[:, language] += _forward_backward(
                        lattice, piece_probs, rows["n"].to_numpy()[word_idx]
                    )
        piece, language = np.nonzero(piece_counts)
        yield pa.record_batch(
            {
                "piece": piece,
                "language": language,
                "uses": piece_counts[piece, language],
            }
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "piece long, language long, uses double"
    )
    summed = partial_counts.groupBy("piece", "language").agg(
        F.sum("uses").alias("uses")
    )
    piece, language, n = (
        c.to_numpy()
        for c in collect_bounded(summed, probabilities.size, "counts of pieces").columns
    )
    totals = np.zeros_like(probabilities[:-1])
    totals[piece, language] = n
    return totals


def _normalise(piece_counts: np.ndarray) -> np.ndarray:
    smoothed = piece_counts + _SMOOTHING
    return np.pad(smoothed / smoothed.sum(axis=0), [(0, 1), (0, 0)])


def _forward(lattice: list[np.ndarray], probabilities: np.ndarray) -> np.ndarray:
    """Return the forward probability, summed over all segmentations, for each prefix length and chunk."""
    n_bytes, n_chunks = lattice[0].shape
    alpha = np.zeros((n_bytes + 1, n_chunks, *probabilities.shape[1:]))
    alpha[0] = 1
    for end in range(1, n_bytes + 1):
        for length, pieces in enumerate(lattice[:end], 1):
            alpha[end] += alpha[end - length] * probabilities.take(
                pieces[end - length], axis=0
            )
    alpha[-1] = np.maximum(alpha[-1], 1e-290)
    return alpha


def _forward_backward(
    lattice: list[np.ndarray], probabilities: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return expected piece counts for one language, weighting each chunk by its frequency in ``counts``."""
    alpha = _forward(lattice, probabilities)
    beta = _forward([pieces[::-1] for pieces in lattice], probabilities)[::-1]
    weight = counts / alpha[-1]
    expected_counts = [
        alpha[:-k] * probabilities[pieces] * beta[k:] * weight
        for k, pieces in enumerate(lattice, 1)
    ]
    return np.bincount(
        np.concatenate(lattice).ravel(),
        np.concatenate(expected_counts).ravel(),
        len(probabilities),
    )
