"""Toxicity scoring by k-nearest-neighbour (k-NN) voting over labelled examples, with the neighbours as evidence.

Toxicity depends on only a few words, so neighbours over the full vocabulary would merely share a topic. The TF-IDF
vectors therefore have one dimension per term associated with the toxic label, plus one that pools all other terms.
With square-root term frequencies, a vector's direction reflects term density regardless of text length. A term is a
word or the stem of a longer word, which lets examples match other inflections.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.block_max import BlockMaxIndex, SparseVector
from airledger.llm.documents import doc_id, sanitised_text
from airledger.llm.tasks import make_text_udf, text_slices
from airledger.llm.words import RollingHash, split_words
from airledger.operators.bounded import collect_bounded
from airledger.sources.workspace import stage_as_parquet

STEM_CHARACTERS = 5

_MIN_LIFT = 4
_MIN_DISTANCE = 0.05
_FAMILY_WORDS = 5
_VOTE_STEPS = 20
_TERM_COUNTS_SCHEMA = "array<struct<term: int, n: int>>"
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores each text by a vote of its ``neighbours`` nearest examples, weighted by inverse cosine distance.

    The examples are a deterministic sample of at most ``max_examples`` labelled documents, with exact duplicates and
    most near-duplicates removed. At most ``max_terms`` terms are selected from them as features. These two limits
    bound task memory. Document frequencies are computed over all documents. ``pooled_weight`` down-weights the
    dimension that pools the unselected terms.
    """

    neighbours: int = 15
    max_examples: int = 30_000
    max_terms: int = 1000
    pooled_weight: float = 0.3
    n_evidence: int = 3

    def score(self, docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, evidence)`` for every row. Rows with the same text get the same score.

        ``labels_df`` has columns ``doc_id`` and ``toxic``. Label rows with nulls are ignored, and an id is toxic if
        any of its labels is. The score is the toxic rate among examples with the same leave-one-out vote. A text
        without words has no neighbours and scores as if all were clean. If there are no labels, every score is 0.
        """
        examples_df = stage_as_parquet(self._examples(docs_df, labels_df))
        terms = self._telling_terms(examples_df)
        counts = make_text_udf(
            lambda texts: _term_counts(texts, terms), _TERM_COUNTS_SCHEMA
        )(sanitised_text()).alias("counts")
        doc_counts_df = stage_as_parquet(docs_df.select(doc_id(), counts))
        example_counts_df = stage_as_parquet(
            examples_df.select("doc_id", "toxic", counts)
        )
        examples_table = collect_bounded(
            example_counts_df, self.max_examples, "examples"
        )
        index = ExampleIndex(
            examples_table,
            self._term_weights(doc_counts_df, len(terms)),
            self.neighbours,
        )
        toxic_rates = _calibrate(example_counts_df, index)
        n_evidence = self.n_evidence

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                votes, evidence = zip(*index.votes(batch["counts"]), strict=True)
                scores = np.interp(
                    votes, np.linspace(0, 1, len(toxic_rates)), toxic_rates
                )
                top_neighbours = pa.array(
                    [neighbours[:n_evidence] for neighbours in evidence], _EVIDENCE_TYPE
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "evidence": top_neighbours,
                    }
                )

        evidence_type = "array<struct<doc_id: long, toxic: boolean, cosine: double>>"
        return doc_counts_df.mapInArrow(
            score_batches, f"doc_id long, score double, evidence {evidence_type}"
        )

    def _examples(self, docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Return a deduplicated sample of labelled documents as ``(doc_id, text, toxic)``."""
        valid_labels_df = labels_df.select(
            doc_id(), F.col("toxic").cast("boolean")
        ).dropna()
        doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
            F.max("toxic").alias("toxic")
        )
        doc_labels_df = doc_labels_df.join(
            docs_df.select(doc_id()).distinct(), "doc_id", "left_semi"
        )
        sampled_ids_df = F.broadcast(
            doc_labels_df.orderBy(F.xxhash64("doc_id")).limit(self.max_examples)
        )
        sample_df = (
            docs_df.select(doc_id(), "text")
            .join(sampled_ids_df, "doc_id")
            .withColumn("text", sanitised_text())
        )
        buckets = sample_df.withColumn(
            "family", make_text_udf(_minhash_family, "long")(F.col("text"))
        ).groupBy("family", "toxic")
        deduplicated_df = buckets.agg(
            F.min(F.struct("doc_id", "text")).alias("first")
        ).select("first.*", "toxic")
        return deduplicated_df.groupBy("doc_id", "toxic").agg(
            F.min("text").alias("text")
        )

    def _telling_terms(self, examples_df: DataFrame) -> pa.Array:
        """Select terms that pass a G-test and are at least ``_MIN_LIFT`` times as common in toxic as clean examples."""
        n_toxic, n_clean = examples_df.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        partial_counts_df = examples_df.mapInArrow(
            _count_examples, "term string, toxic long, clean long"
        )
        counts_df = partial_counts_df.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )

        def entropy(a: Column, b: Column) -> Column:
            return sum(
                sign * n * F.ln(F.greatest(n, F.lit(1)))
                for sign, n in ((1, a + b), (-1, a), (-1, b))
            )

        toxic, clean = F.col("toxic"), F.col("clean")
        conditional_entropy = entropy(toxic, clean) + entropy(
            n_toxic - toxic, n_clean - clean
        )
        g_stat = 2 * (entropy(F.lit(n_toxic), F.lit(n_clean)) - conditional_entropy)
        # The threshold grows with the sample size because more terms could pass by chance (multiple comparisons).
        is_predictive = (g_stat >= 1.5 * np.log1p(n_toxic + n_clean)) & (
            toxic * n_clean >= _MIN_LIFT * clean * n_toxic
        )
        return (
            counts_df.where(is_predictive)
            .orderBy(g_stat.desc(), "term")
            .limit(self.max_terms)
            .toArrow()["term"]
            .combine_chunks()
        )

    def _term_weights(self, doc_counts_df: DataFrame, n_terms: int) -> np.ndarray:
        """Return the smoothed IDF of each term, followed by the down-weighted IDF of the pooled dimension."""
        doc_freq_df = (
            doc_counts_df.select(F.explode("counts.term").alias("term"))
            .groupBy("term")
            .count()
        )
        doc_freq_table = collect_bounded(doc_freq_df, n_terms + 1, "terms")
        doc_freqs = np.bincount(
            doc_freq_table["term"].to_numpy(),
            doc_freq_table["count"].to_numpy(),
            n_terms + 1,
        )
        weights = 1 + np.log((1 + doc_counts_df.count()) / (1 + doc_freqs))
        weights[-1] *= self.pooled_weight
        return weights


class ExampleIndex:
    """k-NN index over ``(doc_id, toxic, counts)`` examples, where ``size`` is the number of neighbours.

    Examples with the same vector and label share one entry, identified by their smallest ``doc_id``.
    """

    def __init__(self, examples: pa.Table, term_weights: np.ndarray, size: int):
        self._term_weights = term_weights
        self._size = size
        doc_ids_by_key = defaultdict(list)
        vectors = self._vectors(examples["counts"].combine_chunks())
        for vector, example in zip(
            vectors, examples.select(["doc_id", "toxic"]).to_pylist(), strict=True
        ):
            # Put the highest-weighted term first so that similar vectors sort into the same blocks.
            terms, weights = (
                column[np.argsort(-vector.weights, kind="stable")].tolist()
                for column in vector
            )
            doc_ids_by_key[tuple(terms), tuple(weights), example["toxic"]].append(
                example["doc_id"]
            )
        keys = sorted(doc_ids_by_key)
        self._doc_ids = np.array([min(doc_ids_by_key[key]) for key in keys], np.int64)
        self._copies = np.array([len(doc_ids_by_key[key]) for key in keys], np.int64)
        self._toxic = np.array([toxic for *_, toxic in keys], bool)
        distinct_vectors = [
            SparseVector(np.array(terms, np.int64), np.array(weights))
            for terms, weights, _ in keys
        ]
        self._index = BlockMaxIndex(distinct_vectors, self._copies, len(term_weights))

    def votes(
        self, counts: pa.Array, query_labels: list[bool] | None = None
    ) -> Iterator[tuple[float, list[tuple]]]:
        """Yield each text's weighted fraction of toxic votes and its neighbours as ``(doc_id, toxic, cosine)``.

        Neighbours tied at the cutoff share the remaining votes. Pass ``query_labels`` when the texts are themselves
        indexed examples, to exclude each from its own vote (leave-one-out).
        """
        cache = {}
        for vector, label in zip(
            self._vectors(counts), query_labels or [None] * len(counts), strict=True
        ):
            cache_key = (vector.terms.tobytes(), vector.weights.tobytes(), label)
            if cache_key not in cache:
                cache[cache_key] = self._vote(vector, label)
            yield cache[cache_key]

    def _vote(
        self, vector: SparseVector, query_label: bool | None
    ) -> tuple[float, list[tuple]]:
        neighbours, cosines = self._index.nearest(
            vector, self._size + (query_label is not None)
        )
        if not len(neighbours):
            return 0.0, []
        is_toxic = self._toxic[neighbours]
        vote_counts = self._copies[neighbours].astype(float)
        if query_label is not None:
            vote_counts[np.argmax(is_toxic == query_label)] -= 1
        if (excess := vote_counts.sum() - self._size) > 0:
            at_cutoff = cosines == cosines[-1]
            vote_counts[at_cutoff] *= 1 - excess / vote_counts[at_cutoff].sum()
        weights = vote_counts / (1 - cosines + _MIN_DISTANCE)
        vote = weights[is_toxic].sum() / weights.sum() if weights.any() else 0.0
        return vote, list(
            zip(
                self._doc_ids[neighbours].tolist(),
                is_toxic.tolist(),
                cosines.tolist(),
                strict=True,
            )
        )

    def _vectors(self, counts: pa.Array) -> Iterator[SparseVector]:
        terms, n = (counts.values.field(name).to_numpy() for name in ("term", "n"))
        weights = np.sqrt(n) * self._term_weights[terms]
        for start, end in pairwise(counts.offsets.to_pylist()):
            yield SparseVector(
                terms[start:end],
                weights[start:end] / np.linalg.norm(weights[start:end]),
            )


def _calibrate(examples_df: DataFrame, index: ExampleIndex) -> np.ndarray:
    """Estimate the toxic rate at evenly spaced vote values by isotonic regression on leave-one-out votes."""

    def bin_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [
                round(vote * _VOTE_STEPS)
                for vote, _ in index.votes(batch["counts"], batch["toxic"].to_pylist())
            ]
            yield pa.record_batch({"step": bins, "toxic": batch["toxic"]})

    # Smooth sparse bins with one pseudo-observation each, whose toxic rate equals the bin's vote value.
    n_toxic = np.linspace(0, 1, _VOTE_STEPS + 1)
    n_total = np.ones(_VOTE_STEPS + 1)
    by_bin = examples_df.mapInArrow(bin_votes, "step long, toxic boolean").groupBy(
        "step"
    )
    for bin_index, toxic_count, total_count in by_bin.agg(
        F.count_if("toxic"), F.count("*")
    ).collect():
        n_toxic[bin_index] += toxic_count
        n_total[bin_index] += total_count

    def toxic_rate(first_bin: int, last_bin: int) -> float:
        return (
            n_toxic[first_bin : last_bin + 1].sum()
            / n_total[first_bin : last_bin + 1].sum()
        )

    bins = range(_VOTE_STEPS + 1)
    return np.array(
        [
            max(min(toxic_rate(a, b) for b in bins[i:]) for a in bins[: i + 1])
            for i in bins
        ]
    )


def _extract_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and parallel arrays of text indices, term indices and counts.

    The arrays have one entry per distinct word in each text, plus one for the word's stem if it has one.
    """
    words = split_words(texts)
    pairs, counts = np.unique(words.owners() << 32 | words.codes, return_counts=True)
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    has_stem = (pc.utf8_length(words.distinct).to_numpy() > STEM_CHARACTERS)[codes]
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.distinct, 0, STEM_CHARACTERS), "-", ""
    )
    stems = stems.dictionary_encode()
    return (
        pa.concat_arrays([words.distinct, stems.dictionary]),
        np.append(text_indices, text_indices[has_stem]),
        np.append(
            codes, len(words.distinct) + stems.indices.to_numpy()[codes[has_stem]]
        ),
        np.append(counts, counts[has_stem]),
    )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        terms, text_indices, codes, _ = _extract_terms(batch["text"])
        pairs = np.unique_counts(text_indices << 32 | codes).values
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
        toxic, clean = (
            np.bincount(pairs[mask] & 0xFFFFFFFF, minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean}).filter(
            toxic + clean > 0
        )


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Count each text's terms by vocabulary index, pooling out-of-vocabulary terms at index ``len(vocabulary)``."""
    terms, text_indices, codes, counts = _extract_terms(texts)
    term_ids = (
        pc.index_in(terms, value_set=vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()[codes]
    )
    pair_counts = pa.table({"cell": text_indices << 32 | term_ids, "n": counts})
    sums = (
        pair_counts.group_by("cell", use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by("cell")
    )
    pairs = sums["cell"].to_numpy()
    n = sums["n_sum"].to_numpy()
    entries = pa.StructArray.from_arrays(
        [(pairs & 0xFFFFFFFF).astype(np.int32), n.astype(np.int32)], ["term", "n"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), entries
    )


def _minhash_family(texts: pa.Array) -> pa.Array:
    """Compute a MinHash of each text's word shingles, which near-duplicates are likely to share.

    Texts shorter than one shingle use the sum of their word hashes instead.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = RollingHash(hashes).windows(_FAMILY_WORDS)
    minhashes = [
        (
            shingles[start : end - _FAMILY_WORDS + 1].min()
            if end - start >= _FAMILY_WORDS
            else hashes[start:end].sum()
        )
        for start, end in pairwise(words.bounds)
    ]
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))
