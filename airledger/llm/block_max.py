"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from airledger.llm.tasks import lengths_to_offsets, expand_ranges

# Round dot products to this many decimal places so that summation order does not affect ties.
_DECIMALS = 12


class SparseVector(NamedTuple):
    """Distinct term IDs and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of vectors and stores each block's maximum weight.

    The maxima give an upper bound on a query's dot product with any vector in a block. Blocks are scanned in
    descending bound order and pruned if they cannot reach the current top k, so similar vectors should be adjacent.
    ``counts`` gives the number of occurrences that each vector represents.
    """

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        counts: Sequence[int],
        n_terms: int,
        block_size: int = 64,
    ):
        self._copies = np.asarray(counts, np.int64)
        self._block_size = block_size
        self._n_blocks = -(-len(vectors) // block_size)
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(vector.weights for vector in vectors)])

        cells = terms * self._n_blocks + vector_ids // block_size
        order = np.argsort(cells, kind="stable")
        self._postings = vector_ids[order]
        self._weights = weights[order]
        self._cell_bounds = lengths_to_offsets(
            np.bincount(cells, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), cells, weights)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by positive dot product, counting every occurrence.

        Results are sorted by descending score and include all ties at the cutoff.
        """
        upper_bounds = query.weights @ self._maxima[query.terms]
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_ids, batch_scores = self._read(query, blocks)
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            order = np.lexsort((top_ids, -scores))
            cutoff = np.searchsorted(self._copies[top_ids[order]].cumsum(), k)
            threshold = scores[order[cutoff]] if cutoff < len(order) else 0
            order = order[scores[order] >= threshold]
            top_ids, scores = top_ids[order], scores[order]
            pending = pending[upper_bounds[pending] + 10.0**-_DECIMALS >= threshold]
        return top_ids, scores

    def _read(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (query.terms[:, None] * self._n_blocks + blocks).ravel()
        lengths = self._cell_bounds[cells + 1] - self._cell_bounds[cells]
        postings = expand_ranges(self._cell_bounds[cells], lengths)
        vector_ids, inverse = np.unique(self._postings[postings], return_inverse=True)
        term_scores = self._weights[postings] * np.repeat(
            np.repeat(query.weights, len(blocks)), lengths
        )
        return vector_ids, np.bincount(inverse, term_scores).round(_DECIMALS)
