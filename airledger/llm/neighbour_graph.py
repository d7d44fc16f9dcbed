"""Approximate k-nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour too. Each pass compares every node's
neighbours and reverse neighbours pairwise, and each node keeps its best candidates so far. Nodes are linked within
shards of bounded size, so each encoded vector is shuffled once regardless of the number of passes, and the cost scales
linearly with the table size.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.vector_shards import Shards, assign_shards
from airledger.llm.vectors import code, decode, join_on_vector, get_valid_vectors
from airledger.sources.workspace import stage_as_parquet

_NODE_SCHEMA = "shard int, node long, code binary, links binary"
_LINK_TYPE = np.dtype("<i4")
_INITIAL_GROUP_SIZE = 512
_PAIRS_PER_BATCH = 1_000_000

_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest neighbour graph.

    ``nodes`` has one ``(shard, node, code, links)`` row per distinct vector. ``members`` has one
    ``(node, vec_id, embedding)`` row per indexed row. A node's id is the smallest ``vec_id`` among its members.
    """

    nodes: DataFrame
    members: DataFrame
    shards: Shards
    dimension: int


@dataclass(frozen=True)
class NeighbourDescent:
    """Build a graph with ``degree`` neighbours per node using NN-descent.

    Iteration stops once the fraction of edges updated in a pass is at most ``tolerance``. Each task processes one
    shard of up to about ``shard_size`` nodes.
    """

    degree: int = 24
    tolerance: float = 0.15
    max_passes: int = 12
    shard_size: int = 32_768

    def build(self, embeddings: DataFrame) -> NeighbourGraph:
        """Index all rows that pass ``get_valid_vectors``. Identical vectors are deduplicated into a single node."""
        rows = get_valid_vectors(embeddings)
        members = stage_as_parquet(
            join_on_vector(
                rows, rows.groupBy("embedding").agg(F.min("vec_id").alias("node"))
            )
        )
        distinct = members.where(F.col("node") == F.col("vec_id"))
        n_nodes, dimension = distinct.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        codes = stage_as_parquet(distinct.select("node", code("embedding", dimension)))
        nodes, shards = assign_shards(codes, n_nodes, dimension, self.shard_size)
        descent_params = self.degree, self.tolerance, self.max_passes

        def add_links(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("node")
            links = _run_nn_descent(decode(shard["code"], dimension), *descent_params)
            return shard.append_column(
                "links", pa.array(map(np.ndarray.tobytes, links), pa.binary())
            )

        linked = (
            nodes.repartitionById(max(len(shards), 1), "shard")
            .groupBy("shard")
            .applyInArrow(add_links, _NODE_SCHEMA)
        )
        return NeighbourGraph(stage_as_parquet(linked), members, shards, dimension)


def decode_links(links: pa.ChunkedArray) -> np.ndarray:
    """Decode a shard's links to a matrix of indices into its sorted nodes. Rows are padded with their own index."""
    return np.frombuffer(b"".join(links.to_numpy()), _LINK_TYPE).reshape(len(links), -1)


def _run_nn_descent(
    vectors: np.ndarray, degree: int, tolerance: float, max_passes: int
) -> np.ndarray:
    """Run NN-descent on a shard's vectors and return their links in the same format as ``decode_links``."""
    n_nodes, max_links = len(vectors), 2 * degree
    groups = _random_groups(n_nodes)
    cutoffs = np.full(n_nodes, -2, np.float32)
    edges = np.empty(0, _LINK_TYPE), np.empty(0, _LINK_TYPE), np.empty(0, np.float32)
    for _ in range(max_passes):
        candidates = list(
            map(
                np.concatenate,
                zip(
                    edges,
                    _find_candidate_edges(groups, vectors, cutoffs, degree),
                    strict=True,
                ),
            )
        )
        top_idx = _top_edge_indices(*candidates, degree)
        n_new = np.count_nonzero(top_idx >= len(edges[0]))
        sources, targets, similarities = edges = tuple(
            column[top_idx] for column in candidates
        )
        out_degrees = np.bincount(sources, minlength=n_nodes)
        cutoffs[out_degrees == degree] = similarities[
            np.cumsum(out_degrees)[out_degrees == degree] - 1
        ]

        # Add reverse edges, but cap every node, including hubs, at its nearest max_links neighbours.
        link_sources, link_targets, _ = _merge_top_edges(
            [edges, (targets, sources, similarities)], max_links
        )
        out_degrees = np.bincount(link_sources, minlength=n_nodes)
        links = np.arange(n_nodes, dtype=_LINK_TYPE)[:, None].repeat(
            max_links + 1, axis=1
        )
        links[np.arange(max_links + 1) < out_degrees[:, None]] = link_targets
        groups = [
            links[out_degrees == out_degree, : out_degree + 1]
            for out_degree in np.unique(out_degrees)
        ]
        if n_new <= tolerance * degree * n_nodes:
            break
    return links[:, :max_links]


def _random_groups(n_nodes: int) -> list[np.ndarray]:
    """Assign each node to two random initial groups. The groups overlap so that none is isolated."""
    orders = (
        np.random.default_rng(seed).permutation(n_nodes).astype(_LINK_TYPE)
        for seed in range(2)
    )
    return [
        group[None]
        for order in orders
        for group in np.array_split(order, n_nodes // _INITIAL_GROUP_SIZE + 1)
    ]


def _find_candidate_edges(
    groups: Iterable[np.ndarray], vectors: np.ndarray, cutoffs: np.ndarray, degree: int
) -> _Edges:
    """Return each node's top edges to members of its groups that are closer than its current worst neighbour.

    Each matrix in ``groups`` holds equal-sized groups, one per row.
    """
    edge_batches: list[_Edges] = []
    for bucket in groups:
        size = bucket.shape[1]
        for batch in np.array_split(
            bucket, min(len(bucket), bucket.size * size // _PAIRS_PER_BATCH + 1)
        ):
            batch_vectors = vectors[batch]
            similarities = batch_vectors @ batch_vectors.transpose(0, 2, 1)
            similarities[:, np.arange(size), np.arange(size)] = -np.inf
            is_candidate = similarities > cutoffs[batch][:, :, None]
            if size > 2 * degree + 1:
                is_candidate &= (
                    similarities
                    >= np.partition(similarities, -degree, axis=2)[:, :, -degree, None]
                )
            pair_idx = np.flatnonzero(is_candidate)
            source_idx, j = np.divmod(pair_idx, size)
            edge_batches.append(
                (
                    batch.take(source_idx),
                    batch[source_idx // size, j],
                    similarities.take(pair_idx),
                )
            )
            if sum(len(edges[0]) for edges in edge_batches[1:]) > max(
                2 * _PAIRS_PER_BATCH, len(edge_batches[0][0])
            ):
                edge_batches = [_merge_top_edges(edge_batches, degree)]
    return _merge_top_edges(edge_batches, degree)


def _top_edge_indices(
    sources: np.ndarray, targets: np.ndarray, similarities: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of each source's top ``degree`` distinct edges, sorted by source, then nearest first.

    Duplicate edges resolve to their first occurrence.
    """
    edge_keys, indices = np.unique(
        sources.astype(np.int64) << 32 | targets, return_index=True
    )
    # Similarities are in [-1, 1], so one sort on this composite key orders by source, then by descending similarity.
    indices = indices[
        np.argsort((edge_keys >> 32) * 4.0 - similarities[indices], kind="stable")
    ]
    sorted_sources = sources[indices]
    exceeds_degree = np.zeros(len(indices), bool)
    exceeds_degree[degree:] = sorted_sources[degree:] == sorted_sources[:-degree]
    return indices[~exceeds_degree]


def _merge_top_edges(edge_batches: list[_Edges], degree: int) -> _Edges:
    sources, targets, similarities = map(
        np.concatenate, zip(*edge_batches, strict=True)
    )
    top_idx = _top_edge_indices(sources, targets, similarities, degree)
    return sources[top_idx], targets[top_idx], similarities[top_idx]
