"""Partition vectors into shards of bounded size, so that similar vectors tend to be co-located.

Each vector is assigned to the cluster with the nearest centroid, and oversized clusters are hash-partitioned into
several shards. Only centroid fitting uses a sample: 256 vectors per cluster, up to about 32,768 in total.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.tasks import lengths_to_offsets, expand_ranges
from airledger.llm.vectors import decode

_SAMPLE_PER_CELL = 256
_MAX_SAMPLE = 32_768
_FITTING_PASSES = 8
_MAX_CELLS = 1024

# Target cluster size as a fraction of shard capacity, leaving headroom so that few clusters overflow.
_TARGET_FILL_RATIO = 0.8

# For parallelism, small tables still get up to _FEW_CELLS clusters, provided they average at least _TINY_CELL vectors.
_FEW_CELLS = 8
_TINY_CELL = 4096


@dataclass(frozen=True)
class Shards:
    """Maps the cluster with centroid ``centres[i]`` to shards ``[bounds[i], bounds[i + 1])``. No cluster is empty."""

    centres: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def near(self, code_col: str, n_probes: int) -> Column:
        """Return the shard ids of the ``n_probes`` clusters nearest to each quantized vector."""
        centroids = self.centres
        first_shards = self.bounds[:-1]
        shard_counts = np.diff(self.bounds)

        def route(codes: pa.Array) -> pa.Array:
            clusters = np.argsort(
                -decode(codes, centroids.shape[1]) @ centroids.T, axis=1
            )[:, :n_probes]
            shard_ids = expand_ranges(
                first_shards[clusters.ravel()], shard_counts[clusters.ravel()]
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(shard_counts[clusters].sum(axis=1)), shard_ids
            )

        return F.arrow_udf(route, "array<int>")(code_col)

    def cells_to_reach(self, vectors: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        """Return the number of nearest clusters each vector must probe to reach its target shard."""
        similarities = vectors @ self.centres.T
        clusters = np.searchsorted(self.bounds, shard_ids, side="right") - 1
        return (
            similarities >= np.take_along_axis(similarities, clusters[:, None], 1)
        ).sum(axis=1)


def assign_shards(
    nodes_df: DataFrame, n_nodes: int, dimension: int, shard_size: int
) -> tuple[DataFrame, Shards]:
    """Assign each ``(node, code)`` row to a ``shard`` of at most roughly ``shard_size`` nodes."""
    n_clusters = max(
        math.ceil(n_nodes / (_TARGET_FILL_RATIO * shard_size)),
        min(n_nodes // _TINY_CELL, _FEW_CELLS),
        1,
    )
    centroids = _fit_centroids(
        nodes_df, n_nodes, dimension, min(n_clusters, _MAX_CELLS)
    )

    def find_nearest_centroid(codes: pa.Array) -> pa.Array:
        return pa.array(
            (decode(codes, dimension) @ centroids.T).argmax(axis=1), pa.int32()
        )

    clustered_df = nodes_df.withColumn(
        "cell", F.arrow_udf(find_nearest_centroid, "int")("code")
    )
    cluster_sizes = clustered_df.groupBy("cell").count().toArrow()
    shard_counts = np.zeros(len(centroids), np.int64)
    shard_counts[cluster_sizes["cell"].to_numpy()] = -(
        -cluster_sizes["count"].to_numpy() // shard_size
    )
    first_shard, n_shards = (
        F.lit(values.tolist()).cast("array<int>")[F.col("cell")]
        for values in (lengths_to_offsets(shard_counts), shard_counts)
    )
    sharded_df = clustered_df.select(
        (first_shard + F.pmod(F.hash("node"), n_shards)).alias("shard"), "node", "code"
    )
    return sharded_df, Shards(
        centroids[shard_counts > 0], lengths_to_offsets(shard_counts[shard_counts > 0])
    )


def _fit_centroids(
    nodes_df: DataFrame, n_nodes: int, dimension: int, n_clusters: int
) -> np.ndarray:
    """Fit spherical k-means centroids on a deterministic sample selected by hashing the node ids."""
    sample_modulus = n_nodes // min(_SAMPLE_PER_CELL * n_clusters, _MAX_SAMPLE) + 1
    sample_df = nodes_df.select(F.xxhash64("node").alias("draw"), "code").where(
        F.col("draw") % sample_modulus == 0
    )
    sample = decode(sample_df.toArrow().sort_by("draw")["code"], dimension)
    centroids = sample[:n_clusters].copy()
    for _ in range(_FITTING_PASSES if len(sample) else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
