"""Batch approximate nearest neighbour (ANN) search using greedy beam search over a neighbour graph.

Each query is routed to the shards of its nearest cells, and a beam search runs within each shard. The top candidates
across all beams are then reranked by exact score. The graph is never collected or broadcast.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.neighbour_graph import NeighbourGraph, decode_links
from airledger.llm.vectors import (
    code,
    cosine,
    decode,
    to_unit_vectors,
    get_valid_vectors,
)
from airledger.sources.workspace import stage_as_parquet

_CANDIDATE_SCHEMA = "query_id long, node long, score float"
_SAMPLED_QUERIES = 500

# Shards that receive more queries than this are searched by multiple tasks.
_QUERIES_PER_TASK = 32_768

# Minimum number of cells probed per query, and the fraction of the allowed recall loss budgeted for unprobed cells.
_MIN_CELLS = 8
_ROUTING_MISS_SHARE = 1 / 3

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSearch:
    """Beam search over a sharded neighbour graph.

    ``beam_width`` is the total width across a query's beams. Each step expands a beam's top ``settled`` unexpanded
    nodes. A beam starts from the nearest of ``n_entries`` entry points in its shard, plus the query's own vector if
    the shard contains it.
    """

    graph: NeighbourGraph
    beam_width: int = 384
    settled: int = 16
    n_entries: int = 1024
    min_recall: float = 0.93

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``(query_id, rank, vec_id, score)``.

        Queries use the embeddings schema and are skipped if they fail ``get_valid_vectors`` or exceed the graph's
        dimension. A query's own id is excluded from its results. The score is the exact cosine similarity of the
        original vectors, with ties broken by the smaller id.

        The number of cells to probe and the beam width depend on the data, so both are tuned on a sample of the
        queries. The width doubles until ``recall`` reaches ``min_recall`` or stops improving, with a warning whenever
        it falls short. All queries are then searched once.
        """
        queries = stage_as_parquet(self._usable(queries))
        sample = stage_as_parquet(_sample_queries(queries, _SAMPLED_QUERIES))
        ground_truth = stage_as_parquet(self._by_brute_force(sample, k))
        n_cells = self._cells_needed(sample, ground_truth, k)
        width = max(math.ceil(self.beam_width / n_cells), self.settled, 2 * k + 1)
        prev_recall = -1.0
        while True:
            recall = _compute_recall(
                ground_truth, self._nearest_in_beams(sample, k, n_cells, width)
            )
            meets_target = recall >= self.min_recall
            level = logging.INFO if meets_target else logging.WARNING
            logger.log(
                level, "in %d cells, beams of %d recall %.3f", n_cells, width, recall
            )
            if meets_target or recall <= prev_recall:
                return stage_as_parquet(
                    self._nearest_in_beams(queries, k, n_cells, width)
                )
            width, prev_recall = 2 * width, recall

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        n_queries: int = _SAMPLED_QUERIES,
    ) -> float:
        """Estimate recall@k of ``results`` against a brute-force search on a sample of the queries.

        A row tied with the last true neighbour counts as a hit. Recall is 1 if there are no true neighbours.
        """
        return _compute_recall(
            self._by_brute_force(_sample_queries(self._usable(queries), n_queries), k),
            results,
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        return (
            get_valid_vectors(queries)
            .where(F.size("embedding") <= self.graph.dimension)
            .toDF("query_id", "query")
        )

    def _collected(self, sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Collect the sample's query ids and unit vectors, sorted by ascending id."""
        table = sample.toArrow().sort_by("query_id")
        return table["query_id"].to_numpy(), to_unit_vectors(
            table["query"].combine_chunks(), self.graph.dimension
        )

    def _by_brute_force(self, sample: DataFrame, k: int) -> DataFrame:
        dimension, (query_ids, query_vectors) = self.graph.dimension, self._collected(
            sample
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = (
                    query_vectors @ to_unit_vectors(batch["embedding"], dimension).T
                )
                top_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                    :, : k + 1
                ]
                rows = batch.select(["vec_id", "node"]).take(top_idx.ravel())
                rows = rows.append_column(
                    "query_id", pa.array(query_ids.repeat(top_idx.shape[1]))
                )
                yield rows.append_column(
                    "score", pa.array(np.take_along_axis(scores, top_idx, 1).ravel())
                )

        scored = self.graph.members.mapInArrow(
            score_batches, "vec_id long, node long, query_id long, score double"
        )
        return _top_k(scored.where(F.col("vec_id") != F.col("query_id")), k)

    def _cells_needed(self, sample: DataFrame, ground_truth: DataFrame, k: int) -> int:
        """Estimate how many of its nearest cells a query must probe to cover nearly all true neighbours."""
        shards, (query_ids, query_vectors) = self.graph.shards, self._collected(sample)
        target_shards = (
            self.graph.nodes.join(ground_truth, "node")
            .select("query_id", "shard")
            .toArrow()
        )
        aligned_queries = query_vectors[
            np.searchsorted(query_ids, target_shards["query_id"].to_numpy())
        ]
        cell_counts = shards.cells_to_reach(
            aligned_queries, target_shards["shard"].to_numpy()
        )
        target_coverage = 1 - (1 - min(self.min_recall, 1)) * _ROUTING_MISS_SHARE
        n_cells = (
            int(np.quantile(cell_counts, target_coverage, method="higher"))
            if len(cell_counts)
            else 0
        )
        return min(max(n_cells, _MIN_CELLS, k + 1), max(len(shards.centres), 1))

    def _nearest_in_beams(
        self, queries: DataFrame, k: int, n_cells: int, width: int
    ) -> DataFrame:
        n_per_beam = max(self.settled, 2 * k + 1, width // 16)
        beams = self._search(queries, n_cells, width, n_per_beam)
        candidates = _top_k(
            beams, max(n_per_beam, self.beam_width // 16), "node"
        ).select("query_id", "node")

        # Members of a node have equal scores, so only the first k + 1 by id can appear in any query's top k.
        member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        members = self.graph.members.withColumn("seniority", member_rank).where(
            F.col("seniority") <= k + 1
        )
        pairs = candidates.join(members, "node").join(queries, "query_id")
        scored = pairs.where(F.col("vec_id") != F.col("query_id")).withColumn(
            "score", cosine("query", "embedding")
        )
        return _top_k(scored, k).select("query_id", "rank", "vec_id", "score")

    def _search(
        self, queries: DataFrame, n_cells: int, width: int, n_best: int
    ) -> DataFrame:
        """Return the top ``n_best`` nodes per query from each shard that it is routed to."""
        shards = self.graph.shards
        dimension = self.graph.dimension
        per_step = self.settled
        n_entries = self.n_entries

        def search_group(shard_queries: pa.Table, nodes: pa.Table) -> pa.Table:
            return _search_shard(
                shard_queries, nodes, dimension, n_entries, width, per_step, n_best
            )

        n_salts = (
            queries.count()
            * n_cells
            // (max(len(shards.centres), 1) * _QUERIES_PER_TASK)
            + 1
        )
        first_task = F.col("shard") * n_salts
        encoded = queries.select("query_id", code("query", dimension))
        routed = encoded.withColumn("shard", F.explode(shards.near("code", n_cells)))
        probes = routed.withColumn(
            "task", first_task + F.pmod(F.hash("query_id"), F.lit(n_salts))
        )
        nodes = self.graph.nodes.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + n_salts - 1))
        )
        n_tasks = max(len(shards), 1) * n_salts
        probes, nodes = (
            df.repartitionById(n_tasks, "task").groupBy("task")
            for df in (probes, nodes)
        )
        return probes.cogroup(nodes).applyInArrow(search_group, _CANDIDATE_SCHEMA)


def _sample_queries(queries: DataFrame, n_queries: int) -> DataFrame:
    return queries.orderBy(F.xxhash64("query_id")).limit(n_queries)


def _top_k(scored: DataFrame, k: int, name: str = "vec_id") -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), name)
    )
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float:
    thresholds = ground_truth.groupBy("query_id").agg(
        F.min("score").alias("bar"), F.count("*").alias("n_true")
    )
    n_hits = F.count_if(F.col("score") >= F.col("bar") - 1e-12).alias("n_found")
    per_query = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(n_hits)
    )
    return per_query.agg(
        F.coalesce(F.sum("n_found") / F.sum("n_true"), F.lit(1.0))
    ).first()[0]


def _search_shard(
    queries: pa.Table,
    nodes: pa.Table,
    dimension: int,
    n_entries: int,
    width: int,
    per_step: int,
    n_best: int,
) -> pa.Table:
    """Run beam search within one shard and return the top ``n_best`` nodes for each query."""
    n_best = min(n_best, len(nodes))
    top_idx = np.full((len(queries), n_best), -1)
    scores = np.zeros((len(queries), n_best), np.float32)
    nodes = nodes.sort_by("node")
    if top_idx.size:
        vectors = decode(nodes["code"], dimension)
        links = decode_links(nodes["links"])
        entry_points = np.random.default_rng(0).permutation(len(nodes))[:n_entries]
        entry_vectors = vectors[entry_points]
        match_indices = pc.index_in(
            queries["code"], value_set=nodes["code"].combine_chunks()
        ).to_pylist()
        for row, (query, match_idx) in enumerate(
            zip(decode(queries["code"], dimension), match_indices, strict=True)
        ):
            beam = entry_points
            similarities = entry_vectors @ query
            if match_idx is not None and match_idx not in entry_points:
                beam = np.append(beam, match_idx)
                similarities = np.append(similarities, np.float32(1))
            beam, similarities = _beam_search(
                vectors, links, query, beam, similarities, width, per_step
            )
            top_idx[row, : len(beam)], scores[row, : len(beam)] = (
                beam[:n_best],
                similarities[:n_best],
            )
    rows, ranks = np.nonzero(top_idx >= 0)
    node_ids = nodes["node"].take(top_idx[rows, ranks])
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "node": node_ids,
            "score": scores[rows, ranks],
        }
    )


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    query: np.ndarray,
    beam: np.ndarray,
    similarities: np.ndarray,
    width: int,
    per_step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search until every node in the beam is expanded, then return the beam and its similarities, nearest first."""
    is_unseen, is_unexpanded = np.ones((2, len(vectors)), bool)
    is_unseen[beam] = False
    while True:
        top_idx = similarities.argsort()[: -width - 1 : -1]
        beam = beam[top_idx]
        similarities = similarities[top_idx]
        frontier = beam[is_unexpanded[beam]][:per_step]
        if not len(frontier):
            order = np.lexsort((beam, -similarities))
            return beam[order], similarities[order]
        is_unexpanded[frontier] = False
        neighbours = links.take(frontier, axis=0).ravel()
        neighbours.sort()
        is_new = is_unseen.take(neighbours)
        is_new[1:] &= neighbours[1:] != neighbours[:-1]
        neighbours = neighbours.compress(is_new).astype(np.intp)
        is_unseen[neighbours] = False
        beam = np.concatenate([beam, neighbours])
        similarities = np.concatenate(
            [similarities, vectors.take(neighbours, axis=0) @ query]
        )
