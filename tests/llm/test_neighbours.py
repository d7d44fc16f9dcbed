import numpy as np
import pytest

from airledger.llm import graph_search
from airledger.llm.graph_search import GraphSearch
from airledger.llm.neighbour_graph import NeighbourDescent
from airledger.llm.queries import find_nearest_neighbours
from tests.llm.corpus import SCHEMAS, write_tables
from tests.support import make_df, collect_sorted

NAN, INFINITY = float("nan"), float("inf")


def test_beam_width_increases_until_min_recall_is_reached(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(3030, 24)).astype(np.float32)
    vectors[2000:3000] = vectors[0]
    embeddings_df = make_df(spark, SCHEMAS["embeddings"], enumerate(vectors))
    graph = NeighbourDescent(degree=10).build(embeddings_df.where("vec_id < 3000"))
    search = GraphSearch(graph, beam_width=16, n_entries=16, min_recall=0.97)
    queries_df = embeddings_df.where("vec_id % 50 = 0 OR vec_id >= 3000")
    actual = search.nearest(queries_df, 5).toArrow()

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    hits = []
    for query_id, neighbours in (
        actual.to_pandas().sort_values("rank").groupby("query_id")
    ):
        similarities = unit_vectors[:3000] @ unit_vectors[query_id]
        expected_ids = [
            i
            for i in np.argsort(-similarities.round(12), kind="stable")
            if i != query_id
        ][:5]
        np.testing.assert_allclose(
            neighbours["score"], similarities[neighbours["vec_id"]], rtol=1e-12
        )
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours["score"].is_monotonic_decreasing
        )
        hits += [vec_id in expected_ids for vec_id in neighbours["vec_id"]]
    assert len(hits) == 5 * 90 and np.mean(hits) >= search.min_recall
    assert "beams of 16 recall" in caplog.text
    assert search.recall(queries_df, spark.createDataFrame(actual), 5) == pytest.approx(
        np.mean(hits)
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (9, [2, 0]),
        (3, [1]),
        (4, [0, 1]),
        (7, [-1, 0]),
        (8, [-1, -0.0]),
    ]
    invalid_rows = [
        (50, None),
        (100, [0, 0]),
        (150, [1, None]),
        (200, [NAN, 1]),
        (1, [-INFINITY, 0]),
    ]
    invalid_rows += [(2, []), (None, [1, 0])]
    result_df = find_nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=valid_rows + invalid_rows)
    )
    assert collect_sorted(result_df) == [
        (0, 1, 3, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 4, 0.0),
        (0, 4, 7, -1.0),
        (0, 5, 8, -1.0),
    ]


def test_single_vector_has_no_neighbours(spark, tmp_path):
    assert (
        find_nearest_neighbours(
            spark, write_tables(tmp_path, embeddings=[(0, [1, 2])])
        ).count()
        == 0
    )


def test_bounded_shards_index_every_row_and_full_query_set_is_searched_once(
    spark, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(3000, 24)).astype(np.float32)
    vectors[:900] = vectors[0] + vectors[:900] / 20
    embeddings_df = make_df(spark, SCHEMAS["embeddings"], enumerate(vectors))
    graph = NeighbourDescent(degree=8, shard_size=300).build(embeddings_df)
    shard_sizes = [
        size for _, size in collect_sorted(graph.nodes.groupBy("shard").count())
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) <= 330

    query_counts = []
    original_search = GraphSearch._search

    def search_spy(self, queries, *args):
        query_counts.append(queries.count())
        return original_search(self, queries, *args)

    monkeypatch.setattr(GraphSearch, "_search", search_spy)
    monkeypatch.setattr(graph_search, "_QUERIES_PER_TASK", 500)
    actual = collect_sorted(
        GraphSearch(graph, n_entries=16).nearest(
            embeddings_df.where("vec_id % 3 = 0"), 5
        )
    )
    assert set(query_counts[:-1]) == {500} and query_counts[-1] == 1000

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected_ids = np.argsort(-unit_vectors[::3] @ unit_vectors.T, axis=1)[:, 1:6]
    assert len(actual) == 5000
    assert (
        np.mean(
            [vec_id in expected_ids[query_id // 3] for query_id, _, vec_id, _ in actual]
        )
        >= 0.9
    )


def test_returns_no_rows_when_all_vectors_are_invalid(spark, tmp_path):
    assert (
        find_nearest_neighbours(
            spark, write_tables(tmp_path, embeddings=[(0, None)])
        ).count()
        == 0
    )
