import numpy as np
import pyarrow as pa
import pytest

from realmlake.llm import jobs, neighbours
from realmlake.llm.neighbours import (
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
)
from realmlake.llm.projection_forest import ProjectionForest
from tests.llm.samples import read_table_rows, with_conflicting_columns
from tests.support import assert_rows, records


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")
    )


def compute_recall(results, vectors, query_ids):
    """Validate each query's ranks and scores, and return mean recall@20 against brute-force search."""
    hits = 0
    for query_id in query_ids:
        query_results = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: -row["score"],
        )
        scores = np.where(
            np.arange(len(vectors)) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        assert [row["rank"] for row in query_results] == list(range(1, 21))
        assert [row["score"] for row in query_results] == pytest.approx(
            [scores[row["vec_id"]] for row in query_results], abs=1e-12
        )
        hits += len(
            {row["vec_id"] for row in query_results} & set(np.argsort(-scores)[:20])
        )
    return hits / 20 / len(query_ids)


def test_job_meets_recall_target(spark, sample_tables):
    rows = sorted(
        read_table_rows(sample_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = records(jobs.embedding_neighbours(spark, sample_tables))
    assert (
        compute_recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 20),
        )
        >= 0.9
    )


def test_sharded_search_meets_recall_target_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    config = SearchConfig(shard_vectors=1200, block_queries=60, trees=8)
    queries_df = vectors_df.where("vec_id < 100")
    result_df = find_nearest_neighbours(vectors_df, queries_df, config)
    recall = compute_recall(records(result_df), vectors, range(100))
    assert recall >= 0.9
    assert measure_recall(result_df, vectors_df, queries_df, config) == pytest.approx(
        recall
    )


def test_forest_prunes_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.normal(size=(200, 32)), 20, axis=0)
        + rng.normal(size=(4000, 32)) / 10
    )
    forest = ProjectionForest(vectors, 8, 16, rng)
    candidate_mask = forest.candidates(vectors[::20], 24)
    assert candidate_mask.mean() < 0.1
    assert (
        candidate_mask.reshape(200, 200, 20)[np.arange(200), np.arange(200)].mean()
        > 0.95
    )
    assert forest.candidates(vectors[:3], forest.all_leaves).all()


def test_batched_search_skips_finished_queries_and_matches_unbatched(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 16))
    batch_sizes = []
    original_argpartition = np.argpartition
    forest = ProjectionForest(vectors, 8, 16, rng)
    unbatched = np.concatenate(
        [forest.candidates(query[None], 40) for query in vectors[:30]]
    )
    monkeypatch.setattr(
        np,
        "argpartition",
        lambda rows, k, axis: batch_sizes.append(len(rows))
        or original_argpartition(rows, k, axis),
    )
    assert np.array_equal(forest.candidates(vectors[:30], 40), unbatched)
    assert batch_sizes[-1] < batch_sizes[0] == 30


def search_in_one_task(vectors, queries, exhaustive=False):
    vector_table = pa.table(
        {"vec_id": range(len(vectors)), "embedding": vectors.tolist()}
    )
    query_table = pa.table(
        {"vec_id": range(-len(queries), 0), "embedding": queries.tolist()}
    )
    return neighbours._search_shard(
        vector_table, query_table, SearchConfig(), exhaustive
    )


def test_rescores_only_top_candidates(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(2000, 32))
    rescored_counts = []
    original_einsum = np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, rows, query: rescored_counts.append(len(rows))
        or original_einsum(subscripts, rows, query),
    )
    assert len(search_in_one_task(vectors, vectors[:50])) == 50 * 20
    assert max(rescored_counts) == 21


def test_preserves_exact_order_when_scores_differ_only_by_rounding():
    rng = np.random.default_rng(4)
    vectors = rng.permuted(np.tile(rng.normal(size=50), (500, 1)), axis=1)
    queries = np.full((2, 50), 0.1)
    scores = np.einsum("ij,j->i", vectors, queries[0])
    top_ids = np.argsort(-scores, kind="stable")[:20]
    results = search_in_one_task(vectors, queries, exhaustive=True)
    assert (results["vec_id"].to_pylist(), results["score"].to_pylist()) == (
        2 * top_ids.tolist(),
        2 * scores[top_ids].tolist(),
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 10),
        *((vec_id, [1.0, 0.0]) for vec_id in range(100, 400)),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id < 100 OR vec_id IS NULL"),
        SearchConfig(3, shard_vectors=100),
    )
    expected = {
        1: [(3, 2.0), (100, 1.0), (101, 1.0)],
        2: [(1, -1.0), (100, -1.0), (101, -1.0)],
    }
    expected[3] = [(1, 2.0), (100, 2.0), (101, 2.0)]
    assert_rows(
        result_df,
        [
            (query_id, rank, *hit)
            for query_id, hits in expected.items()
            for rank, hit in enumerate(hits, 1)
        ],
    )


def test_handles_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert all(
        find_nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )
