"""Approximate nearest neighbour search by inner product, using one random-projection forest per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard,
searches it for one query block, and reranks the candidates by exact score. Spark then merges the per-shard top-k results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import is_finite
from realmlake.llm.batches import counts_to_offsets, concat_ranges
from realmlake.llm.projection_forest import ProjectionForest
from realmlake.plans.groups import top_n_per_key

_QUERIES_PER_BATCH = 256
_QUERIES_PER_PRODUCT = 32
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour count, target recall and index settings for a search.

    Each task measures its recall against brute force on a sample of ``probes`` queries, and increases the leaf budget
    until it reaches ``recall``. Clustered vectors therefore need fewer leaf visits than unstructured ones.
    """

    neighbours: int = 20
    recall: float = 0.95
    probes: int = 100
    trees: int = 32
    leaf_size: int = 16
    shard_vectors: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top-k vectors by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, and ties are broken by the
    smaller id. Scores are exact and computed in double precision.

    Rows with a null id are dropped, as are embeddings that are null, empty, all zero or contain a null or non-finite
    value. Only embeddings of the same dimension are compared. Rows that share an id are deduplicated, keeping the
    highest score. The result is empty if either input is empty. Other columns are ignored.
    """
    return _search_top_k(vectors, queries, config, exhaustive=False)


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
) -> float:
    """Return the recall of ``results`` against a brute-force search, or 1 if there are no true neighbours."""
    ground_truth = _search_top_k(vectors, queries, config, exhaustive=True)
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1D AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )
    return df.where(f"vec_id IS NOT NULL AND {is_valid}")


def _search_top_k(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig, exhaustive: bool
) -> DataFrame:
    num_shards = vectors.count() // config.shard_vectors + 1
    num_blocks = queries.count() // config.block_queries + 1
    bucket_expr = "int(pmod(xxhash64(vec_id), {}))"
    replicate_expr = "explode(sequence(0, {} - 1))"
    vectors = derive(
        _filter_valid_vectors(vectors),
        shard=bucket_expr.format(num_shards),
        block=replicate_expr.format(num_blocks),
    )
    queries = derive(
        _filter_valid_vectors(queries),
        shard=replicate_expr.format(num_shards),
        block=bucket_expr.format(num_blocks),
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, config, exhaustive)
            if len(shard) and len(block)
            else _RESULT_SCHEMA.empty_table()
        )

    group_keys = ["dimensions", "shard", "block"]
    candidates = vectors.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))
    candidates = candidates.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    candidates = aggregate_by(
        candidates.repartition("query_id"), ["query_id", "vec_id"], score="max(score)"
    )
    top_k = top_n_per_key(
        candidates, ["query_id"], ["score DESC", "vec_id"], config.neighbours, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


class _Shard:
    """A shard's deduplicated vectors (``points``), each mapped to all ids that share it."""

    def __init__(self, table: pa.Table):
        ids, vectors = _to_numpy_arrays(table)
        self.points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        point_indices, self.ids = np.unique(np.stack([point_indices, ids]), axis=1)
        self.copies = np.bincount(point_indices)
        self.firsts = counts_to_offsets(self.copies)
        # Rounding error bound: abs(query) @ rounding is more than twice what summation order can change in a score.
        self.rounding = (
            4
            * vectors.shape[1]
            * np.finfo(np.float64).eps
            * np.abs(self.points).max(axis=0)
        )

    def rough_scores(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's scores for all points, accurate to within the ``rounding`` error bound.

        A full matrix product is cheaper than copying out the candidate vectors.
        """
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            yield from queries[start : start + _QUERIES_PER_PRODUCT] @ self.points.T

    def rerank(
        self,
        query_id: int,
        query: np.ndarray,
        candidate_mask: np.ndarray,
        approx_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, falling back to all points if there are too few."""
        candidates = (
            np.flatnonzero(candidate_mask)
            if np.count_nonzero(candidate_mask) > k
            else np.arange(len(candidate_mask))
        )
        if len(candidates) > k + 1:
            approx_scores = approx_scores.take(candidates)
            below_cutoff = (
                approx_scores
                < np.partition(approx_scores, -k - 1)[-k - 1]
                - np.abs(query) @ self.rounding
            )
            candidates = candidates[~below_cutoff]
        # Unlike a matrix product, einsum uses the same summation order for every row, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.points[candidates], query)
        if len(candidates) > k + 1:
            meets_cutoff = scores >= np.partition(scores, -k - 1)[-k - 1]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        id_counts = np.minimum(self.copies[candidates], k + 1)
        ids = self.ids[concat_ranges(self.firsts[candidates], id_counts)]
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        return ids[top_k], scores[top_k]


def _search_shard(
    vector_table: pa.Table,
    query_table: pa.Table,
    config: SearchConfig,
    exhaustive: bool,
) -> pa.Table:
    shard, (query_ids, queries) = _Shard(vector_table), _to_numpy_arrays(query_table)
    rng = np.random.default_rng(config.seed)
    forest = (
        None
        if exhaustive
        else ProjectionForest(shard.points, config.trees, config.leaf_size, rng)
    )

    def search_batch(
        query_indices: np.ndarray, leaf_budget: int | None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return neighbour ids and scores for the given queries, using brute force if ``leaf_budget`` is None."""
        query_batch = queries[query_indices]
        masks = (
            np.ones((len(query_batch), len(shard.points)), bool)
            if leaf_budget is None
            else forest.candidates(query_batch, leaf_budget)
        )
        rerank_args = zip(
            query_ids[query_indices],
            query_batch,
            masks,
            shard.rough_scores(query_batch),
        )
        return [shard.rerank(*args, config.neighbours) for args in rerank_args]

    leaf_budget = None
    if forest:
        sample_indices = rng.permutation(len(queries))[: config.probes]
        ground_truth, leaf_budget = [
            ids for ids, _ in search_batch(sample_indices, None)
        ], 2 * config.trees
        while leaf_budget < forest.all_leaves:
            hits = sum(
                np.isin(true_ids, ids).sum()
                for true_ids, (ids, _) in zip(
                    ground_truth, search_batch(sample_indices, leaf_budget)
                )
            )
            if hits >= config.recall * sum(map(len, ground_truth)):
                break
            leaf_budget = ceil(1.4 * leaf_budget)
    batches = np.array_split(
        np.arange(len(queries)), len(queries) // _QUERIES_PER_BATCH + 1
    )
    ids, scores = zip(
        *(result for batch in batches for result in search_batch(batch, leaf_budget))
    )
    return pa.table(
        [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ],
        _RESULT_SCHEMA,
    )
