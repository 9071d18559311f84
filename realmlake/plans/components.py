"""Connected components by randomized contraction.

Each iteration merges every node into the lowest-hash node reachable within a batch of edges; the candidates always
include all of its neighbours. This removes a constant fraction of the nodes even from long chains, and needs only a
pre-aggregated minimum and joins, so high-degree nodes are not a bottleneck (based on Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Iteration continues until no edges remain.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from realmlake.functions.columns import aggregate_by
from realmlake.plans.joins import skew_join
from realmlake.plans.scratch import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` of the undirected edges (``a``, ``b``), with a representative node as ``component``.

    The edges are read twice, so they should be materialized or cheap to recompute.
    """
    merge_mappings = []
    for seed in count():
        merge_mappings.append(
            materialize_as_parquet(_compute_merge_targets(edges, seed))
        )
        edges = materialize_as_parquet(_contract_edges(edges, merge_mappings[-1]))
        if edges.isEmpty():
            break
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = skew_join(mapping, final_labels, ["component"], "left")
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of the union-find array ``roots``, which maps each node to its lowest reachable node."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    local_components = ranked_edges.mapInArrow(
        _find_local_components,
        ranked_edges.selectExpr("a AS node", "a AS component", "rank_a AS rank").schema,
    )
    return aggregate_by(local_components, ["node"], component="min_by(component, rank)")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.r_[batch["rank_a"], batch["rank_b"]]
        order = np.argsort(ranks)
        roots = union_edges(
            np.arange(len(order)), *np.argsort(order)[endpoints.indices].reshape(2, -1)
        )
        nodes = endpoints.dictionary.take(order)
        yield pa.record_batch(
            {"node": nodes, "component": nodes.take(roots), "rank": ranks[order][roots]}
        )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(
            merge_targets.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            ),
            endpoint,
        )
    cross_component_edges = edges.where("new_a != new_b")
    return cross_component_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
