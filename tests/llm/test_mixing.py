from collections import Counter, defaultdict
from statistics import mean, pvariance

import pytest

from realmlake.llm import jobs
from realmlake.llm.mixing import (
    MixConfig,
    compute_document_usage,
    build_mixed_blocks,
    permuted_index,
    plan_mix,
)
from tests.llm.samples import read_table_rows, with_conflicting_columns
from tests.support import assert_rows, configured, records


def corpus(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )


def make_numbered_text(doc_id, count):
    return " ".join(f"{doc_id}:{i}" for i in range(count))


def expected_source_allocation(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_every_source_meets_its_token_target(spark, tiny_tables):
    documents = read_table_rows(tiny_tables, "documents")
    sizes = Counter()
    sampled_tokens = Counter()
    for row in documents:
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = expected_source_allocation(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    usage = records(jobs.source_mix_audit(spark, tiny_tables))
    assert len(usage) == len(documents)
    for row in usage:
        assert row["taken"] <= 2 * row["size"]
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        sampled_tokens[row["source"]] += row["taken"]
    assert sampled_tokens == pytest.approx(targets, abs=0.5001)


def test_shards_have_whole_blocks_and_multinomial_source_counts_regardless_of_partitioning(
    spark,
):
    documents_df = corpus(
        spark,
        [(i, make_numbered_text(i, 1 + 7 * i % 90), "ab"[i % 2]) for i in range(600)],
    )
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 2.0)], "source string, weight double"
    )
    config = MixConfig(block_tokens=8, shard_blocks=40)
    blocks = records(
        build_mixed_blocks(documents_df, plan_mix(documents_df, weights_df, config))
    )
    assert sorted(40 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block["n_tokens"] < 8 for block in blocks) <= 4
    token_counts = Counter()
    sources_by_shard = defaultdict(list)
    for block in blocks:
        token_doc_ids = [
            doc_id
            for doc_id, count in zip(block["doc_ids"], block["doc_tokens"])
            for _ in range(count)
        ]
        assert [
            int(token.split(":")[0]) for token in block["text"].split()
        ] == token_doc_ids
        assert len(token_doc_ids) == block["n_tokens"] and {
            "ab"[doc_id % 2] for doc_id in token_doc_ids
        } == {block["source"]}
        token_counts.update((block["epoch"], token) for token in block["text"].split())
        sources_by_shard[block["shard"]].append(block["source"])
    assert set(token_counts.values()) == {1}
    counts = [
        sources.count("a")
        for sources in sources_by_shard.values()
        if len(sources) == 40
    ]
    assert mean(counts) == pytest.approx(40 * 0.6, abs=0.2)
    assert pvariance(counts) == pytest.approx(40 * 0.6 * 0.4, rel=0.35)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows(
            build_mixed_blocks(
                documents_df, plan_mix(documents_df.repartition(5), weights_df, config)
            ),
            blocks,
        )


def test_index_permutation_differs_by_key(spark):
    for count in (1, 2, 97):
        index_exprs = [permuted_index("id", str(count), str(key)) for key in (1, 2)]
        first, second = zip(*spark.range(count).selectExpr(*index_exprs).collect())
        assert sorted(first) == sorted(second) == list(range(count))
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", ""),
        (3, make_numbered_text(3, 100_000), "b"),
        (4, make_numbered_text(4, 10), "é"),
        (4, make_numbered_text(4, 10), "é"),
        (None, make_numbered_text(0, 30), None),
    ]
    documents_df = corpus(spark, rows)
    mix = plan_mix(documents_df, (3, 1, 2))
    expected = [
        (1, 0, 0, 0.0, 0, "a"),
        (2, 0, 0, 0.0, 0, ""),
        (3, 100_000, 100_000, 149_975.0, 149_975, "b"),
        (4, 20, 20, 40.0, 40, "é"),
        (None, 30, 30, 60.0, 60, None),
    ]
    assert_rows(compute_document_usage(mix), expected)
    assert (
        sum(
            len(block["text"].split())
            for block in records(build_mixed_blocks(documents_df, mix))
        )
        == 150_075
    )


def test_handles_empty_input(spark):
    empty_df = corpus(spark, [])
    mix = plan_mix(empty_df, (1,))
    assert (
        compute_document_usage(mix).isEmpty()
        and build_mixed_blocks(empty_df, mix).isEmpty()
    )
