from itertools import combinations
from random import Random

from realmlake.llm import jobs
from realmlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from tests.llm.samples import make_documents_df, random_text, read_table_rows
from tests.support import assert_rows

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, None),
    (3, " "),
    (3, " "),
    (4, "two words"),
    (5, "Two\nWORDS"),
    (6, "two words more"),
    (7, random_text(1, 100_000)),
    (8, random_text(1, 100_000) + " and an end"),
    (9, random_text(1, 50_000) + " " + random_text(2, 50_000)),
    (10, random_text(3, 30)),
    (10, random_text(3, 30)),
    (10, random_text(4, 30)),
    (None, random_text(3, 30)),
    (None, random_text(5, 30)),
]


def expected_similar_pairs(documents):
    doc_tokens = [(text or "").lower().split() for _, text in documents]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in doc_tokens
    ]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if doc_tokens[a] and doc_tokens[b]
    )
    return {
        (a, b): jaccard
        for a, b in pairs
        if (jaccard := len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        >= 0.8
    }


def expected_clusters(documents):
    edges = expected_similar_pairs(documents)
    clusters = [{i} for i in range(len(documents))]
    for a, b in edges:
        for i in (merged := clusters[a] | clusters[b]):
            clusters[i] = merged
    for i, (doc_id, _) in enumerate(documents):
        ids = {documents[member][0] for member in clusters[i]} - {None}
        yield doc_id, min(ids, default=None), sum(i in edge for edge in edges), len(
            clusters[i]
        )


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_job_matches_brute_force(spark, tiny_tables):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(tiny_tables, "documents")
    ]
    assert_rows(
        jobs.near_duplicate_classes(spark, tiny_tables), expected_clusters(documents)
    )


def test_finds_all_pairs_in_large_cluster_spanning_blocks(spark):
    chain_words = random_text(2, 300).split()
    threshold_words = random_text(3, 104).split()
    texts = [
        apply_random_edits(random_text(1, 150), seed, seed % 4) for seed in range(120)
    ]
    texts += [
        " ".join(chain_words[offset : offset + 150]) for offset in range(0, 150, 10)
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    documents = list(enumerate(texts))
    config = SimilarityConfig(block_texts=24)
    assert_rows(
        near_duplicate_classes(make_documents_df(spark, documents), config),
        expected_clusters(documents),
    )
    canonical_ids = {texts.index(text) for text in texts}
    pairs = [
        (a, b, jaccard)
        for (a, b), jaccard in expected_similar_pairs(documents).items()
        if {a, b} <= canonical_ids
    ]
    assert (135, 136, 0.8) in pairs and not any(137 in pair for pair in pairs)
    assert_rows(find_similar_pairs(make_documents_df(spark, documents), config), pairs)


def test_pruning_threshold_increases_with_comparison_count():
    min_match_ratios = [
        SimilarityConfig().least_matches(num_compared) / num_compared
        for num_compared in (32, 64, 160)
    ]
    assert 0.3 < min_match_ratios[0] < min_match_ratios[1] < min_match_ratios[2] < 0.7
    assert SimilarityConfig(tolerance=0.1).least_matches(
        32
    ) > SimilarityConfig().least_matches(32)


def test_clusters_edge_case_rows(spark):
    assert_rows(
        near_duplicate_classes(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        expected_clusters(EDGE_CASE_DOCUMENTS),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df,
        [EDGE_CASE_DOCUMENTS[i] for i in (0, 1, 2, 4, 6, 7, 9, 10, 12, 14)],
        "doc_id",
        "text",
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()
