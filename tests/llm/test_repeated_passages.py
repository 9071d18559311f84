from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from realmlake.llm import jobs, jobs_sql
from realmlake.llm.fm_index import FmIndex
from realmlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import make_documents_df, random_text, run_sql
from tests.support import assert_rows, records

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=14), min_size=1, max_size=7
)


def assert_matches_brute_force(spark, documents, window, **options):
    doc_tokens = [(text or "").encode().split() for _, text in documents]
    doc_ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(documents, doc_tokens, doc_ngrams):
        removed_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        expected.append(
            (
                doc_id,
                len(removed_positions),
                tuple(
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ),
            )
        )
    results = records(
        remove_repeated_passages(make_documents_df(spark, documents), window, **options)
    )
    actual = [
        (row["doc_id"], row["n_removed"], tuple((row["text"] or "").encode().split()))
        for row in results
    ]
    rows_match = Counter(actual) == Counter(expected)
    assert rows_match and any(row["n_removed"] for row in results)
    return {row["doc_id"]: row["text"] for row in results}


@settings(deadline=None, max_examples=200)
@given(PASSAGES, PASSAGES, st.integers(1, 3))
def test_matching_statistics_returns_longest_match_lengths(
    indexed, queries, min_occurrences
):
    def flatten(passages):
        return np.concatenate(passages), np.array(
            [len(passage) for passage in passages]
        )

    indexed = [*indexed, [1, 2, 3]]
    ngram_counts = Counter(
        tuple(p[a:b])
        for p in [indexed[0], *indexed]
        for b in range(len(p) + 1)
        for a in range(b)
    )
    expected = [
        sum(
            ngram_counts[tuple(p[a:b])] >= min_occurrences
            for b in range(a + 1, len(p) + 1)
        )
        for p in queries
        for a in range(len(p))
    ]
    index = FmIndex(*flatten(indexed), np.arange(len(indexed)) == 0)
    assert (
        index.matching_statistics(*flatten(queries), min_occurrences).tolist()
        == expected
    )


def test_audit_matches_sql_reference(spark, tiny_tables):
    assert_rows(
        jobs.repeated_passage_audit(spark, tiny_tables),
        run_sql(tiny_tables, jobs_sql.REPEATED_PASSAGE_AUDIT),
    )


@pytest.mark.parametrize("window, vocabulary, crowd", [(14, 2, 4), (7, 4, 256)])
def test_matches_brute_force_with_small_shards_and_split_anchors(
    spark, window, vocabulary, crowd
):
    documents = [
        (i, random_text(i, Random(i).randrange(120), vocabulary)) for i in range(60)
    ]
    assert_matches_brute_force(spark, documents, window, shard_passages=9, crowd=crowd)


def test_handles_edge_case_rows(spark):
    shared_passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    documents = [
        (1, None),
        (2, " \n"),
        (3, f"first line\n{shared_passage}\nlast\tline"),
        (4, random_text(3, 120_000) + "\x0b" + shared_passage.replace(" ", " \t ")),
        (5, f"{short_passage} x"),
        (6, f"{short_passage} y"),
        (7, shared_passage.upper()),
        (8, "ha " * 5000),
        (9, "ho " * 35),
        (10, random_text(4, 40)),
        (10, random_text(4, 40)),
        (10, random_text(5, 40)),
        (11, "hi " * 36),
        (12, "start " + "tick tock " * 19 + "stop"),
        (None, f"é\xa0é {shared_passage}"),
        (None, random_text(6, 40)),
    ]
    texts = assert_matches_brute_force(spark, documents, 35)
    assert [texts[doc_id] for doc_id in (1, 2, 3, 8, 9)] == [
        None,
        " \n",
        "first line\nlast\tline",
        "",
        "ho " * 35,
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
