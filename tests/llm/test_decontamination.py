import re
from random import Random

import pytest

from realmlake.llm import jobs, jobs_sql
from realmlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import (
    make_documents_df,
    random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_items_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def brute_force_contamination(documents, items, window):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(tokens) - window, 0) + 1 if tokens else 0):
            ngram_index.setdefault(tuple(tokens[pos : pos + window]), set()).add(
                item_id
            )
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in documents):
        spans = [
            (pos, pos + size)
            for size in set(map(len, ngram_index))
            for pos in range(len(tokens) - size + 1)
        ]
        hits = [
            (start, end)
            for start, end in spans
            if tuple(tokens[start:end]) in ngram_index
        ]
        matched_ids = {
            item_id
            for start, end in hits
            for item_id in ngram_index[tuple(tokens[start:end])]
        }
        yield doc_id, len(tokens), len(
            {pos for hit in hits for pos in range(*hit)}
        ), sorted(matched_ids - {None})


def test_contamination_audit_matches_reference_sql(spark, tiny_tables):
    expected = run_sql(tiny_tables, jobs_sql.CONTAMINATION_AUDIT)
    assert any(row["contaminated"] for row in expected)
    assert_rows(jobs.contamination_audit(spark, tiny_tables), expected)


@pytest.mark.parametrize("window, vocabulary", [(10, 2), (5, 4), (2, 30)])
def test_finds_all_shared_ngrams_despite_hash_ties(
    spark, tight_limits, window, vocabulary
):
    rng = Random(window)
    documents = [(i, random_text(i, rng.randrange(80), vocabulary)) for i in range(60)]
    items = [
        (i, random_text(100 + i, rng.randrange(window // 2 + 1, 25), vocabulary))
        for i in range(8)
    ]
    actual = find_contamination(
        make_documents_df(spark, documents), make_items_df(spark, items), window
    )
    assert_rows(actual, brute_force_contamination(documents, items, window), *COLUMNS)


def test_handles_edge_case_rows(spark):
    passage = "One two, three-four FIVE six seven eight nine ten Été"
    items = [
        (1, passage),
        (1, passage),
        (2, "short item"),
        (3, None),
        (4, "?!"),
        (None, "nameless"),
        (10, "ten Été"),
    ]
    documents = [
        (1, None),
        (2, ""),
        (3, "one two three four five six seven eight nine"),
        (4, "x ONE two three four five six seven eight nine ten été"),
        (5, f"{random_text(1, 150_000)} {passage}"),
        (6, "A short; item."),
        (6, "A short; item."),
        (6, "the same id, but clean"),
        (None, "nameless"),
        (None, "clean"),
    ]
    documents_df = make_documents_df(spark, documents)
    benchmark_df = make_items_df(spark, items)
    expected = list(brute_force_contamination(documents, items, 10))
    assert [row[2] for row in expected] == [0, 0, 0, 10, 11, 2, 2, 0, 1, 0]
    assert_rows(find_contamination(documents_df, benchmark_df), expected, *COLUMNS)
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_rows(
        clean_df,
        [document for document, row in zip(documents, expected) if not row[2]],
        "doc_id",
        "text",
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
        ),
        [(1, 2, 0, [], [])],
    )
    assert find_contamination(
        make_documents_df(spark, []), make_items_df(spark, [(1, "a")])
    ).isEmpty()
