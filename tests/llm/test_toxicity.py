import math
from random import Random

import pytest

from realmlake.llm import jobs
from realmlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, records

# Synthetic insults used only for testing.
INSULTS = ("snarglet", "snarglish", "snargloon", "blorf")


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def random_sentences(seed, count):
    return [random_text(1000 * seed + i, 8, 300) + "." for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    documents = [(900, None), (901, " "), (None, "blorf")]
    labels = [(900, 1), (901, 1), (None, 0), (1, None), (0, 1)]
    for doc_id in range(300):
        sentences = random_sentences(doc_id, 2 + doc_id % 9)
        if doc_id % 5 == 0:
            sentences[1] = f"{Random(doc_id).choice(INSULTS)} {sentences[1]}"
        documents.append((doc_id, " ".join(sentences)))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    return fit_toxicity(
        make_documents_df(spark, documents + documents[:20]),
        make_labels_df(spark, labels),
    )


def test_predicts_held_out_labels(spark, sample_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_tables, "labels")
    }
    scores = records(jobs.toxicity_scores(spark, sample_tables))
    pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in scores
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert len(scores) == len(read_table_rows(sample_tables, "documents"))
    assert pairs.count((1, 1)) >= 0.8 * sum(label for _, label in pairs)
    assert pairs.count((1, 0)) <= 0.02 * len(pairs)


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "Été w1 w2! w3 BLORF, w4?  w5 w6\nw7 snarglicious w8"
    (row,) = records(score_toxicity(make_documents_df(spark, [(1, text)]), model))
    toxic_sentences = [text[span["start"] : span["end"]] for span in row["offending"]]
    assert toxic_sentences == ["w3 BLORF, w4?", "w7 snarglicious w8"]
    first_score, second_score = (span["score"] for span in row["offending"])
    assert row["score"] == pytest.approx(
        1 - (1 - first_score) * (1 - second_score), abs=1e-4
    )


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(random_sentences(999, 30_000))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, long_text),
        (6, "w1"),
        (6, "w1"),
        (None, "w2"),
    ]
    documents_df = make_documents_df(
        spark, [*clean_rows, (5, long_text + " blorf"), (6, "blorf"), (None, "blorf")]
    )
    leak_probability = 1 / (1 + math.exp(-model.bias))
    assert_rows(
        score_toxicity(documents_df, model).where("doc_id < 4"),
        [(doc_id, leak_probability, []) for doc_id in (1, 2, 3)],
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df, clean_rows, "doc_id", "text")


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    documents_df = make_documents_df(spark, [(1, " ".join(random_sentences(1, 500)))])
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        drop_toxic(
            documents_df, fit_toxicity(empty_df, make_labels_df(spark, []))
        ).count()
        == 1
    )


def test_heavily_duplicated_toxic_text_does_not_dominate_training(spark):
    texts = [
        " ".join(random_sentences(i, 5)) + " blorf" * (i % 4 == 0) for i in range(200)
    ]
    texts += [f"{random_text(7, 300, 10**6)} snarglet copy{i}" for i in range(100)]
    labels_df = make_labels_df(
        spark, [(i, int(i % 4 == 0 or i >= 200)) for i in range(300)]
    )
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)), labels_df, most_features=50
    )
    assert_rows(
        drop_toxic(
            make_documents_df(spark, [(1, "blorf"), (2, random_text(7, 300, 10**6))]),
            model,
        ),
        [(2,)],
        "doc_id",
    )
