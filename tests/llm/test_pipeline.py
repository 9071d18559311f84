"""All documents, insults and addresses in these tests are synthetic."""

from collections import Counter

import corpus_pipeline
from realmlake.llm.corpus import SCHEMAS, checkpoint_stage
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import records


def write_corpus(spark, path, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_takes_effect_and_preserves_edge_case_rows(spark, tmp_path):
    texts = {
        doc_id: random_text(doc_id, 60, 400) + " blorf" * (doc_id % 3 == 0)
        for doc_id in range(90)
    }
    texts |= {
        101: texts[1],
        102: texts[2] + " more",
        103: f"{random_text(103, 40)} {random_text(999, 12)}",
    }
    texts |= {
        104: "write to ann@example.com",
        105: None,
        106: "",
        107: random_text(107, 50_000),
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], None) for doc_id, text in texts.items()
    ]
    rows += [rows[4], (None, "no id here", None, None, None)]
    labels = [(doc_id, None, int(doc_id % 3 == 0)) for doc_id in range(90)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, random_text(999, 12))],
    )
    documents_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    columns = documents_df.columns
    id_counts = Counter(row[0] for row in rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = checkpoint_stage(stage(spark, documents_df, corpus_dir))
        assert documents_df.columns == columns
        output_rows = records(documents_df)
        dropped_ids.append(
            sorted(
                id_counts - (id_counts := Counter(row["doc_id"] for row in output_rows))
            )
        )
    assert dropped_ids == [list(range(0, 90, 3)), [4, 101, 102], [103], []]
    assert [
        (row["text"], row["n_chars"]) for row in output_rows if row["doc_id"] == 104
    ] == [("write to [EMAIL]", 16)]
    blocks = records(corpus_pipeline.mix_sources(spark, documents_df, corpus_dir))
    word_count = sum(len((row["text"] or "").split()) for row in output_rows)
    assert (
        abs(sum(len(block["text"].split()) for block in blocks) - 1.5 * word_count)
        <= 1.5
    )
    assert {
        doc_id for block in blocks for doc_id in block["doc_ids"]
    } <= id_counts.keys()


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
