"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables. All but the last keep
the ``documents`` schema. Edge cases are handled as documented by the operators in ``realmlake.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive
from realmlake.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    toxicity,
)
from realmlake.llm.corpus import read_corpus_table, checkpoint_stage
from realmlake.llm.jobs import HELD_OUT, SOURCE_WEIGHTS


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the training labels. Null and empty texts are kept."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(f"NOT ({HELD_OUT})")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Null and empty texts are never duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for null text. All rows are kept."""
    return derive(
        personal_data.redact_personal_data(docs), n_chars="bigint(length(text))"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and mix them by source weight, one row per slot. Texts with no words are skipped."""
    return mixing.build_mixed_blocks(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, sf_dir))
    return docs
