"""Jobs that run each operator on a full table. Each job takes a SparkSession and the corpus tables directory.

Audit jobs return counts and hashes instead of text, so that runs can be compared without transferring the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, with_columns_evaluated_once, literal
from realmlake.llm import (
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    repeated_passages,
    toxicity,
)
from realmlake.llm.corpus import read_corpus_table, split_words
from realmlake.plans.sizes import spread

# Holdout set: one third of the documents, excluded from training and used to measure accuracy.
HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
SOURCE_WEIGHTS = (3, 1, 2)


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_corpus_table(spark, tables, "documents"))


def contamination_audit(
    spark: SparkSession, tables: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and count and hash the matching item IDs."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, tables), benchmark, window
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_neighbours(
    spark: SparkSession,
    tables: str,
    query_every: int = 20,
    search: neighbours.SearchConfig = neighbours.SearchConfig(),
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each vector whose ID is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_every == 0), search
    )


def repeated_passage_audit(
    spark: SparkSession, tables: str, window: int = repeated_passages.WINDOW_WORDS
) -> DataFrame:
    """Remove passages repeated in the corpus, then count each document's removed words and hash its remaining text."""
    cleaned = repeated_passages.remove_repeated_passages(
        _read_documents(spark, tables), window
    )
    return with_columns_evaluated_once(cleaned, kept=split_words("text")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def personal_data_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count and locate the PII in each document. The hash covers the PII types detected by pattern alone."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_types = personal_data.PATTERN_ONLY_PII_TYPES
    pattern_only_spans_sql = (
        f"filter(spans, span -> array_contains({literal(pii_types)}, span.kind))"
    )
    return personal_data.find_personal_data(_read_documents(spark, tables)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{pii_type}'))) AS n_{pii_type}"
            for pii_type in pii_types
        ),
        f"sha2({format_spans_sql(pattern_only_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_classes(
    spark: SparkSession,
    tables: str,
    similarity: near_duplicates.SimilarityConfig = near_duplicates.SimilarityConfig(),
) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and count the documents similar to it."""
    return near_duplicates.near_duplicate_classes(
        _read_documents(spark, tables), similarity
    )


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, tables, "pages")
    extracted = main_text.extract_main_text(
        spread(pages), main_text.fit_block_model(pages)
    )
    return derive(extracted, n_chars="bigint(length(text))")


def source_mix_audit(
    spark: SparkSession,
    tables: str,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    recipe: mixing.MixConfig = mixing.MixConfig(),
) -> DataFrame:
    """Plan a weighted mix of the sources and report how many words it uses from each document."""
    return mixing.compute_document_usage(
        mixing.plan_mix(_read_documents(spark, tables), weights, recipe)
    )


def toxicity_scores(
    spark: SparkSession, tables: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a toxicity model on two thirds of the labels, then score each document and locate its toxic sentences."""
    documents = _read_documents(spark, tables)
    model = toxicity.fit_toxicity(
        documents, read_corpus_table(spark, tables, "labels").where(f"NOT ({HELD_OUT})")
    )
    return toxicity.score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {literal(threshold)}) AS predicted",
        "offending",
    )
