"""Corpus table schemas and helpers shared by the document operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, literal, aggregate_by
from realmlake.plans.scratch import materialize_as_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Composite key for joining findings back to documents. It is never null and distinguishes texts that share an ID.
KEY_COLUMNS = ["key_id", "key_text"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def select_with_key(documents_df: DataFrame, *expressions: str) -> DataFrame:
    """Select each document's ``KEY_COLUMNS``, followed by the given expressions."""
    return documents_df.selectExpr(
        "coalesce(doc_id, xxhash64(text)) AS key_id",
        "hash(text) AS key_text",
        *expressions,
    )


def join_findings(
    documents_df: DataFrame, findings_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to their findings on ``KEY_COLUMNS``. Expects one row of findings per key.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return documents_df.join(findings_df.hint("shuffle_hash"), KEY_COLUMNS, how)


def extract_matches(pattern: str, text: str) -> str:
    """Return SQL that extracts all regex matches. A null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def split_words(text: str) -> str:
    """Return SQL that tokenizes a text on ASCII whitespace."""
    return extract_matches(r"\S+", text)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MB unless it is already configured, and return ``df`` unchanged.

    Both the JVM and the Python worker retain the memory allocated for their largest batch. Spark's default is 64 MB.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return df


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Checkpoint a pipeline stage's result to shared storage and clean up its shuffle files.

    Losing an executor then recomputes only part of one stage, and disks hold one stage's shuffle files at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows, shuffling only a small multiple of that number."""
    row_hash = F.xxhash64(*df.columns)
    candidates_df = df.where(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 4 * max_rows)
    return candidates_df.distinct().orderBy(F.xxhash64(row_hash)).limit(max_rows)


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Merge the intervals [``start``, ``end``) per key into sorted, disjoint ``spans`` of total length ``covered``.

    Starts and ends are sorted independently, so a gap occurs wherever a start exceeds the previous end.
    """
    df = aggregate_by(
        spans_df, keys, _ranges="collect_set(struct(start, end))", **aggregates
    )
    df = derive(
        df, _starts="sort_array(_ranges.start)", _ends="sort_array(_ranges.end)"
    )
    starts = "filter(_starts, (at, i) -> i = 0 OR at > get(_ends, i - 1))"
    ends = "filter(_ends, (at, i) -> i + 1 = size(_ends) OR at < get(_starts, i + 1))"
    df = derive(
        df,
        spans=f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b))",
    )
    covered = "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS covered"
    return df.selectExpr(*keys, "spans", covered, *aggregates)
