"""Exact substring deduplication: remove long word sequences that repeat in a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content:

1. The *anchor* of a window is its minimizer, the smallest of its k-gram hashes. Equal windows have equal anchors.
2. Consecutive windows with the same anchor form a *passage*. Passages whose anchor occurs only once cannot contain a
   duplicate window and are skipped.
3. The remaining passages are deduplicated and partitioned by anchor. Each shard indexes its passages, queries the index
   with them, and emits the intervals whose matching statistics reach the threshold.

To limit skew, an anchor with many distinct passages, such as a common phrase, is split: each of its windows is
partitioned by its own hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    aggregate_by,
)
from realmlake.llm.batches import (
    Words,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
    hash_ngrams,
    iter_text_slices,
    hash_strings,
    rebatch_by_key,
)
from realmlake.llm.corpus import (
    KEY_COLUMNS,
    join_findings,
    select_with_key,
    extract_matches,
    merge_spans,
    checkpoint_stage,
    split_words,
)
from realmlake.llm.fm_index import FmIndex
from realmlake.plans.joins import skew_join

WINDOW_WORDS = 35


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    shard_passages: int = 4096,
    crowd: int = 256,
) -> DataFrame:
    """Remove from each (``doc_id``, ``text``) row every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII whitespace and compared
    exactly. Returns ``doc_id``, the remaining ``text``, the removed word ranges ``spans`` and the removed word count
    ``n_removed``. Each word is removed with its trailing whitespace. ``shard_passages`` (passages per index) and
    ``crowd`` (the skew threshold: distinct passages above which an anchor is split) do not affect the result.

    Null, empty and short texts are left unchanged, and long texts are scanned in full. Duplicate rows count as repeats,
    and each one is still returned. Ids may be null or duplicated. Empty input returns no rows. Other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_with_key(documents, "text")
    passages = checkpoint_stage(
        _extract_passages(texts, _find_shared_runs(texts, window), window, crowd)
    )
    distinct_passages = aggregate_by(
        passages, ["route", "passage_id", "passage"], repeated="count(*) > 1"
    )
    intervals = (
        distinct_passages.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shards, window, shard_passages),
            "passage_id binary, start bigint, end bigint",
        )
    )
    doc_intervals = skew_join(
        passages.select(*KEY_COLUMNS, "first", "passage_id"), intervals, ["passage_id"]
    )
    spans = doc_intervals.selectExpr(
        *KEY_COLUMNS, "int(first + start) AS start", "int(first + `end`) AS `end`"
    )
    return _remove_spans(
        join_findings(
            select_with_key(documents, "doc_id", "text"),
            checkpoint_stage(merge_spans(spans, KEY_COLUMNS)),
            "left",
        )
    )


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, either across runs or within one."""
    schema = "key_id bigint, key_text int, anchor bigint, recurs boolean, content int, first int, windows int"
    runs = checkpoint_stage(
        texts.mapInArrow(partial(_compute_anchor_runs, window), schema)
    )
    shared_anchors = (
        aggregate_by(runs, ["anchor"], seen="sum(1 + int(recurs))")
        .where("seen > 1")
        .select("anchor")
    )
    return checkpoint_stage(skew_join(runs, shared_anchors, ["anchor"], "left_semi"))


def _compute_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor.

    Each row includes the run's starting word offset (``first``), window count (``windows``) and hash (``content``).
    """
    ngrams_per_window = window // 2 + 1
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = Words.of(batch["text"][row_slice])
            window_counts = np.maximum(words.counts - window + 1, 0)
            if not window_counts.any():
                continue
            ngram_hashes = hash_ngrams(
                hash_strings(words.values), window - ngrams_per_window + 1
            ).view(np.int64)
            window_offsets, doc_indices = concat_ranges(
                words.firsts, window_counts
            ), counts_to_group_ids(window_counts)
            anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_offsets]
            run_starts = np.union1d(
                find_run_starts(anchors), find_run_starts(doc_indices)
            )
            # Repetitive text can have the same anchor throughout, so split long runs to bound the passage length.
            run_starts = np.flatnonzero(
                concat_ranges(0, np.diff(run_starts, append=len(anchors)))
                % ngrams_per_window
                == 0
            )
            run_lengths, word_offsets, doc_indices = (
                np.diff(run_starts, append=len(anchors)),
                window_offsets[run_starts],
                doc_indices[run_starts],
            )
            prefix_sums = np.r_[0, np.cumsum(ngram_hashes)]
            cumulative_anchor_hits = np.cumsum(
                ngram_hashes[window_offsets + ngrams_per_window - 1] == anchors
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][row_slice].take(doc_indices)
                        for name in KEY_COLUMNS
                    },
                    "anchor": anchors[run_starts],
                    "recurs": cumulative_anchor_hits[run_starts + run_lengths - 1]
                    > cumulative_anchor_hits[run_starts],
                    "content": (
                        prefix_sums[word_offsets + run_lengths + ngrams_per_window - 1]
                        - prefix_sums[word_offsets]
                    ).astype(np.int32),
                    "first": (word_offsets - words.firsts[doc_indices]).astype(
                        np.int32
                    ),
                    "windows": run_lengths.astype(np.int32),
                }
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(
    texts: DataFrame, runs: DataFrame, window: int, crowd: int
) -> DataFrame:
    """Extract the text of each run as a ``passage``, along with its partition key ``route``."""
    passage_counts = (
        runs.select("anchor", "content").distinct().groupBy("anchor").count()
    )
    skewed_anchors = passage_counts.where(f"count > {int(crowd)}").selectExpr(
        "anchor", "true AS crowded"
    )
    passage_ranges = skew_join(runs, skewed_anchors, ["anchor"], "left").selectExpr(
        *KEY_COLUMNS,
        "if(crowded, NULL, anchor) AS route",
        f"{window} + if(crowded, 0, windows - 1) AS length",
        "explode(sequence(first, first + if(crowded, windows - 1, 0))) AS first",
    )
    texts_with_ranges = join_findings(
        texts,
        aggregate_by(
            passage_ranges,
            KEY_COLUMNS,
            cuts="sort_array(collect_set(struct(first, length, route)))",
        ),
    )
    passage_expr = "array_join(slice(words, cut.first + 1, cut.length), ' ')"
    passages = with_columns_evaluated_once(
        texts_with_ranges, words=split_words("text")
    ).selectExpr(
        *KEY_COLUMNS,
        f"inline(transform(cuts, cut -> struct(cut.first AS first, cut.route AS route, {passage_expr} AS passage)))",
    )
    return derive(
        passages,
        route="coalesce(route, xxhash64(passage))",
        passage_id="unhex(md5(passage))",
    )


def _search_shards(
    window: int, shard_passages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal intervals of at least ``window`` words that occur more than once in their shard."""
    for shard in rebatch_by_key(batches, "route", shard_passages):
        words = Words.of(shard["passage"])
        token_ids = (
            words.values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        index = FmIndex(
            token_ids, words.counts, shard["repeated"].to_numpy(zero_copy_only=False)
        )
        # Every passage matches itself in the index, so require two occurrences.
        match_lengths = index.matching_statistics(
            token_ids, words.counts, occurrences=2
        )
        match_offsets = np.flatnonzero(
            (match_lengths >= window) & (np.r_[0, match_lengths[:-1]] <= match_lengths)
        )
        passage_indices = counts_to_group_ids(words.counts)[match_offsets]
        starts = match_offsets - words.firsts[passage_indices]
        yield pa.record_batch(
            {
                "passage_id": shard["passage_id"].take(passage_indices),
                "start": starts,
                "end": starts + match_lengths[match_offsets],
            }
        )


def _remove_spans(df: DataFrame) -> DataFrame:
    df = with_columns_evaluated_once(
        df, pieces=extract_matches(r"\S+\s*", "if(covered > 0, text, NULL)")
    )
    gap_bounds = "array_prepend(spans.end, 0), array_append(spans.start, size(pieces))"
    remaining_text_expr = f"array_join(flatten(zip_with({gap_bounds}, (a, b) -> slice(pieces, a + 1, b - a))), '')"
    return df.selectExpr(
        "doc_id",
        f"if(covered > 0, {remaining_text_expr}, text) AS text",
        "coalesce(spans, array()) AS spans",
        "coalesce(covered, 0) AS n_removed",
    )
