"""Detect passages shared by documents and benchmark items with winnowing, using only built-in SQL functions.

Both sides keep the minimum k-gram hash of each sliding window (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD
2003). Identical windows select the same k-gram at the same offset, so joining on these fingerprints finds every shared
window. Each candidate match is then extended word by word, which also filters out hash collisions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, with_columns_evaluated_once, literal
from realmlake.functions.numbers import span
from realmlake.llm.corpus import (
    KEY_COLUMNS,
    select_with_key,
    extract_matches,
    merge_spans,
)
from realmlake.plans.lookups import materialize_lookup

WINDOW_WORDS = 10

# A word is a run of ASCII letters, digits and non-ASCII characters. Java regexes match single characters much faster
# than ranges, so the separators are listed individually.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_WORDS_SQL = extract_matches(
    _WORD_PATTERN, f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
)


def find_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Report the overlap of each document (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. Matching is ASCII
    case-insensitive. Returns ``doc_id``, ``n_words``, the word ranges covered by matching windows (``spans``), the
    number of words in them (``n_hit``), and the sorted ``item_ids`` of the matches.

    Null and empty texts have no words and never match. Long texts are not truncated. Duplicate documents and those
    with a null ID are each evaluated on their own text. Duplicate items count once; an item with a null ID still
    matches but is omitted from ``item_ids``. An empty corpus returns no rows, and an empty benchmark produces no
    matches. Other columns are ignored.
    """
    matches_df = merge_spans(
        _find_matching_spans(documents_df, benchmark_df, window_size),
        KEY_COLUMNS,
        item_ids="sort_array(collect_set(item_id))",
    )
    word_counts_df = select_with_key(
        documents_df,
        "doc_id",
        f"bigint(size({extract_matches(_WORD_PATTERN, 'text')})) AS n_words",
    )
    return word_counts_df.join(matches_df, KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(covered, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated_df = materialize_lookup(
        _find_matching_spans(documents_df, benchmark_df, window_size)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return (
        select_with_key(documents_df, "struct(*) AS document")
        .join(contaminated_df, KEY_COLUMNS, "left_anti")
        .select("document.*")
    )


def _find_matching_spans(
    documents_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Find the document word ranges that match one window of a benchmark item, or several overlapping windows.

    If the benchmark fingerprints are small enough to broadcast, the documents are scanned once without a shuffle.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    items_df = with_columns_evaluated_once(
        benchmark_df.select("item_id", "text"), words=_WORDS_SQL
    )
    items_df = derive(
        items_df, window_words=f"least(size(words), {window_size})"
    ).where("window_words > 0")
    # Short items need windows of their own length. There are at most ``window_size`` distinct lengths.
    lengths = sorted(
        row[0] for row in items_df.select("window_words").distinct().collect()
    ) or [window_size]
    item_fingerprints_df = _winnow(items_df, window_size).selectExpr(
        "fingerprint",
        "item_id",
        "window_words AS needed",
        "behind AS item_behind",
        "ahead AS item_ahead",
    )
    tokenized_df = derive(
        select_with_key(documents_df, f"{_WORDS_SQL} AS words"),
        window_words=f"explode({literal(lengths)})",
    )
    doc_fingerprints_df = _winnow(tokenized_df, window_size).select(
        *KEY_COLUMNS, "fingerprint", "at", "behind", "ahead"
    )
    extended_df = with_columns_evaluated_once(
        doc_fingerprints_df.join(
            materialize_lookup(item_fingerprints_df.distinct()), "fingerprint"
        ),
        start=f"at - {_common_prefix_length('behind', 'item_behind', _grams_per_window(window_size) - 1)}",
        end=f"at + {_common_prefix_length('ahead', 'item_ahead', window_size)}",
    )
    return extended_df.where("`end` - start >= needed").select(
        *KEY_COLUMNS, "item_id", "start", "end"
    )


def _grams_per_window(window_size: int) -> int:
    """Return half the window size, rounded up, to balance fewer fingerprints against longer, more selective k-grams."""
    return (window_size + 1) // 2


def _winnow(tokenized_df: DataFrame, max_window_size: int) -> DataFrame:
    """Return one row per selected k-gram: ``fingerprint``, position ``at``, and context words ``behind`` and ``ahead``."""
    df = derive(tokenized_df, width="int((window_words + 1) div 2)")
    gram_hash = "xxhash64(window_words, slice(words, i, window_words - width + 1))"
    df = derive(
        df,
        grams=f"transform({span(1, 'size(words) - window_words + width')}, i -> {gram_hash})",
    )
    df = derive(df, first=f"explode({span(0, 'size(words) - window_words')})")
    df = derive(df, in_view="slice(grams, first + 1, width)")
    df = derive(df, lowest="array_min(in_view)")
    df = with_columns_evaluated_once(
        df, fingerprint="lowest", chosen="int(array_position(in_view, lowest))"
    )
    # The selection changes only if the window's last k-gram is the new minimum, or the previous minimum has left it.
    df = df.where("first = 0 OR chosen = width OR get(grams, first - 1) <= fingerprint")
    df = derive(df, at="first + chosen - 1")
    preceding_words = ", ".join(
        f"get(words, at - {offset + 1})"
        for offset in range(max(_grams_per_window(max_window_size) - 1, 1))
    )
    return derive(
        df,
        behind=f"array({preceding_words})",
        ahead=f"slice(words, at + 1, {max_window_size})",
    )


def _common_prefix_length(left: str, right: str, max_length: int) -> str:
    """Return SQL for the common prefix length of two word arrays. Avoids lambdas so that it supports codegen."""
    when_clauses = " ".join(
        f"WHEN (get({left}, {i}) = get({right}, {i})) IS NOT TRUE THEN {i}"
        for i in range(max_length)
    )
    return f"CASE {when_clauses} ELSE {max_length} END" if max_length else "0"
