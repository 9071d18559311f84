"""Sync an installation's stored captions with the shipped captions, and localize and search them."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from realmlake.functions.captions import (
    SOURCE_CODE,
    STAMP_CODE,
    content_hash,
    entries,
    extract_entry_text,
    format_entries,
    extract_metadata,
    neutral_text,
    serialize_caption,
    translations,
    with_metadata,
)
from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    array_or_empty,
    literal,
    aggregate_by,
)
from realmlake.plans.groups import first_per_key, top_n_per_key
from realmlake.plans.joins import skew_join

NEUTRAL_LANGUAGE = "en"
# These owner types have no reliable number, so their captions can also be matched by name.
LINKED_BY_NAME = ("option",)
MIN_QUERY_LENGTH = 2

_ID_KEY = ["install_id", "owner_key", "prop"]
_SOURCE_KEY = ["install_id", "source_key"]


def _with_source_key(captions: DataFrame) -> DataFrame:
    neutral = neutral_text("coalesce(caption, '')")
    return with_columns_evaluated_once(
        captions, neutral=neutral, source_key=extract_metadata("caption", SOURCE_CODE)
    )


def localize(df: DataFrame, column: str, cultures: Sequence[str]) -> DataFrame:
    """Localize a caption column, returning one row per input row and ``culture``.

    The fallback order is the exact culture, its parent language, a sibling culture, then the neutral text.
    """

    def build_candidates_expr(culture: str) -> str:
        language = culture.partition("-")[0].lower()
        patterns = {"exact": re.escape(culture), "parent": re.escape(language)}
        patterns["sibling"] = re.escape(language) + "-(?:(?![|][|])[^=])*+"
        text_exprs = (
            f"{'string(NULL)' if language == NEUTRAL_LANGUAGE else extract_entry_text(column, pattern)} AS _{match_type}"
            for match_type, pattern in patterns.items()
        )
        return f"struct({literal(culture)} AS culture, {', '.join(text_exprs)})"

    candidates = df.selectExpr(
        "*",
        f"inline(array({', '.join(map(build_candidates_expr, dict.fromkeys(cultures)))}))",
    )
    when_clauses = " ".join(
        f"WHEN _{match_type} IS NOT NULL THEN '{match_type}'"
        for match_type in ("exact", "parent", "sibling")
    )
    return candidates.selectExpr(
        *df.columns,
        "culture",
        f"nullif(coalesce(_exact, _parent, _sibling, {neutral_text(column)}), '') AS localized",
        f"CASE {when_clauses} ELSE 'neutral' END AS resolved_by",
    )


def link_sources(captions: DataFrame) -> DataFrame:
    """Match each stored caption without a source key to a shipped caption by id, then number, then name.

    A number or name must be unique both among the stored captions and among the shipped captions not already
    matched by id. Matches with different neutral text are marked as skipped.
    """
    name_expr = (
        f"if(array_contains({literal(LINKED_BY_NAME)}, owner_type), neutral, NULL)"
    )
    keyed = derive(_with_source_key(captions), name=name_expr)
    stored = keyed.where("NOT shipped")
    shipped = derive(
        keyed.where("shipped AND source_key IS NOT NULL"),
        source="struct(caption_id, neutral, source_key)",
    )
    unmatched_shipped = skew_join(
        shipped, stored.select(*_ID_KEY).distinct(), _ID_KEY, "left_anti"
    )
    candidates = stored.unionByName(unmatched_shipped, allowMissingColumns=True)

    links = skew_join(
        stored.where("source_key IS NULL"),
        aggregate_by(shipped, _ID_KEY, by_id="min(source)"),
        _ID_KEY,
        "left",
    )
    for match_type, column in {"by_number": "owner_number", "by_name": "name"}.items():
        join_keys = ["install_id", "owner_type", column, "prop"]
        unique_match_expr = (
            "if(count_if(shipped) = 1 AND count(*) = 2, min(source), NULL)"
        )
        matches = aggregate_by(
            candidates.where(f"{column} IS NOT NULL"),
            join_keys,
            **{match_type: unique_match_expr},
        )
        links = skew_join(
            links, matches.where(f"{match_type} IS NOT NULL"), join_keys, "left"
        )
    return derive(links, source="coalesce(by_id, by_number, by_name)").selectExpr(
        "caption_id",
        """CASE WHEN source IS NULL THEN 'unmatched' WHEN source.neutral = neutral THEN 'linked'
            ELSE 'skipped' END AS status""",
        """CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_number IS NOT NULL THEN 'number'
            WHEN by_name IS NOT NULL THEN 'name' END AS matched_by""",
        "source.caption_id AS reference_id",
        "if(source.neutral = neutral, source.source_key, NULL) AS source_key",
    )


def with_source_keys(captions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the caption table with the source keys from ``link_sources`` added to the linked captions' metadata."""
    merged = captions.join(
        links.where("status = 'linked'").select("caption_id", "source_key"),
        "caption_id",
        "left",
    )
    linked_caption = with_metadata("caption", SOURCE_CODE, "source_key")
    return derive(
        merged, caption=f"if(source_key IS NULL, caption, {linked_caption})"
    ).select(*captions.columns)


def compare_with_sources(captions: DataFrame) -> DataFrame:
    """Diff each stored caption that has a source key against its source, adding ``source`` and ``changes``.

    If a caption's stamp matches its content hash, it has not been edited since the last sync and its differences are
    updates. Otherwise they are operator customizations. Both columns are null if the source does not exist.
    """
    keyed = _with_source_key(captions).where("source_key IS NOT NULL")
    sources = aggregate_by(
        keyed.where("shipped"), _SOURCE_KEY, original="min_by(caption, caption_id)"
    )
    source_expr = f"struct({neutral_text('original')} AS neutral, {translations(entries('original'))} AS texts)"
    parsed = with_columns_evaluated_once(
        skew_join(keyed.where("NOT shipped"), sources, _SOURCE_KEY, "left"),
        entries=entries("caption"),
        stamp=extract_metadata("caption", STAMP_CODE),
        source=f"if(original IS NULL, NULL, {source_expr})",
    )
    flagged = derive(
        derive(parsed, texts=translations("entries")),
        untouched=f"stamp <=> {content_hash('neutral', 'texts')}",
    )
    change_type = "if(untouched, 'updated', 'customized')"
    neutral_diff = f"""struct('neutral' AS language_code, {change_type} AS change,
        neutral AS current_text, source.neutral AS source_text)"""
    translation_diffs = f"""transform(array_union(map_keys(source.texts), map_keys(texts)), code -> struct(
        code AS language_code,
        CASE WHEN source.texts[code] IS NULL THEN if(untouched, 'removed', NULL)
            WHEN coalesce(texts[code], '') IN ('', neutral) THEN 'missing' ELSE {change_type} END AS change,
        texts[code] AS current_text, source.texts[code] AS source_text))"""
    is_changed = "c.change IS NOT NULL AND NOT c.current_text <=> c.source_text"
    return derive(
        flagged,
        changes=f"filter(concat(array({neutral_diff}), {translation_diffs}), c -> {is_changed})",
    )


def differing(diffs: DataFrame) -> DataFrame:
    """Filter ``compare_with_sources`` output to captions with changes or no source, dropping the text columns."""
    flagged = with_columns_evaluated_once(
        diffs, found="changes", resolved="source IS NOT NULL"
    )
    return flagged.where("size(found) > 0 OR NOT resolved").select(
        "caption_id", *_SOURCE_KEY, "found", "resolved"
    )


def list_changes(diffs: DataFrame) -> DataFrame:
    """Explode ``differing`` output into one row per caption and changed language."""
    changes = diffs.selectExpr("caption_id", "inline(found)")
    return derive(
        changes,
        current_text="nullif(current_text, '')",
        source_text="nullif(source_text, '')",
    )


def unresolved_sources(diffs: DataFrame) -> DataFrame:
    """Count the captions in ``differing`` output for each source key that matches no shipped caption."""
    return aggregate_by(diffs.where("NOT resolved"), _SOURCE_KEY, captions="count(*)")


def apply_changes(diffs: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Apply the changes from ``compare_with_sources``, or only those ``selected`` by ``caption_id`` and ``language_code``.

    Customized texts are always preserved. The stamp is refreshed if the resulting caption matches its source. The
    ``caption`` column holds the serialized result, or null if nothing changed.
    """
    df = diffs.where("source IS NOT NULL")
    should_apply = "c.change != 'customized'"
    if selected is not None:
        df = df.join(
            aggregate_by(selected, ["caption_id"], codes="collect_set(language_code)"),
            "caption_id",
            "left",
        )
        should_apply += (
            f" AND array_contains({array_or_empty('codes')}, c.language_code)"
        )
    df = derive(df, taken=f"filter(changes, c -> {should_apply}).language_code")
    df = derive(
        df,
        neutral="if(array_contains(taken, 'neutral'), source.neutral, neutral)",
        texts="""map_concat(map_filter(texts, (code, text) -> NOT array_contains(taken, code)),
            map_filter(source.texts, (code, text) -> array_contains(taken, code)))""",
    )
    df = derive(
        df,
        hash=content_hash("neutral", "texts"),
        translations=format_entries("texts"),
        old_stamp="stamp",
    )
    df = derive(
        df,
        stamp=f"if(hash = {content_hash('source.neutral', 'source.texts')}, hash, stamp)",
    )
    other_metadata = format_entries(
        f"map_filter(entries, (code, text) -> startswith(code, '@') AND code != '{STAMP_CODE}')"
    )
    stamp_entry = f"array_compact(array(concat('{STAMP_CODE}=', stamp)))"
    df = derive(df, pieces=f"concat(translations, {other_metadata}, {stamp_entry})")
    return df.selectExpr(
        "caption_id",
        "neutral AS neutral_text",
        "translations",
        "stamp",
        "size(taken) AS applied",
        "size(filter(changes, c -> c.change = 'customized')) AS kept",
        f"if(size(taken) = 0 AND stamp <=> old_stamp, NULL, {serialize_caption('neutral', 'pieces')}) AS caption",
    )


def with_changed_captions(captions: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``apply_changes`` output into the caption table, leaving all other captions unchanged."""
    changed = updates.where("caption IS NOT NULL").selectExpr(
        "caption_id", "caption AS new_caption"
    )
    merged = captions.join(changed, "caption_id", "left")
    return derive(merged, caption="coalesce(new_caption, caption)").select(
        *captions.columns
    )


def ranked_search(
    captions: DataFrame, queries: Sequence[str], limit: int = 15
) -> DataFrame:
    """Return the top ``limit`` matches per installation and query, ranked from 1 by ascending score.

    Every word in the query must match. Name prefix matches rank above substring matches, and shorter paths rank
    above longer ones.
    """
    named = captions.where("NOT shipped").selectExpr(
        *_ID_KEY, "caption_id", "owner_type", f"{neutral_text('caption')} AS name"
    )
    search_index = derive(
        first_per_key(named.where("name != ''"), _ID_KEY, ["caption_id"]),
        entry_path="concat_ws('/', owner_type, name, prop)",
    )
    normalized_queries = [" ".join(filter(None, query.split(" "))) for query in queries]
    queries_expr = literal(
        [
            query.lower() if len(query) >= MIN_QUERY_LENGTH else None
            for query in normalized_queries
        ]
    )
    hits = (
        derive(
            search_index,
            name="lower(name)",
            haystack="lower(concat(name, ' ', entry_path))",
        )
        .selectExpr(
            "*", f"posexplode(cast({queries_expr} AS array<string>)) AS (index, query)"
        )
        .where("forall(split(query, ' '), word -> contains(haystack, word))")
    )
    score = """100 - CASE WHEN startswith(name, query) THEN 60 WHEN contains(name, query) THEN 45 ELSE 0 END
        - if(startswith(haystack, query), 20, 0) + int(length(entry_path) div 64)"""
    scored = hits.selectExpr(
        "install_id",
        "index + 1 AS query_no",
        "caption_id",
        "entry_path",
        f"{score} AS score",
    )
    top_hits = top_n_per_key(
        scored,
        ["install_id", "query_no"],
        ["score", "entry_path", "caption_id"],
        limit,
        "place",
    )
    return top_hits.select(
        "install_id", "query_no", "place", "caption_id", "entry_path", "score"
    )
