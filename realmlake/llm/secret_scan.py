"""Detect credentials in files and filter false positives with a random forest, scanning with built-in SQL functions only.

Two high-recall regexes extract candidates. The forest scores each candidate on its length, character class transitions,
dictionary word coverage, file path and surrounding words. The model is trained with MLlib on manually labelled
findings, and inference runs as a SQL expression.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import derive, with_columns_evaluated_once, literal
from realmlake.llm.corpus import (
    hash_sample,
    extract_matches,
    merge_spans,
    checkpoint_stage,
)
from realmlake.plans.joins import skew_join
from realmlake.plans.lookups import broadcast_if_small

# A candidate is the value in an assignment, or a long key-like string that is not a plain word.
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=:]|[=:] |[=:]["']|[=:] ["'])(?!//)[!#-&(-+\--:<-~]{8,}(?<!\.)"""
)
_KEY_LIKE_PATTERN = r"(?<![\w+/\x{80}-\x{10FFFF}-])(?=[\w+/-]{16})(?![A-Za-z][a-z/-]*+(?![\w+]))[\w+/-]++={0,2}"
_CANDIDATE_PATTERN = f"{_ASSIGNED_VALUE_PATTERN}|{_KEY_LIKE_PATTERN}"

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SecretModel:
    """A random forest, with the ``dictionary`` (``word``) and context tokens (``cues``) used to build its features.

    Each node is (feature, value, left, right): a candidate takes the left branch if its feature is at most the value.
    A leaf points to itself, and its value is the fraction of its training examples that are real secrets.
    """

    dictionary: DataFrame
    cues: Sequence[str]
    nodes: Sequence[tuple[int, float, int, int]]
    roots: Sequence[int]
    depth: int


def build_corpus_dictionary(documents: DataFrame, max_words: int = 50_000) -> DataFrame:
    """Return the most frequent ASCII alphabetic words in the corpus, lowercased, in a single ``word`` column."""
    pattern = f"[A-Za-z]{{{_SHORTEST_WORD},}}"
    words = documents.selectExpr(f"explode({extract_matches(pattern, 'text')}) AS word")
    counts = (
        words.where(f"length(word) <= {_LONGEST_WORD}")
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return checkpoint_stage(
        counts.orderBy(F.desc("count"), "word").limit(max_words).select("word")
    )


def find_candidates(files: DataFrame) -> DataFrame:
    """Extract candidate secrets from files (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, the ``value`` with its ``start`` and ``end`` offsets in code points, and the context
    ``before`` and ``after`` it on the same line. Add ``is_secret`` to these rows to use them as labelled findings.
    """
    df = with_columns_evaluated_once(
        files.select("doc_id", "path", "text"),
        found=extract_matches(_CANDIDATE_PATTERN, "text"),
    )
    df = df.where("size(found) > 0").selectExpr(
        "doc_id",
        "path",
        "md5(text) AS version",
        "found",
        f"split(text, {literal(_CANDIDATE_PATTERN)}) AS gaps",
    )
    candidate_sql = f"""struct(
        i AS number,
        value AS value,
        length(gaps[i]) + length(value) AS advance,
        substring_index(right(gaps[i], {_CONTEXT_CHARS}), '\\n', -1) AS before,
        substring_index(left(gaps[i + 1], {_CONTEXT_CHARS}), '\\n', 1) AS after)"""
    df = df.selectExpr(
        "doc_id",
        "path",
        "version",
        f"inline(transform(found, (value, i) -> {candidate_sql}))",
    )
    df = derive(
        df.distinct(),
        end="sum(advance) OVER (PARTITION BY doc_id, path, version ORDER BY number)",
    )
    return df.selectExpr(
        "doc_id",
        "path",
        "value",
        "`end` - length(value) AS start",
        "`end`",
        "before",
        "after",
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: DataFrame,
    sample_size: int = 20_000,
    max_cues: int = 64,
    trees: int = 30,
    depth: int = 10,
) -> SecretModel:
    """Train the model on a hash-based sample of at most ``sample_size`` distinct labelled findings.

    Expects ``value``, ``path``, ``before``, ``after`` and ``is_secret`` columns. The ``max_cues`` most discriminative
    path and context tokens become features. Findings with no value or label are skipped, and other nulls are treated
    as empty. With no training data, the model accepts every candidate.
    """
    valid_findings = findings.select("value", "path", "before", "after", "is_secret")
    valid_findings = valid_findings.where("value != '' AND is_secret IS NOT NULL")
    sample = checkpoint_stage(hash_sample(valid_findings, sample_size))
    positive_rate = sample.selectExpr("avg(int(is_secret))").first()[0]
    if positive_rate is None:
        return SecretModel(dictionary, [], [(0, 1.0, 0, 0)], [0], 1)
    cue_score = F.expr(
        f"abs(count_if(is_secret) - count(*) * {literal(positive_rate)}) / sqrt(count(*))"
    ).alias("lean")
    cue_scores = (
        sample.selectExpr("is_secret", f"explode({_context_tokens_sql()}) AS cue")
        .groupBy("cue")
        .agg(cue_score)
    )
    cues = [
        row.cue
        for row in cue_scores.orderBy(F.desc("lean"), "cue").limit(max_cues).collect()
    ]
    examples = _with_features(sample, dictionary, cues).selectExpr(
        "features", "double(is_secret) AS label"
    )
    # Bagging samples rows by position, so sort the bounded sample to make training deterministic.
    examples = checkpoint_stage(
        examples.orderBy("features", "label").limit(sample_size)
    )
    # Regression on 0/1 labels gives the same splits as Gini impurity, and each leaf predicts its positive rate.
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=0
    )
    forest = regressor.fit(examples.withColumn("features", array_to_vector("features")))
    nodes: list[tuple[int, float, int, int]] = []
    roots = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), nodes)
        for tree in forest.trees
    ]
    return SecretModel(dictionary, cues, nodes, roots, depth)


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Return the ``find_candidates`` columns plus the model's ``score``, from 0 to 1."""
    candidates = candidates.select(
        "doc_id", "path", "value", "start", "end", "before", "after"
    )
    feature, value, left, right = (literal(column) for column in zip(*model.nodes))
    next_node_sql = (
        f"if(features[{feature}[node]] <= {value}[node], {left}[node], {right}[node])"
    )
    leaf_sql = (
        f"aggregate(sequence(1, {model.depth}), root, (node, level) -> {next_node_sql})"
    )
    total_sql = f"aggregate({literal(model.roots)}, 0D, (total, root) -> total + {value}[{leaf_sql}])"
    features_df = _with_features(candidates, model.dictionary, model.cues)
    return with_columns_evaluated_once(
        features_df, score=f"{total_sql} / {len(model.roots)}"
    ).select(*candidates.columns, "score")


def scan_secrets(
    files: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return candidates scoring at least ``threshold``: ``doc_id``, ``path``, ``start``, ``end``, ``score``, ``hint``.

    The hint is the first quarter of the value, capped at four characters, so the report does not leak secrets. Null and
    empty texts yield no findings, and long texts are scanned in full. A null path contributes no tokens, IDs may be
    null, and duplicate rows are reported once. Empty input returns no rows. Other columns are ignored.
    """
    scored = score_candidates(checkpoint_stage(find_candidates(files)), model).where(
        F.col("score") >= threshold
    )
    hint_sql = "left(value, int(least(4, length(value) div 4))) AS hint"
    return scored.selectExpr("doc_id", "path", "start", "`end`", "score", hint_sql)


def _context_tokens_sql() -> str:
    """Build SQL for a candidate's context tokens: path words, nearby words, assignment operator and value prefix."""

    def tagged_tokens_sql(tag: str, column: str, pattern: str = "[a-z]+") -> str:
        words_sql = extract_matches(
            pattern, f"lower(regexp_replace({column}, '(?<=[a-z])(?=[A-Z])', ' '))"
        )
        return f"transform({words_sql}, word -> concat('{tag}:', word))"

    parts = [
        tagged_tokens_sql("path", "path"),
        tagged_tokens_sql("before", "before", "[a-z]+|[=:]"),
        tagged_tokens_sql("after", "after"),
    ]
    return f"array_distinct(concat({', '.join(parts)}, array(concat('begins:', left(value, 4)))))"


def _with_features(
    candidates: DataFrame, dictionary: DataFrame, cues: Sequence[str]
) -> DataFrame:
    def match_ratio_sql(pattern: str) -> str:
        return f"regexp_count(value, {literal(pattern)}) / length(value)"

    char_classes = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
    features = [
        "double(length(value))",
        *(
            match_ratio_sql(f"{left}(?={right})")
            for left in char_classes
            for right in char_classes
        ),
        match_ratio_sql(r"(.)(?=\1)"),
        match_ratio_sql("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio_sql("[0-9a-f]"),
        "coalesce(covered, 0) / length(value)",
    ]
    df = with_columns_evaluated_once(
        skew_join(
            candidates,
            _compute_dictionary_coverage(candidates, dictionary),
            ["value"],
            "left",
        ),
        cues=_context_tokens_sql(),
    )
    cue_flags_sql = (
        f"transform({literal(cues)}, cue -> double(array_contains(cues, cue)))"
        if cues
        else "array()"
    )
    return with_columns_evaluated_once(
        df, features=f"concat(array({', '.join(features)}), {cue_flags_sql})"
    )


def _compute_dictionary_coverage(
    candidates: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the characters of each distinct ``value`` that are ``covered`` by dictionary words."""
    lookahead_sql = (
        f"regexp_extract_all(lower(value), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1)"
    )
    values = derive(candidates.select("value").distinct(), id="md5(value)")
    starts = values.selectExpr("id", f"posexplode({lookahead_sql}) AS (start, letters)")
    starts = starts.where(f"length(letters) >= {_SHORTEST_WORD}")
    substrings = derive(
        starts, size=f"explode(sequence({_SHORTEST_WORD}, length(letters)))"
    )
    substrings = substrings.selectExpr(
        "id", "start", "start + size AS `end`", "left(letters, size) AS word"
    )
    coverage = merge_spans(
        substrings.join(
            broadcast_if_small(dictionary.select("word")), "word", "left_semi"
        ),
        ["id"],
    )
    return values.join(coverage, "id").select("value", "covered")


def _parse_tree(lines: Iterator[str], nodes: list) -> int:
    """Parse the next subtree of an MLlib debug string, append its nodes, and return the index of its root."""
    line, root_index = next(lines), len(nodes)
    nodes.append(None)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _parse_tree(lines, nodes)
        next(lines)
        nodes[root_index] = (
            int(split[1]),
            float(split[2]),
            left,
            _parse_tree(lines, nodes),
        )
    else:
        nodes[root_index] = (
            0,
            float(line.partition("Predict:")[2]),
            root_index,
            root_index,
        )
    return root_index
