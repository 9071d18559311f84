"""Score documents for toxicity and locate the offending sentences, training on document-level labels only.

This is multiple-instance learning. A logistic model scores each sentence from its words and word prefixes, and the
sentence scores are combined with a leaky noisy-OR: ``1 - (1 - leak) * prod(1 - p)``. The leak is the baseline toxicity
that no word explains. It is applied once per document, so length alone never makes a text toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realmlake.functions.columns import aggregate_by
from realmlake.llm.batches import (
    Words,
    counts_to_offsets,
    get_bytes_and_offsets,
    compute_minhashes,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
    hash_shingles,
    iter_text_slices,
    hash_strings,
)
from realmlake.llm.corpus import hash_sample, limit_arrow_batch_size, checkpoint_stage

THRESHOLD = 0.7

# Prefixes of these lengths approximate a word's stem, so unseen forms of a known word also match.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Minimum toxicity odds ratio for a feature. Common, weakly correlated words would otherwise add up in long texts.
_MIN_ODDS_RATIO = 8
# Fraction of a toxic document's sentences dropped at each training step, so one predictive word cannot mask another.
_DROPOUT = 0.4
_SCORE_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected words and stems, their weights, and the log odds of the leak."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    most_features: int = 4096,
    l1_penalty: float = 0.2,
) -> ToxicityModel:
    """Train on the texts for a hash-based sample of at most ``sample_size`` labels (``doc_id``, ``toxic`` 0 or 1).

    Spark selects the ``most_features`` words and stems most associated with toxic documents, and only their occurrences
    in the sample are collected to the driver. ``l1_penalty`` is the regularization strength; it favours a few words
    that explain many documents over the many words that merely co-occur with them.

    Rows with a null ID, label or text are ignored. Exact duplicates count once, as toxic if any copy is, and near
    duplicates count approximately once. With no toxic examples, the model flags nothing as toxic.
    """
    valid_labels = aggregate_by(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="max(toxic = 1)",
    )
    sampled_labels = hash_sample(valid_labels, sample_size)
    texts = (
        limit_arrow_batch_size(documents).select("doc_id", "text").where("text != ''")
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = _drop_near_duplicates(
        checkpoint_stage(aggregate_by(examples, ["text"], toxic="max(toxic)"))
    )
    features = _select_top_features(examples, most_features)
    schema = (
        "text_hash bigint, toxic boolean, sentence array<bigint>, feature array<bigint>"
    )
    bags = (
        examples.mapInArrow(partial(_build_feature_bags, features), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    weights, bias = _fit_noisy_or(bags, len(features), l1_penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the ``offending`` sentences for each row (``doc_id``, ``text``).

    Offending sentences individually score at least ``sentence_threshold``. Each has a ``score`` and ``start`` and
    ``end`` offsets in code points. Scoring uses the full text and nothing else. Null or blank text scores the leak
    probability. IDs may be null or duplicated, and empty input returns no rows. Other columns are ignored.
    """
    prediction = _build_score_column(model, sentence_threshold).alias("verdict")
    return (
        limit_arrow_batch_size(documents)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below the threshold, preserving all columns."""
    return limit_arrow_batch_size(documents).where(
        _build_score_column(model, threshold)["score"] < threshold
    )


@dataclass(frozen=True)
class _Sentences:
    """Sentences from a batch of texts. Words are dictionary-encoded, so features are computed once per distinct token."""

    values: pa.Array
    texts: np.ndarray
    word_counts: np.ndarray
    word_tokens: np.ndarray
    feature_counts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        """Split texts into sentences at line breaks and at whitespace following ``.``, ``!`` or ``?``."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_end = data == ord("\n")
        is_end[1:] |= (data[1:] <= ord(" ")) & np.logical_or.reduce(
            [data[:-1] == mark for mark in b".!?"]
        )
        sentence_offsets = np.union1d(np.flatnonzero(is_end) + 1, text_offsets)
        values = pa.LargeStringArray.from_buffers(
            len(sentence_offsets) - 1,
            pa.py_buffer(sentence_offsets),
            pa.py_buffer(data),
        )
        words = Words.of(values)
        tokens = words.values.dictionary_encode()
        text_ids = (
            np.searchsorted(text_offsets, sentence_offsets[:-1], side="right") - 1
        )
        return cls(
            values,
            text_ids,
            words.counts,
            tokens.indices.to_numpy(),
            *_extract_token_features(tokens.dictionary),
        )

    def occurrences(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and position in ``features`` of each occurrence of a feature selected by ``mask``."""
        counts = np.bincount(
            counts_to_group_ids(self.feature_counts)[mask],
            minlength=len(self.feature_counts),
        )
        counts_per_word = counts[self.word_tokens]
        positions = np.flatnonzero(mask)[
            concat_ranges(counts_to_offsets(counts)[self.word_tokens], counts_per_word)
        ]
        return (
            np.repeat(counts_to_group_ids(self.word_counts), counts_per_word),
            positions,
        )


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token feature counts and the feature hashes. Features are alphanumeric runs and their prefixes."""
    parts = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+", " ")
    )
    lengths = pc.utf8_length(parts.values).to_numpy()
    stems = [
        ~hash_strings(pc.utf8_slice_codeunits(parts.values, 0, length))
        for length in _STEM_LENGTHS
    ]
    has_feature = lengths[:, None] >= np.array([0, *_STEM_LENGTHS])
    counts = np.bincount(
        counts_to_group_ids(parts.counts), has_feature.sum(axis=1), len(tokens)
    ).astype(np.int64)
    return counts, np.stack([hash_strings(parts.values), *stems], axis=1)[
        has_feature
    ].view(np.int64)


def _find_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each feature in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(features, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate examples that share a label and a MinHash value, so heavily copied texts do not dominate training."""

    @F.arrow_udf("array<bigint>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        signatures = [
            compute_minhashes(*hash_shingles(texts[rows], 5), 4)
            for rows in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(signatures).tolist())

    text_hash = F.xxhash64("text")
    seen = set()
    duplicate_hashes = []
    for example_hash, toxic, signature in sorted(
        examples.select(text_hash, "toxic", minhash_udf("text")).collect()
    ):
        bucket_keys = {(toxic, *band) for band in enumerate(signature)}
        duplicate_hashes += [example_hash] * bool(bucket_keys & seen)
        seen |= bucket_keys
    duplicates = examples.sparkSession.createDataFrame(
        pa.table({"example": pa.array(duplicate_hashes, pa.int64())})
    )
    return examples.join(
        F.broadcast(duplicates), text_hash == duplicates.example, "left_anti"
    )


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxic documents, by log-likelihood ratio."""
    base_rate = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[0]
    counts = examples.mapInArrow(
        _count_document_frequencies, "feature bigint, toxic bigint, total bigint"
    )
    counts = aggregate_by(counts, ["feature"], toxic="sum(toxic)", total="sum(total)")
    non_toxic_term = f"if(toxic = total, 0, (total - toxic) * ln((1 - toxic / total) / {1 - base_rate}D))"
    log_likelihood_ratio = F.expr(
        f"toxic * ln(toxic / total / {base_rate}D) + {non_toxic_term}"
    )
    candidates = counts.where(
        f"toxic >= 2 AND toxic >= (total - toxic) * {_MIN_ODDS_RATIO * base_rate / (1 - base_rate)}D"
    )
    top_features = candidates.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        max_features
    )
    return np.array(sorted(row.feature for row in top_features.collect()), np.int64)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and total documents containing each feature, per batch slice."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            sentences = _Sentences.of(batch["text"][rows])
            toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)
            sentence_ids, positions = sentences.occurrences(
                np.ones(len(sentences.features), bool)
            )
            features, feature_ids = np.unique(sentences.features, return_inverse=True)
            pairs = np.sort(
                feature_ids[positions] * len(toxic) + sentences.texts[sentence_ids]
            )
            feature_ids, text_ids = np.divmod(pairs[find_run_starts(pairs)], len(toxic))
            count = partial(np.bincount, minlength=len(features))
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": count(feature_ids[toxic[text_ids]]),
                    "total": count(feature_ids),
                }
            )


def _build_feature_bags(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as the sentence and feature indices of its feature occurrences."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            sentences = _Sentences.of(batch["text"][rows])
            feature_ids = _find_feature_indices(sentences.features, features).astype(
                np.int64
            )
            sentence_ids, positions = sentences.occurrences(feature_ids >= 0)
            offsets = counts_to_offsets(
                np.bincount(
                    sentences.texts[sentence_ids], minlength=rows.stop - rows.start
                )
            )
            yield pa.record_batch(
                {
                    "text_hash": hash_strings(batch["text"][rows]).view(np.int64),
                    "toxic": batch["toxic"][rows],
                    "sentence": pa.ListArray.from_arrays(offsets, sentence_ids),
                    "feature": pa.ListArray.from_arrays(
                        offsets, feature_ids[positions]
                    ),
                }
            )


def _fit_noisy_or(
    bags: pa.Table, features: int, l1_penalty: float, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Maximize the L1-penalized likelihood of the labels with Adam, constraining weights to be non-negative.

    The *hazard* of a probability p is ``-ln(1 - p)``. Hazards are additive within a document, turning the product into a sum.
    """
    toxic = bags["toxic"].to_numpy()
    feature_ids = pc.list_flatten(bags["feature"]).to_numpy()
    bag_ids = counts_to_group_ids(pc.list_value_length(bags["feature"]).to_numpy())
    sentence_keys, sentence_ids = np.unique(
        bag_ids << 32 | pc.list_flatten(bags["sentence"]).to_numpy(),
        return_inverse=True,
    )
    text_ids = sentence_keys >> 32
    rng = np.random.default_rng(0)
    # The parameter vector holds the weights followed by the bias.
    params = np.r_[np.zeros(features), -3.0]
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        keep_mask = ~toxic[text_ids] | (rng.random(len(text_ids)) >= _DROPOUT)
        leak = np.logaddexp(0, params[-1])
        hazards_with_leak = np.logaddexp(
            0,
            params[-1] + np.bincount(sentence_ids, params[feature_ids], len(text_ids)),
        )
        total_hazards = leak + np.bincount(
            text_ids, keep_mask * (hazards_with_leak - leak), len(bags)
        )
        d_total = np.where(toxic, np.exp(-total_hazards) / np.expm1(-total_hazards), 1)
        d_hazard = d_total[text_ids] * keep_mask
        d_logits = d_hazard * -np.expm1(-hazards_with_leak)
        d_bias = d_logits.sum() + (d_total.sum() - d_hazard.sum()) * -np.expm1(-leak)
        gradient = (
            np.r_[np.bincount(feature_ids, d_logits[sentence_ids], features), d_bias]
            + l1_penalty
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _build_score_column(model: ToxicityModel, sentence_threshold: float) -> Column:
    @F.arrow_udf(_SCORE_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[rows], model, sentence_threshold)
                for rows in iter_text_slices(texts)
            ]
        )

    return score_udf("text")


def _score_texts(
    texts: pa.Array, model: ToxicityModel, sentence_threshold: float
) -> pa.StructArray:
    sentences = _Sentences.of(texts)
    feature_ids = _find_feature_indices(sentences.features, model.features)
    sentence_ids, positions = sentences.occurrences(feature_ids >= 0)
    logits = model.bias + np.bincount(
        sentence_ids, model.weights[feature_ids[positions]], len(sentences.texts)
    )
    leak = np.logaddexp(0, model.bias)
    hazards = np.logaddexp(0, logits) - leak
    sentence_scores = 1 - np.exp(-hazards)
    offending_ids = np.flatnonzero(sentence_scores >= sentence_threshold)
    offsets = counts_to_offsets(pc.utf8_length(sentences.values).to_numpy())
    starts = (
        offsets[offending_ids]
        - offsets[np.searchsorted(sentences.texts, sentences.texts[offending_ids])]
    )
    ends = (
        starts
        + pc.utf8_length(
            pc.ascii_rtrim_whitespace(sentences.values.take(offending_ids))
        ).to_numpy()
    )
    offending = pa.ListArray.from_arrays(
        counts_to_offsets(
            np.bincount(sentences.texts[offending_ids], minlength=len(texts))
        ),
        pa.StructArray.from_arrays(
            [starts, ends, sentence_scores[offending_ids]], ["start", "end", "score"]
        ),
    )
    document_scores = 1 - np.exp(
        -leak - np.bincount(sentences.texts, hazards, len(texts))
    )
    return pa.StructArray.from_arrays(
        [pa.array(document_scores), offending], ["score", "offending"]
    )
