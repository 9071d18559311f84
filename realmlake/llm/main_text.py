"""Extract the main text of web pages with a recurrent block labeller.

Each page is parsed into a sequence of text blocks. Block features include the tags and names on the DOM path and the
hashed words. A bidirectional LSTM labels each block using the whole page as context (Leonhardt, Anand and Khosla,
"Boilerplate removal using a neural sequence labeling model", WWW 2020).
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmlake.llm.batches import (
    Words,
    counts_to_offsets,
    counts_to_group_ids,
    iter_text_slices,
    hash_strings,
)
from realmlake.llm.corpus import hash_sample
from realmlake.llm.html_blocks import PATH_BITS, Block, parse_blocks
from realmlake.llm.page_examples import (
    generate_synthetic_example,
    label_by_landmarks,
    label_by_text,
)
from realmlake.llm.sequence_labeller import SequenceLabeller, train_labeller

_WORD_BUCKETS = 32
_MAX_PATH_FEATURES = 256
# Fallback vocabulary for synthetic pages when the sample contains no prose.
_FILLER_WORDS = [f"word{i}" for i in range(20_000)]


@dataclass(frozen=True)
class BlockModel:
    """A trained block labeller and the indices of the DOM path bits it uses as features (``marks``)."""

    marks: np.ndarray
    labeller: SequenceLabeller


def fit_block_model(
    pages: DataFrame,
    ground_truth_col: str | None = None,
    max_sample_pages: int = 300,
    max_page_bytes: int = 200_000,
    composed_pages: int = 2000,
    epochs: int = 6,
    seed: int = 0,
) -> BlockModel:
    """Train on a hash-based sample of up to ``max_sample_pages`` pages (``html``), each at most ``max_page_bytes``.

    ``ground_truth_col`` names a column of manually annotated main text. Unannotated pages are labelled from their HTML
    landmarks, or skipped if they have none. The sample is augmented with ``composed_pages`` synthetic pages (random
    layouts of the sampled prose), so even an empty table produces a model.
    """
    sample = pages.select(
        "html",
        (
            F.col(ground_truth_col) if ground_truth_col else F.lit(None).cast("string")
        ).alias("text"),
    )
    sample = hash_sample(
        sample.where(f"octet_length(html) <= {int(max_page_bytes)}"), max_sample_pages
    )
    examples = [
        label_by_landmarks(html) if text is None else label_by_text(html, text)
        for html, text in sample.collect()
    ]
    prose_words = [
        word
        for blocks, _ in examples
        for block in blocks
        if len(block.text) > 100
        for word in block.text.split()
    ]
    rng = Random(seed)
    examples += [
        generate_synthetic_example(prose_words or _FILLER_WORDS, rng)
        for _ in range(composed_pages)
    ]
    examples = [(blocks, labels) for blocks, labels in examples if any(labels)]
    bit_counts = Counter(
        bit
        for blocks, _ in examples
        for bit in np.flatnonzero(_unpack_path_bits(blocks)[0].any(axis=0))
    )
    path_bit_indices = np.array(
        [bit for bit, _ in bit_counts.most_common(_MAX_PATH_FEATURES)]
    )
    training_data = [
        (
            _extract_block_features(blocks, path_bit_indices).astype(np.float16),
            np.float32(labels),
        )
        for blocks, labels in examples
    ]
    return BlockModel(
        path_bit_indices,
        train_labeller(training_data, epochs, np.random.default_rng(seed)),
    )


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Replace the ``html`` column with ``text``: the blocks classified as main content, separated by blank lines.

    Null pages, empty pages and pages without main text produce an empty string. Malformed markup is parsed leniently,
    and long pages are not truncated. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output. Other columns pass through, except that an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(main_texts(htmls[rows].to_pylist(), model))
                for rows in iter_text_slices(htmls)
            ]
        )

    return pages.withColumn("text", extract("html")).drop("html")


def main_texts(htmls: Sequence[str | None], model: BlockModel) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [parse_blocks(html) for html in htmls]
    lengths = np.array([len(blocks) for blocks in pages])
    features = _extract_block_features(
        [block for blocks in pages for block in blocks], model.marks
    )
    content_masks = np.split(
        model.labeller.probabilities(features, lengths) >= 0.5,
        counts_to_offsets(lengths)[1:-1],
    )
    return [
        "\n\n".join(block.text for block, keep in zip(blocks, mask) if keep)
        for blocks, mask in zip(pages, content_masks)
    ]


def _unpack_path_bits(blocks: Sequence[Block]) -> tuple[np.ndarray, list[int]]:
    """Return a bit matrix with one row per distinct DOM path, and each block's row index in that matrix."""
    path_to_index: dict[int, int] = {}
    row_indices = [
        path_to_index.setdefault(block.path, len(path_to_index)) for block in blocks
    ]
    packed = np.frombuffer(
        b"".join(path.to_bytes(PATH_BITS // 8, "little") for path in path_to_index),
        np.uint8,
    )
    return np.unpackbits(packed, bitorder="little").reshape(-1, PATH_BITS), row_indices


def _extract_block_features(
    blocks: Sequence[Block], path_bit_indices: np.ndarray
) -> np.ndarray:
    """Return one feature row per block: path bits, hashed term frequencies, link density, length and DOM position."""
    path_bits, row_indices = _unpack_path_bits(blocks)
    words = Words.of(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    buckets = counts_to_group_ids(words.counts) * _WORD_BUCKETS + (
        hash_strings(words.values) % _WORD_BUCKETS
    ).astype(np.int64)
    bag_of_words = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    dom_features = np.array(
        [(block.link_share, block.left, block.entered) for block in blocks]
    ).reshape(-1, 3)
    word_counts = words.counts[:, None]
    # Saturate with tanh so that very large blocks and deep trees stay within the range seen in training.
    scaled_sizes = [
        np.tanh(np.log1p(word_counts) / 4),
        np.tanh(word_counts / 60),
        np.tanh(dom_features[:, 1:] / 2),
    ]
    return np.hstack(
        [
            path_bits[:, path_bit_indices][row_indices],
            bag_of_words / word_counts,
            dom_features[:, :1],
            *scaled_sizes,
        ],
        dtype=np.float32,
    )
