"""Vectorized helpers for processing Arrow text batches within a task, without per-word Python loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from a slice fit in the CPU cache.
_SLICE_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split the rows into slices of about 1 MB of text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key. Each batch ends at the first key boundary after ``min_rows`` rows."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys, offset = batch[key].to_numpy(), 0
        boundaries = find_run_starts(keys)[int(keys[0] == last_key) :]
        while (
            split_idx := np.searchsorted(boundaries, offset + min_rows - buffered_rows)
        ) < len(boundaries):
            yield pa.concat_batches([*buffer, batch[offset : boundaries[split_idx]]])
            buffer = []
            buffered_rows = 0
            offset = boundaries[split_idx]
        buffer.append(batch[offset:])
        buffered_rows = buffered_rows + len(batch) - offset
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to a group index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.fill_null("").cast(pa.large_string())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, reading it in 8-byte chunks."""
    data, offsets = get_bytes_and_offsets(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    )
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[pos] & masks[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN
        )

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_indices] - 1) // 8
    string_ids = np.repeat(long_indices, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        string_ids,
        hash_chunks(
            starts[string_ids] + chunk_offsets, lengths[string_ids] - chunk_offsets
        ),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes. The result is indexed by window start."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    result = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        result *= _GOLDEN
        result += hashes[offset : offset + num_ngrams]
    return mix64(result)


@dataclass(frozen=True)
class Words:
    """A flat array of the words of several texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
        )

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each text's first word in ``values``."""
        return counts_to_offsets(self.counts)[:-1]


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word shingle hashes and per-text counts. Short non-empty texts are padded to one shingle."""
    words = Words.of(pc.utf8_lower(texts))
    padded_counts = np.maximum(words.counts, shingle_size)
    starts = counts_to_offsets(padded_counts)[:-1]
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = hash_strings(words.values)
    shingle_counts = np.where(words.counts > 0, padded_counts - shingle_size + 1, 0)
    return (
        hash_ngrams(padded_hashes, shingle_size)[concat_ranges(starts, shingle_counts)],
        shingle_counts,
    )


def compute_minhashes(
    shingles: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one MinHash signature per text from the output of ``hash_shingles``. Texts without words get zeros."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    shingles = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[non_empty]
    signatures = np.zeros((len(counts), num_hashes), np.uint32)
    for column, multiplier in enumerate(multipliers):
        signatures[non_empty, column] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return signatures
