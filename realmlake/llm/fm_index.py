"""A compressed full-text index (FM-index) over the words of one shard, with batched passage search.

It stores the Burrows-Wheeler transform in a wavelet tree, along with the longest common prefix (LCP) array, but neither
the text nor its suffix array (Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on
compressed full-text indexes", SPIRE 2010).
"""

import numpy as np

from realmlake.llm.batches import counts_to_offsets, concat_ranges, find_run_starts


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little"
        ).view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & ((1 << (positions & 63)) - 1).view(np.uint64)
        )


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix, with one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        symbol_offsets = counts_to_offsets(np.bincount(symbols))
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self.levels.append(
                (BitVector(is_set), len(is_set) - np.count_nonzero(is_set))
            )
            symbols = np.r_[symbols[~is_set], symbols[is_set]]
        leaf_starts = find_run_starts(symbols)
        self.leaf_shift = symbol_offsets[:-1]
        self.leaf_shift[symbols[leaf_starts]] -= leaf_starts

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus each symbol's rank at its position."""
        for bit, (bit_vector, num_zeros) in enumerate(self.levels):
            ranks = bit_vector.rank(positions)
            positions = np.where(
                symbols >> bit & 1, num_zeros + ranks, positions - ranks
            )
        return positions + self.leaf_shift[symbols]


class LcpTree:
    """A range-minimum segment tree over the LCP array (common prefix lengths, in words, of adjacent sorted suffixes)."""

    def __init__(self, lcp: np.ndarray):
        self.leaves = 1 << (len(lcp) + 1).bit_length()
        self.tree = np.full(
            2 * self.leaves, -1, np.min_scalar_type(-1 - lcp.max(initial=0))
        )
        self.tree[self.leaves + 1 :][: len(lcp)] = lcp
        width = self.leaves
        while width := width // 2:
            children = self.tree[2 * width : 4 * width]
            self.tree[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and their match lengths, shortening each match until more suffixes share it."""
        lengths = self.tree[intervals + self.leaves].max(axis=0)
        return (
            np.stack(
                [
                    self._smaller(intervals[0], lengths, -1),
                    self._smaller(intervals[1], lengths, 1),
                ]
            ),
            lengths,
        )

    def _smaller(self, starts: np.ndarray, limits: np.ndarray, step: int) -> np.ndarray:
        """Find the nearest position in the direction of ``step`` whose LCP value is below the limit."""
        nodes = starts + self.leaves
        backward = int(step < 0)
        ascending = np.flatnonzero(self.tree[nodes] >= limits)
        while len(ascending):
            adjacent = nodes[ascending] + step
            nodes[ascending] = np.where(
                adjacent & 1 == backward, adjacent >> 1, adjacent
            )
            ascending = ascending[self.tree[nodes[ascending]] >= limits[ascending]]
        descending = np.flatnonzero(nodes < self.leaves)
        while len(descending):
            near_child = 2 * nodes[descending] + backward
            nodes[descending] = np.where(
                self.tree[near_child] < limits[descending],
                near_child,
                near_child + step,
            )
            descending = descending[nodes[descending] < self.leaves]
        return nodes - self.leaves


class FmIndex:
    """An FM-index of non-empty passages, given as a flat array of ``words`` (IDs from 1) and passage ``lengths``.

    A passage flagged as ``repeated`` counts as two occurrences.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, repeated: np.ndarray):
        text = np.zeros(len(words) + len(lengths), np.int64)
        text[concat_ranges(counts_to_offsets(lengths + 1)[:-1], lengths)] = words
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.prefix_lengths = LcpTree(lcp)
        self.repeated = BitVector(np.repeat(repeated, lengths + 1)[suffix_array])

    def matching_statistics(
        self, words: np.ndarray, lengths: np.ndarray, occurrences: int
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word that is indexed at least ``occurrences`` times.

        Backward search runs on all passages in lockstep. Each step either extends a match by one word on the left or
        shortens it on the right, so a passage takes at most two steps per word. All words must be in the vocabulary.
        """
        statistics = np.zeros(len(words), np.int64)
        offsets = counts_to_offsets(lengths)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        match_lengths = np.zeros(len(lengths), np.int64)
        intervals = np.repeat([[0], [self.size]], len(lengths), axis=1)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals.compress(active, axis=1)
            extended = self.transform.sorted_position(words[positions], intervals)
            low, high = extended + self.repeated.rank(extended)
            can_extend = high - low >= occurrences
            must_shrink = ~can_extend & (match_lengths > 0)
            intervals = np.where(can_extend, extended, intervals)
            match_lengths = match_lengths + can_extend
            statistics[positions] = match_lengths
            intervals[:, must_shrink], match_lengths[must_shrink] = (
                self.prefix_lengths.enclosing(intervals[:, must_shrink])
            )
            positions = positions - ~must_shrink
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    Each 0 terminates a passage and is ranked as a unique sentinel, so common prefixes never cross passage boundaries.
    """
    keys = np.where(text == 0, np.arange(len(text)) - len(text), text)
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(len(text), np.int64)
        ranks[suffix_array] = counts_to_offsets(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == len(text) - 1:
            break
        keys = ranks * len(text) + np.roll(ranks, -(1 << len(ranks_by_level)))
        ranks_by_level.append(ranks.astype(np.int32))
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
