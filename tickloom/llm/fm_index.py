"""A word-level FM-index over one shard, with vectorized search across many passages.

The text and its suffix array are discarded after the build. The index stores the Burrows-Wheeler
transform and the document array as bit-packed wavelet trees, plus the longest common prefix (LCP)
array used to fall back after a mismatch (Ohlebusch, Gog and Kügel, "Computing Matching
Statistics and Maximal Exact Matches on Compressed Full-Text Indexes", 2010).

Suffix array intervals are stored as a two-row array holding the start and end for each search.
"""

import numpy as np

from tickloom.llm.words import sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._ones[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A sequence of integers below ``alphabet``, as one bit vector per level (a wavelet matrix)."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        symbols = symbols.astype(np.min_scalar_type(alphabet))
        for shift in reversed(range((alphabet - 1).bit_length())):
            bits = symbols & (1 << shift) > 0
            self._levels.append((1 << shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet), np.zeros(alphabet, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def smallest(self, intervals: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each non-empty interval."""
        min_symbols = np.zeros(intervals.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.ones_before(intervals)
            left = intervals - ones
            go_right = left[0] == left[1]
            intervals = np.where(go_right, level.zeros + ones, left)
            min_symbols += bit * go_right
        return min_symbols

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            ones = level.ones_before(positions)
            positions = np.where(symbols & bit, level.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """An FM-index over passages of word codes below ``alphabet``, each with a document number."""

    def __init__(
        self, codes: np.ndarray, sizes: np.ndarray, documents: np.ndarray, alphabet: int
    ):
        # Terminate each passage with sentinel 0 so that matches cannot cross passage boundaries.
        symbols = np.insert(codes + 1, sizes_to_offsets(sizes)[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(symbols)
        self._size = len(symbols)
        self._first_suffix = sizes_to_offsets(
            np.bincount(symbols, minlength=alphabet + 1)
        )
        self._preceding = WaveletTree(symbols[suffix_array - 1], alphabet + 1)
        doc_by_position = np.repeat(documents, sizes + 1)
        self._documents = WaveletTree(
            doc_by_position[suffix_array], int(documents.max()) + 1
        )
        self._common = np.pad(lcp, 1).astype(np.min_scalar_type(sizes.max()))
        self._lower_before = _previous_smaller_indices(self._common)
        self._lower_after = (
            self._size - _previous_smaller_indices(self._common[::-1])[::-1]
        )

    def matching_statistics(
        self, codes: np.ndarray, sizes: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return, per starting word, the length of the longest match in a lower-numbered document.

        Each passage is searched backward from its end. A step extends the match left by one word
        or, if no earlier document contains the result, shortens it from the right and retries.
        """
        match_lengths = np.zeros(len(codes), np.int64)
        offsets = sizes_to_offsets(sizes)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.tile([[0], [self._size]], len(sizes))
        lengths = np.zeros(len(sizes), np.int64)
        while (active := positions >= starts).any():
            if not active.all():
                starts, positions, intervals, lengths, documents = (
                    state.compress(active, -1)
                    for state in (starts, positions, intervals, lengths, documents)
                )
            symbols = codes[positions] + 1
            extended = self._first_suffix[symbols] + self._preceding.rank(
                symbols, intervals
            )
            matched = (extended[0] < extended[1]) & (
                self._documents.smallest(extended) < documents
            )
            match_lengths[positions[matched]] = lengths[matched] + 1
            positions = positions - (matched | (lengths == 0))
            parent_intervals, parent_lengths = self._parent(intervals)
            intervals = np.where(matched, extended, parent_intervals)
            lengths = np.where(matched, lengths + 1, parent_lengths)
        return match_lengths

    def _parent(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often."""
        boundary = np.where(
            self._common[intervals[0]] >= self._common[intervals[1]],
            intervals[0],
            intervals[1],
        )
        return (
            np.stack([self._lower_before[boundary], self._lower_after[boundary]]),
            self._common[boundary],
        )


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and each suffix's LCP with the next."""
    size = len(symbols)
    is_sentinel = symbols == 0
    rank = np.where(is_sentinel, np.cumsum(is_sentinel), symbols + size).astype(
        np.int32
    )
    suffix_array = np.argsort(rank)
    sorted_ranks = rank[suffix_array].astype(np.int64)
    level_ranks = []
    while not level_ranks or sorted_ranks[-1] < size - 1:
        keys = sorted_ranks << 32 | rank.take(
            suffix_array + (1 << len(level_ranks)), mode="clip"
        )
        level_ranks.append(rank)
        sort_order = np.argsort(keys, kind="stable")
        suffix_array = suffix_array[sort_order]
        sorted_ranks = sizes_to_offsets(np.diff(keys[sort_order]) > 0)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = sorted_ranks
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(level_ranks))):
        lcp += (1 << level) * (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        )
    return suffix_array, lcp


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous smaller value, or 0. ``values[0]`` must be 0."""
    prev_idx = np.where(values > 0, np.arange(len(values)) - 1, 0).astype(np.int32)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[prev_idx[pending]] >= values[pending]]):
        prev_idx[pending] = prev_idx[prev_idx[pending]]
    return prev_idx
