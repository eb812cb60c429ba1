"""Represent batches of texts as flat NumPy arrays to avoid per-word Python loops in tasks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

# Texts are processed in chunks of about this size to keep the arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and position in that segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense 0-based integer codes, in order of first occurrence."""
    return pd.factorize(values)[0]


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. ``codes`` must come from ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into one or more slices of whole texts, each of about ``chunk_bytes`` bytes."""
    starts = flatten_to_bytes(texts)[1][:-1]
    splits = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches by applying ``iter_chunk_slices`` to their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


class TokenizedTexts:
    """A batch of texts split on whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``byte_bounds[t]``
    and has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_to_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    @cached_property
    def codes(self) -> np.ndarray:
        """The 0-based dictionary code of each word. Codes are only comparable within this batch."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        remaining = self.bounds[1:][self.text_of] - np.arange(len(self.starts))
        return np.flatnonzero(remaining >= width)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word span, deterministic across tasks."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Polynomial rolling hash (base GOLDEN_GAMMA, modulo 2**64) as a difference of prefix sums.
        size = len(self.codes) + 1
        powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
        inverses = np.cumprod(
            np.full(size, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(hashes[self.codes] * powers[:-1], out=prefix_sums[1:])
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])
