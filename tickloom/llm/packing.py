"""Sequence packing with the best-two-fit bin packing algorithm (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. If space remains, its shortest piece is
replaced by the two unpacked pieces that best fill the resulting gap, provided they waste less space.

The algorithm depends only on lengths, so it runs on their histogram and repeats each packing pattern
while enough pieces remain. This packs the corpus globally from at most ``capacity`` counts, with no
waste at partition boundaries. Spark then numbers the pieces of each length and assigns placements.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.corpus import unpack_row, pack_row
from tickloom.operators.literals import literal_table
from tickloom.operators.ordering import with_positions
from tickloom.operators.skew import join_lookup
from tickloom.sources.scratch import materialize_to_table

# Pieces of ``length`` with positions in [``first``, ``end``) are placed contiguously from
# ``first_offset``, in ``repeats`` sequences numbered from ``first_sequence``.
PLACEMENT_SCHEMA = dict.fromkeys(
    ("length", "first", "end", "first_offset", "repeats", "first_sequence"), "bigint"
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece from ``tokenize_to_pieces``.

    Pieces are contiguous from offset 0. Equal-length pieces are ordered by a hash of ``doc_id`` and
    ``piece``, so the result does not depend on partitioning; duplicates are placed separately.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved.
    Empty input produces empty output.
    """
    keyed = pieces.select(
        pack_row(),
        col("length").cast("bigint").alias("length"),
        xxhash64("doc_id", "piece").alias("turn"),
    )
    is_valid = col("length").between(1, capacity)
    error = raise_error(f"Every piece needs a length from 1 to {capacity}")
    validated = keyed.withColumn(
        "length", when(is_valid, col("length")).otherwise(error)
    )
    numbered = with_positions(validated, ["length"], ["turn"])
    histogram = dict(numbered.groupBy("length").count().collect())
    placements = literal_table(
        pieces.sparkSession, _plan_placements(histogram, capacity), PLACEMENT_SCHEMA
    )
    matched = join_lookup(numbered, placements, ["length"]).filter(
        "position >= first AND position < end"
    )
    packed = matched.selectExpr(
        "row",
        "first_sequence + (position - first) % repeats AS sequence_id",
        "first_offset + (position - first) div repeats * length AS offset",
    )
    return unpack_row(packed, "sequence_id", "offset")


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Apply ``pack_pieces`` to pieces that include token ids, shuffling the ids only once."""
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize_to_table(pieces.select(pack_row(), row_id), "token-ids")
    placements = pack_pieces(
        materialized.select("serial", "row.doc_id", "row.piece", "row.length"), capacity
    )
    return unpack_row(
        materialized.join(placements.hint("merge"), "serial"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, tail) -> head || tail) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns covering all pieces, as (counts by length, number of sequences)."""
    remaining = _RemainingPieces(histogram)
    while remaining.lengths:
        pattern, free_space = Counter(), capacity
        while length := remaining.longest_within(free_space):
            pattern[length] = min(remaining.counts[length], free_space // length)
            remaining.take(length, pattern[length])
            free_space -= length * pattern[length]
        shortest = min(pattern)
        # Never swap out the only piece: it is the longest remaining and only gets harder to place.
        if free_space and pattern.total() > 1:
            pair = remaining.fullest_pair(shortest + free_space)
            if sum(pair) > shortest:
                for length, count in [(shortest, -1), (pair[0], 1), (pair[1], 1)]:
                    pattern[length] += count
                    remaining.take(length, count)
        pattern = +pattern
        extra_repeats = min(
            remaining.counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining.take(length, count * extra_repeats)
        yield pattern, 1 + extra_repeats


class _RemainingPieces:
    """Tracks unpacked pieces as ``counts`` by length and a sorted list of remaining ``lengths``."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def take(self, length: int, count: int) -> None:
        """Remove pieces, or put them back if ``count`` is negative."""
        if count and not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] -= count
        if count and not self.counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]

    def longest_within(self, free_space: int) -> int | None:
        """Return the longest remaining length that fits in ``free_space``, or None."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else None

    def fullest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits, or ``()`` if no pair fits."""
        lengths = np.array(
            self.lengths[: bisect_right(self.lengths, free_space)], np.int64
        )
        short_idx = np.arange(bisect_right(self.lengths, free_space // 2))
        long_idx = (
            np.searchsorted(lengths, free_space - lengths[short_idx], "right") - 1
        )
        # Only the last candidate can pair with itself, which requires two pieces of that length.
        if (
            len(short_idx)
            and long_idx[-1] == short_idx[-1]
            and self.counts[lengths[long_idx[-1]]] < 2
        ):
            short_idx = short_idx[:-1]
            long_idx = long_idx[:-1]
        if not len(short_idx):
            return ()
        best = np.argmax(lengths[short_idx] + lengths[long_idx])
        return int(lengths[short_idx[best]]), int(lengths[long_idx[best]])


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    placed_counts, next_sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first = placed_counts[length]
            placed_counts[length] += count * repeats
            yield length, first, placed_counts[
                length
            ], offset, repeats, next_sequence_id
            offset += length * count
        next_sequence_id += repeats
