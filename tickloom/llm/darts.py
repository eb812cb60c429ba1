"""Weighted shingle sets, DartMinHash signatures, and exact weighted Jaccard clustering.

The signatures follow Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickloom.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    sizes_to_offsets,
    factorize,
    expand_segments,
    first_occurrence_mask,
    mix64,
)

# When few regions remain active, each generates several darts per iteration, up to this total.
DART_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class WeightedSets:
    """``count`` weighted sets, stored as parallel arrays of set index, element and weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's hashed shingles of ``shingle_size`` words, weighted by frequency.

    A shorter text, even an empty one, produces a single shingle.
    """
    tokens = TokenizedTexts(texts)
    set_ids, offsets = expand_segments(np.maximum(tokens.counts - shingle_size + 1, 1))
    starts = tokens.bounds[set_ids] + offsets
    shingles = tokens.span_hashes(
        starts, starts + np.minimum(tokens.counts, shingle_size)[set_ids]
    )
    codes = factorize(shingles + set_ids.view(np.uint64) * GOLDEN_GAMMA)
    is_first = first_occurrence_mask(codes)
    return WeightedSets(
        len(texts), set_ids[is_first], shingles[is_first], np.bincount(codes)
    )


def compute_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` values for each set.

    Two signatures match at a coordinate with probability equal to the weighted Jaccard similarity.

    Each element has a deterministic stream of darts, and a dart hits a set if it falls below the
    set's weight for that element. Each dart maps to one coordinate, which keeps the earliest hit.
    About num_hashes * ln(num_hashes) hits fill all coordinates, regardless of the set's size.
    """
    min_times = np.full((sets.count, num_hashes), np.inf)
    signatures = np.zeros((sets.count, num_hashes), np.uint64)
    sizes = sets.sizes()
    # Region r of an element spans the weights from 2**r - 1 to 2**(r + 1) - 1.
    element_idx, region_idx = expand_segments(
        np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
    )
    heights = np.ldexp(1.0, region_idx)
    regions = _Regions(
        owners=sets.owners[element_idx],
        seeds=mix64(sets.elements[element_idx] + region_idx.view(np.uint64)),
        heights=heights,
        covered=(sets.weights[element_idx] + 1) / heights - 1,
    )
    target_hits = num_hashes * (math.log(num_hashes) + 2)
    incomplete = sizes > 0
    while incomplete.any():
        active = np.flatnonzero(incomplete[regions.owners])
        _throw_darts(
            regions,
            active,
            target_hits / sizes[regions.owners[active]],
            min_times,
            signatures,
        )
        target_hits = 2 * target_hits
        incomplete = incomplete & np.isinf(min_times).any(axis=1)
    return signatures


@dataclass(frozen=True)
class _Regions:
    """Weight regions that the sets overlap, with the fraction of each ``covered`` by its set."""

    owners: np.ndarray
    seeds: np.ndarray
    heights: np.ndarray
    covered: np.ndarray


def _throw_darts(
    regions: _Regions,
    active: np.ndarray,
    time_limits: np.ndarray,
    min_times: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Generate darts up to each active region's time limit and record the earliest hits in place.

    A region's darts form a Poisson process that depends only on its seed. The 64 bits of a dart
    encode its inter-arrival time, its position in the region and its signature coordinate.
    """
    num_hashes = min_times.shape[1]
    min_times = min_times.reshape(-1)
    signatures = signatures.reshape(-1)
    elapsed, num_generated = np.zeros(len(active)), 0
    while len(active):
        batch_size = min(max(DART_BATCH_SIZE // len(active), 1), 256)
        counters = np.arange(
            num_generated + 1, num_generated + batch_size + 1, dtype=np.uint64
        )
        darts = mix64(regions.seeds[active] + (counters * GOLDEN_GAMMA)[:, None])
        intervals = (
            -np.log(((darts >> 32).view(np.int64) + 0.5) / 2**32)
            / regions.heights[active]
        )
        times = elapsed + (intervals.cumsum(axis=0) if batch_size > 1 else intervals)
        in_range = np.flatnonzero(times < time_limits)
        dart = darts.take(in_range)
        time = times.take(in_range)
        region = active.take(in_range, mode="wrap")
        bits = dart.view(np.int64)
        time[(bits >> 16 & 0xFFFF) >= regions.covered[region] * 2**16] = np.inf
        slots = regions.owners[region] * num_hashes + (
            (bits & 0xFFFF) * num_hashes >> 16
        )
        np.minimum.at(min_times, slots, time)
        earliest_idx = np.flatnonzero(min_times[slots] == time)
        signatures[slots[earliest_idx]] = dart[earliest_idx]
        pending = np.flatnonzero(times[-1] < time_limits)
        active = active[pending]
        elapsed = times[-1][pending]
        time_limits = time_limits[pending]
        num_generated += batch_size


def cluster_similar_sets(
    sets: WeightedSets, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the labels of sets whose exact weighted Jaccard similarity is at least ``threshold``.

    Each set gets the smallest label in its connected component. Pairs that already share a label
    are skipped, as are sets whose total overlap with all other sets cannot meet the threshold.
    """
    sizes = sets.sizes().astype(np.int64)
    codes = factorize(sets.elements)
    is_shared = np.bincount(codes)[codes] > 1
    set_ids = sets.owners[is_shared]
    codes = codes[is_shared]
    weights = sets.weights[is_shared]
    shared_weights = np.bincount(set_ids, weights, sets.count).astype(np.int64)
    counts = np.bincount(set_ids, minlength=sets.count)
    offsets = sizes_to_offsets(counts)
    labels = labels.copy()
    query_weights = np.zeros(len(is_shared), np.int64)

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    eligible_ids = np.flatnonzero(
        meets_threshold(shared_weights, sizes + shared_weights)
    )
    for i, query_id in enumerate(eligible_ids[:-1]):
        candidates = eligible_ids[i + 1 :]
        candidates = candidates[labels[candidates] != labels[query_id]]
        max_overlaps = np.minimum(shared_weights[candidates], shared_weights[query_id])
        candidates = candidates[
            meets_threshold(max_overlaps, sizes[candidates] + sizes[query_id])
        ]
        if not len(candidates):
            continue
        query_slice = slice(offsets[query_id], offsets[query_id + 1])
        query_weights[codes[query_slice]] = weights[query_slice]
        candidate_idx, positions = expand_segments(counts[candidates])
        element_idx = offsets[candidates][candidate_idx] + positions
        overlaps = np.bincount(
            candidate_idx,
            np.minimum(weights[element_idx], query_weights[codes[element_idx]]),
        )
        query_weights[codes[query_slice]] = 0
        matches = candidates[
            meets_threshold(
                overlaps.astype(np.int64), sizes[candidates] + sizes[query_id]
            )
        ]
        labels_to_merge = np.append(labels[matches], labels[query_id])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
