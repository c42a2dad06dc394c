"""Weighted word shingles and their DartMinHash signatures. This code runs on executors.

See Christiani, "DartMinHash: fast sketching for weighted sets" (2020). Each possible element has a
(weight, rank) quadrant of pseudorandom points, called darts, determined only by its hash. A dart
hits a weighted set if it lies below the element's weight. The probability that two sets share
their lowest-ranked hit is exactly their weighted Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftlake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    expand_runs,
    to_list_array,
    mix64,
    salt_hashes,
    count_occurrences,
    hash_windows,
)

# CDF of Poisson(1), scaled to 63 bits.
_POISSON_CDF = (
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 15)])) * 2.0**63
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """A batch of ``size`` sets as parallel arrays: each element's set index (ascending), hash and weight."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def norms(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.size)


def build_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Build each text's lowercase ``width``-word shingles, weighted by count. Shorter texts yield one shingle."""
    words = Words(pc.utf8_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded_hashes = np.zeros(len(words) + width * len(texts), np.uint64)
    padded_hashes[np.arange(len(words)) + width * words.text] = words.hashes()
    text_ids, positions = expand_runs(np.maximum(words.counts - width + 1, 1))
    shingle_hashes = hash_windows(padded_hashes, width)[
        words.edges[text_ids] + width * text_ids + positions
    ]
    unique_idx, counts = count_occurrences(salt_hashes(shingle_hashes, text_ids))
    return WeightedSets(
        len(texts), text_ids[unique_idx], shingle_hashes[unique_idx], counts
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute each set's signature: the minimum rank of its dart hits in each of ``num_hashes`` buckets.

    About ``num_hashes * log(num_hashes)`` darts fill all buckets, so the cost per set is that plus the
    set size rather than their product. Sets with an empty bucket are retried with double the rank limit.
    """
    signatures = np.full((sets.size, num_hashes), np.inf)
    norms = sets.norms()
    expected_darts = num_hashes * (np.log(num_hashes) + 2)
    while (is_incomplete := np.isinf(signatures).any(axis=1) & (norms > 0)).any():
        pending = np.flatnonzero(is_incomplete[sets.owners])
        set_ids = sets.owners[pending]
        element_idx, darts, ranks = _generate_dart_hits(
            sets.elements[pending],
            sets.weights[pending],
            expected_darts / norms[set_ids],
        )
        buckets = (((darts & 0xFFFFFFFF) * num_hashes) >> 32).astype(np.int64)
        np.minimum.at(
            signatures.reshape(-1), set_ids[element_idx] * num_hashes + buckets, ranks
        )
        expected_darts *= 2
    return signatures


def band_keys(width: int, bands: int, band_size: int, texts: pa.Array) -> pa.Array:
    """Return one hash per LSH band of each text's signature."""
    ranks = compute_signatures(build_shingles(texts, width), bands * band_size).view(
        np.uint64
    )
    keys = (
        salt_hashes(mix64(ranks), np.arange(bands * band_size))
        .reshape(-1, band_size)
        .sum(axis=1)
    )
    return to_list_array(np.full(len(texts), bands), keys.view(np.int64))


def compute_weighted_jaccard(width: int, left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the exact weighted Jaccard similarity of each pair of texts."""
    a = build_shingles(left, width)
    b = build_shingles(right, width)
    keys = salt_hashes(a.elements, a.owners), salt_hashes(b.elements, b.owners)
    _, a_idx, b_idx = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    intersection = np.bincount(
        a.owners[a_idx], np.minimum(a.weights[a_idx], b.weights[b_idx]), a.size
    )
    return pa.array(intersection / (a.norms() + b.norms() - intersection))


def occurrences(width: int, texts: pa.Array) -> pa.Array:
    """Hash each shingle occurrence per text, producing unweighted sets that preserve weighted Jaccard similarity."""
    sets = build_shingles(texts, width)
    element_idx, occurrence_idx = expand_runs(sets.weights)
    return to_list_array(
        sets.norms().astype(np.int64),
        salt_hashes(sets.elements[element_idx], occurrence_idx).view(np.int64),
    )


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, hash and rank of every dart below its element's weight and rank limit.

    The plane is divided into unit cells, each with a Poisson number of uniformly distributed darts.
    """
    strip_elements, weight_offsets = expand_runs(np.ceil(weights).astype(np.int64))
    cell_strips, rank_offsets = expand_runs(
        np.ceil(rank_limits[strip_elements]).astype(np.int64)
    )
    cell_hashes = salt_hashes(
        salt_hashes(elements[strip_elements], weight_offsets)[cell_strips], rank_offsets
    )
    dart_cells, dart_idx = expand_runs(np.searchsorted(_POISSON_CDF, cell_hashes >> 1))
    darts = salt_hashes(cell_hashes[dart_cells], dart_idx)
    dart_strips = cell_strips[dart_cells]
    element_idx = strip_elements[dart_strips]
    dart_weights = weight_offsets[dart_strips] + (darts >> 32).view(np.int64) * 2.0**-32
    ranks = (
        rank_offsets[dart_cells]
        + (mix64(darts + GOLDEN_RATIO_64) >> 11).view(np.int64) * 2.0**-53
    )
    hit_idx = np.flatnonzero(
        (dart_weights < weights[element_idx]) & (ranks < rank_limits[element_idx])
    )
    return element_idx[hit_idx], darts[hit_idx], ranks[hit_idx]
