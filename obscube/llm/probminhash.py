"""Weighted word shingling, probability Jaccard similarity, and ProbMinHash signatures.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard
Index of Probability Distributions" (2018). When no shingle repeats, the similarity reduces to the standard
Jaccard index of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from obscube.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64, uniform

# Seed increment between a shingle's successive Poisson arrivals: 2**64 divided by the golden ratio.
_ARRIVAL_STEP = np.uint64(0x9E3779B97F4A7C15)

_COMMON_ONE_IN = 8
_BOUNDS_PER_BATCH = 1 << 20
# Safety margin that exceeds the float32 rounding error in a sum of weights.
_ROUNDING = 1e-3


class Shingles(NamedTuple):
    """Distinct shingles per text, stored as flat arrays. Each text's hashes are sorted and its weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at the given index."""
        span = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash all lowercased word n-grams of size ``width``. Shorter texts, including empty ones, yield one shingle.

    A shingle that occurs n times has weight ``1 + ln n``, so repeated boilerplate counts without dominating.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    word_offsets = lengths_to_offsets(pc.list_value_length(words).to_numpy())
    shingle_counts = np.maximum(np.diff(word_offsets) - width + 1, 1)
    offsets = lengths_to_offsets(shingle_counts)
    window_starts = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], shingle_counts
    )
    remaining_words = np.repeat(word_offsets[1:], shingle_counts) - window_starts
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        hashes = splitmix64(
            hashes
            + word_hashes.take(window_starts + i, mode="clip") * (i < remaining_words)
        )

    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts, append=len(hashes)))
    offsets = np.searchsorted(run_starts, offsets)
    weight_sums = np.add.reduceat(weights, offsets[:-1])
    return Shingles(
        hashes[run_starts], weights / np.repeat(weight_sums, np.diff(offsets)), offsets
    )


def compute_signatures(shingles: Shingles, slots: int) -> np.ndarray:
    """Compute a signature of ``slots`` hashes per text. Per-slot collision probability equals text similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random slot,
    and each slot keeps the shingle with the earliest arrival. Sampling stops for a shingle once it can no longer
    improve any slot of its text, so each text takes about ``shingles + slots * ln(slots)`` draws.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * slots, np.inf)
    signatures = np.zeros(n_texts * slots, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_ids = shingles.owners()
    last_times, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(
            n_draws, n_draws + max(1, n_draws // 3), dtype=np.uint64
        )
        draws = splitmix64(hashes + (draw_indices * _ARRIVAL_STEP)[:, None])
        times = last_times - np.cumsum(np.log(uniform(draws)), axis=0) / rates
        slot_indices = text_ids * slots + (
            (draws & 0xFFFFFF).view(np.int64) * slots >> 24
        )
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slot_indices])
        signatures[slot_indices.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, slots).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        n_draws += len(draw_indices)
    return signatures.reshape(n_texts, slots)


def band_keys(shingles: Shingles, n_bands: int, slots_per_band: int) -> np.ndarray:
    """Compute one row of LSH bucket keys per text by hashing each signature band with its band index."""
    banded = compute_signatures(shingles, n_bands * slots_per_band).reshape(
        -1, n_bands, slots_per_band
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(slots_per_band):
        keys = splitmix64(keys + banded[:, :, slot])
    return keys.view(np.int64)


def probability_jaccard(shingles: Shingles, x_id: int, y_id: int) -> float:
    """Compute the exact similarity of two texts: the sum over shared i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    After sorting by ``x / y``, the maximum is the y term for j < i and the x term for j >= i, so two cumulative
    sums replace the inner sum.
    """
    (x_hashes, x), (y_hashes, y) = shingles.of(x_id), shingles.of(y_id)
    positions = np.searchsorted(x_hashes, y_hashes)
    is_shared = x_hashes.take(positions, mode="clip") == y_hashes
    x, y = x[positions[is_shared]], y[is_shared]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = 1 - (np.cumsum(x) - x)
    y_prefix_sums = 1 - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def similarity_bounds(
    shingles: Shingles, query_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield upper bounds on each query text's similarity to all texts. Bounds are tight when no shingle repeats.

    If the shared shingles have total weights p and q in two texts, the similarity is at most ``pq / (p + q - pq)``.
    Common shingles contribute to p and q through matrix products, and rare ones through an inverted index.
    """
    n_texts = len(shingles.offsets) - 1
    text_ids = shingles.owners()
    weights = shingles.weights
    _, codes, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_common = doc_freqs * _COMMON_ONE_IN >= n_texts
    common_mask = is_common[codes]
    columns = np.cumsum(is_common)[codes] - 1
    weight_matrix = np.zeros((n_texts, is_common.sum()), np.float32)
    weight_matrix[text_ids[common_mask], columns[common_mask]] = weights[common_mask]
    incidence = np.sign(weight_matrix)
    postings = np.argsort(codes)
    posting_offsets = lengths_to_offsets(doc_freqs)

    for batch in np.array_split(
        query_ids, len(query_ids) * n_texts // _BOUNDS_PER_BATCH + 1
    ):
        for query_id, p, q in zip(
            batch,
            weight_matrix[batch] @ incidence.T,
            incidence[batch] @ weight_matrix.T,
            strict=True,
        ):
            rare = np.arange(shingles.offsets[query_id], shingles.offsets[query_id + 1])
            rare = rare[~common_mask[rare]]
            matches = postings[
                concat_ranges(posting_offsets[codes[rare]], doc_freqs[codes[rare]])
            ]
            p = (
                p
                + np.bincount(
                    text_ids[matches],
                    np.repeat(weights[rare], doc_freqs[codes[rare]]),
                    n_texts,
                )
                + _ROUNDING
            )
            q = (
                q
                + np.bincount(text_ids[matches], weights[matches], n_texts)
                + _ROUNDING
            )
            yield p * q / (p + q - p * q)
