"""NumPy kernels for the Jaccard join: MinHash signatures, Bayesian pruning and exact similarity.

The pruning rule is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from mailquarry.llm.batches import find_group_offsets
from mailquarry.llm.words import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    rolling_hashes,
)

# A signature is 32 64-bit integers, each packing four 16-bit MinHash values. Each integer is one
# LSH band at high thresholds, and two or four bands at lower ones.
BANDS, BAND_VALUES = 32, 4
# Key columns of a tile: the texts in one pair of blocks within an LSH bucket.
TILE_KEYS = ("band", "bucket", "low_block", "high_block")

# Maximum allowed probability that a pair exactly at the threshold matches on no band.
_MAX_FALSE_NEGATIVE_RATE = 2e-4
_BANDS_PER_STEP = 8
_VALUES_PER_STEP = _BANDS_PER_STEP * BAND_VALUES
_HASH_MULTIPLIERS = (
    np.random.RandomState(0).randint(1 << 32, size=BANDS * BAND_VALUES, dtype="u4") | 1
)
_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has a single shingle containing all of them.
    """
    words = split_words(texts)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    window_hashes = rolling_hashes(padded_hashes, width)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - width + 1, 1)
    sorted_hashes = (
        np.sort(window_hashes[start:end]) for start, end in zip(starts, ends)
    )
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_hashes
    ]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the MinHash signature of each shingle set as a row of ``BANDS`` integers."""
    starts = sizes_to_offsets([len(shingles) for shingles in sets])[:-1]
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, starts)
        for multiplier in _HASH_MULTIPLIERS
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint16).view(np.int64)


def choose_band_size(threshold: float) -> int:
    """Return the most MinHash values per band that meet the false negative limit at ``threshold``."""
    for band_size in (BAND_VALUES, 2, 1):
        num_bands = BANDS * BAND_VALUES // band_size
        if (
            0 < threshold <= 1
            and (1 - threshold**band_size) ** num_bands <= _MAX_FALSE_NEGATIVE_RATE
        ):
            return band_size
    raise ValueError(f"The threshold must lie between 0.07 and 1, not at {threshold}")


def compute_min_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matches a pair needs after each step to avoid being pruned.

    With a uniform prior and m matches among n values, the posterior of the similarity is
    Beta(m + 1, n - m + 1), whose mass above t equals P(Binomial(n + 1, t) <= m).
    """

    def get_min_matches(n: int) -> int:
        binomial_pmf = (
            math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            for m in range(n)
        )
        return sum(
            posterior < tolerance for posterior in itertools.accumulate(binomial_pmf)
        )

    return [
        get_min_matches(n)
        for n in range(_VALUES_PER_STEP, BANDS * BAND_VALUES + 1, _VALUES_PER_STEP)
    ]


def filter_candidate_pairs(
    tiles: pa.RecordBatch, threshold: float, min_matches: list[int]
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` arrays of row indices for the pairs that may still reach the threshold.

    Signatures are compared in steps, and a pair is pruned as soon as it has too few matches. It is
    also dropped if it matches on an earlier band, because that band's tile handles it, or if both
    rows have the same nonzero ``settled`` ID, which marks them as resolved elsewhere.
    """
    band, size, settled = (
        tiles[name].to_numpy() for name in ("band", "size", "settled")
    )
    band_size = choose_band_size(threshold)
    all_equal = np.ones(band_size, bool).view(f"u{band_size}")
    min_hashes = tiles["signature"].flatten().to_numpy().view(np.uint16)
    chunks = (
        min_hashes.reshape(tiles.num_rows, -1, _VALUES_PER_STEP).swapaxes(0, 1).copy()
    )
    for pairs in _generate_candidate_pairs(tiles):
        pairs = pairs[
            :, (settled[pairs[0]] != settled[pairs[1]]) | (settled[pairs[0]] == 0)
        ]
        pairs = pairs[:, size[pairs].min(axis=0) / size[pairs].max(axis=0) >= threshold]
        matches = np.zeros(pairs.shape[1], np.int64)
        for step, (chunk, required) in enumerate(zip(chunks, min_matches)):
            is_equal = chunk.take(pairs[0], axis=0) == chunk.take(pairs[1], axis=0)
            matches += is_equal.sum(axis=1)
            band_matches = is_equal.view(all_equal.dtype) == all_equal
            first_band = step * band_matches.shape[1] + band_matches.argmax(axis=1)
            keep_mask = (matches >= required) & ~(
                band_matches.any(axis=1) & (first_band < band[pairs[0]])
            )
            pairs = pairs[:, keep_mask]
            matches = matches[keep_mask]
        yield pairs


def compute_jaccard(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of pairs in one tile using membership matrix products."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    rows = segment_ids(sizes_to_offsets(sizes))[is_shared[shingle_ids]]
    batch_ids, cols = np.divmod(
        sizes_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]],
        _SHINGLE_BATCH_SIZE,
    )
    left, right = pairs
    intersection = np.zeros(len(left))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        membership = np.zeros((len(sizes), cols[in_batch].max() + 1), np.float32)
        membership[rows[in_batch], cols[in_batch]] = 1
        intersection += (membership[: left.max() + 1] @ membership[right.min() :].T)[
            left, right - right.min()
        ]
    return intersection / (sizes[left] + sizes[right] - intersection)


def find_component_roots(num_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using ``pairs`` as edges."""
    roots = np.arange(num_rows)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return roots


def _generate_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the candidate pairs of each tile in batches of bounded size."""
    row_ids = np.arange(tiles.num_rows)
    tile_end, block_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            find_group_offsets(tiles, TILE_KEYS),
            find_group_offsets(tiles, [*TILE_KEYS, "block"]),
        )
    )
    is_same_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    first_candidate = np.where(is_same_block, row_ids + 1, block_end)
    pair_counts = tile_end - first_candidate
    for rows in np.split(
        row_ids, np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
    ):
        yield np.stack(
            [
                rows.repeat(pair_counts[rows]),
                concat_ranges(first_candidate[rows], pair_counts[rows]),
            ]
        )
