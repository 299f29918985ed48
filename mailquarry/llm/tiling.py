"""Running Karp-Rabin Greedy String Tiling between an item and a text (Wise, 1993).

The search length starts at the longest unmarked run and decreases. At each length, the rolling
hashes of the unmarked windows in both sequences are compared, and the longest matches are marked.
Matching pairs are never fully enumerated, so the cost of a phrase repeated in both sequences is the
sum of its occurrence counts rather than their product.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

from mailquarry.llm.words import HASH_BASE, sizes_to_offsets

Tile = tuple[int, int, int]

_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class _TokenSequence:
    """A token array with a ``marked`` mask and prefix sums for hashing any window."""

    def __init__(self, tokens: np.ndarray, marked: np.ndarray) -> None:
        self.tokens, self.marked = tokens, marked
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), HASH_BASE).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(tokens), _BASE_INVERSE).cumprod()

    def longest_free(self) -> int:
        """Return the length of the longest run of unmarked tokens."""
        boundaries = np.concatenate(
            [[-1], np.flatnonzero(self.marked), [len(self.marked)]]
        )
        return int((boundaries[1:] - boundaries[:-1]).max()) - 1

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of the given length."""
        marked_counts = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a previously unmarked window is still unmarked.

        Checking the endpoints is enough: an overlapping tile of the same length must cover one.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[Tile]:
    """Return ``(item_start, text_start, length)`` tiles for two arrays of unsigned token hashes.

    The longest unmarked match is tiled first. Ties go to the earliest position in the item, then in
    the text. Tokens are compared before marking, so hash collisions do not affect the result.
    """
    sequences = _TokenSequence(item, np.zeros(len(item), bool)), _TokenSequence(
        text, ~_fast_isin(text, item)
    )
    tiles, length = [], len(item) + 1
    while (
        length := _find_max_match_length(*sequences, min_tile, length - 1)
    ) >= min_tile:
        tiles += _mark_matches(*sequences, length)
    return tiles


def _find_max_match_length(
    item: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a hash.

    Return a value below ``min_length`` if there is no match.
    """
    # An unmarked run usually matches in full, so try the upper bound before bisecting.
    max_length = min(max_length, item.longest_free(), text.longest_free())
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if _fast_isin(text.free_windows(length)[1], item.free_windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Tile]:
    """Mark and yield all tiles of the given length."""
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    is_shared = _fast_isin(text_hashes, item_hashes)
    starts_by_hash = defaultdict(deque)
    for j, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(j)
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        if window_hash not in starts_by_hash or not item.is_free(i, length):
            continue
        candidates = starts_by_hash[window_hash]
        window = item.tokens[i : i + length]
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for j in candidates:
            if text.is_free(j, length) and np.array_equal(
                window, text.tokens[j : j + length]
            ):
                item.marked[i : i + length] = text.marked[j : j + length] = True
                yield i, j, length
                break


def _fast_isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but with much less overhead on short arrays."""
    test_values = np.sort(test_values)
    return test_values.searchsorted(values, "left") < test_values.searchsorted(
        values, "right"
    )
