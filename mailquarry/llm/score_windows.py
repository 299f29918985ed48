"""Streaming top-N selection over multiple score ranges."""

import numpy as np


class WindowedTopN:
    """Tracks the ``n`` highest scores seen so far in each window's range ``[low, high]``.

    Ties are broken by the smaller id, so the result is independent of input order. Once a window is
    full, its lowest score becomes the effective ``low``, which filters out almost all later rows.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, n: int) -> None:
        self._low = low[:, None]
        self._high = high[:, None]
        # Empty slots hold ``low - 1`` and the minimum id, so out-of-range rows never displace them.
        self._scores = np.repeat(self._low - 1, n, axis=1)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).min)

    def offer(self, windows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in new candidates. ``scores`` has one row per window and one column per id."""
        top_scores = self._scores[windows]
        top_ids = self._ids[windows]
        cutoff_score = top_scores[:, -1:]
        cutoff_id = top_ids[:, -1:]
        is_candidate = (scores >= cutoff_score) & (scores <= self._high[windows])
        if np.count_nonzero(is_candidate) > top_scores.size:
            # Duplicates of a frequent vector all tie. Apply the tie-break early to sort fewer rows.
            is_candidate &= (scores > cutoff_score) | (ids < cutoff_id)
        row_indices, col_indices = np.divmod(np.flatnonzero(is_candidate), len(ids))
        if not len(row_indices):
            return

        num_windows, n = top_scores.shape
        all_rows = np.append(np.repeat(np.arange(num_windows), n), row_indices)
        all_scores = np.append(top_scores, scores[row_indices, col_indices])
        all_ids = np.append(top_ids, ids[col_indices])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        top_indices = order[
            all_rows[order].searchsorted(np.arange(num_windows))[:, None] + np.arange(n)
        ]
        self._scores[windows], self._ids[windows] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, id and score of every occupied slot."""
        is_occupied = self._scores >= self._low
        return (
            is_occupied.nonzero()[0],
            self._ids[is_occupied],
            self._scores[is_occupied],
        )
