"""Longest previous factor (LPF) arrays over a bounded batch of suffixes.

Among the suffixes that start before a given one, its longest common prefix (LCP) is with the nearest
on either side in suffix array order. See Crochemore and Ilie, "Computing longest previous
factor in linear time and applications", Information Processing Letters 2008.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix listed earlier in `starts`.

    Only the first `max_length` bytes are compared, which also caps the result. Every suffix must
    be at least that long.
    """
    suffix_array, lcp = build_suffix_array(data, starts, max_length)
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp[:-1])
    right_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[:0:-1])[::-1]
    lpf = np.empty(len(starts), dtype=np.int64)
    lpf[suffix_array] = np.maximum(left_lcp, right_lcp)
    return lpf


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its LCP array, the latter padded with a 0 at each end."""
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = prefixes.view(f"V{max_length}").ravel().argsort()
    prefixes = prefixes[suffix_array]
    is_mismatch = np.ones((len(starts) + 1, max_length + 1), dtype=bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:-1, :-1])
    return suffix_array, is_mismatch.argmax(axis=1)


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with the nearest entry to its left at a smaller position.

    Uses pointer jumping: each suffix starts at its left neighbour and follows the pointers of
    larger positions, tracking the minimum LCP along the path.
    """
    pointers = np.arange(-1, len(positions) - 1)
    lcp = adjacent_lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        lcp[active], pointers[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointers[skipped],
        )
    return lcp
