"""Banded edit distance, and similarity linking within a bounded set of sequences."""

from collections.abc import Iterator

import numpy as np

from tollgate.llm.arrays import occurrence_numbers, mix64

# Approximate cap on the symbol pairs compared in one diagonal extension step.
MAX_EXTENSION_CELLS = 1 << 18


def edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int | None:
    """Return the edit distance of two non-negative integer sequences, or None if above `limit`.

    Only visits the band of diagonals that an alignment within the limit can use, tracking the
    furthest row reached on each diagonal after each edit. See Ukkonen, "Algorithms for
    approximate string matching", Information and Control 1985.
    """
    rows, columns = len(left), len(right)
    target_diagonal = columns - rows
    if abs(target_diagonal) > limit:
        return None
    left = np.append(left, -1)
    right = np.append(right, -2)
    diagonals = np.arange(-limit - 1, limit + 2)
    last_row = np.minimum(rows, columns - diagonals)
    furthest = np.full(len(diagonals), -rows - columns - 2)
    furthest[limit + 1] = -1
    for edits in range(limit + 1):
        low = max(-edits, target_diagonal - (limit - edits), -rows) + limit + 1
        high = min(edits, target_diagonal + (limit - edits), columns) + limit + 2
        frontier = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        frontier = np.minimum(
            np.maximum(frontier, furthest[low - 1 : high - 1]), last_row[low:high]
        )
        _extend_diagonals(left, right, frontier, diagonals[low:high])
        furthest[low:high] = frontier
        if furthest[target_diagonal + limit + 1] == rows:
            return edits
    return None


def hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of times it has occurred before."""
    prior_counts = occurrence_numbers(shingles).view(np.uint64)
    return mix64(mix64(shingles.view(np.uint64)) + prior_counts)


def allowed_edits(length: int | np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance meeting `similarity`, given the longer sequence's length."""
    return np.floor((1 - similarity) * length + 1e-9).astype(np.int64)


def link_similar(
    sequences: list[np.ndarray],
    classes: np.ndarray,
    sides: np.ndarray,
    similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield enough index pairs to span the connected components of the similarity graph.

    Sequences in the same class are already connected, and those on the same non-zero side are
    compared elsewhere. A lower bound prunes pairs before they are enumerated or aligned: each
    occurrence-labelled shingle flips one bit of a bitmap, and one edit changes at most two bits.
    The few remaining candidates are then filtered by their exact count of shared shingles.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    shingle_hashes = [np.sort(hash_occurrences(sequence)) for sequence in sequences]
    bitmaps = _parity_bitmaps(shingle_hashes, 64 * (int(lengths.mean()) // 8 + 1))
    classes = classes.copy()
    for i in range(1, len(sequences)):
        is_comparable = (sides[:i] != sides[i]) | (sides[i] == 0)
        others = np.flatnonzero(is_comparable & (classes[:i] != classes[i]))
        limits = allowed_edits(np.maximum(lengths[others], lengths[i]), similarity)
        hamming_dists = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        slack = 2 * limits - hamming_dists - np.abs(lengths[others] - lengths[i])
        candidates = np.flatnonzero(slack >= 0)
        candidates = candidates[(-slack[candidates]).argsort()]
        while len(candidates):
            j = others[candidates[0]]
            limit = int(limits[candidates[0]])
            candidates = candidates[1:]
            shared = np.intersect1d(
                shingle_hashes[i], shingle_hashes[j], assume_unique=True
            )
            if max(lengths[i], lengths[j]) - len(shared) > limit:
                continue
            if edit_distance(sequences[i], sequences[j], limit) is not None:
                yield i, j
                classes[classes == classes[i]] = classes[j]
                candidates = candidates[classes[others[candidates]] != classes[i]]


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, frontier: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance `frontier` in place past matching symbols on each diagonal, in growing steps."""
    active = (left[frontier] == right[frontier + diagonals]).nonzero()[0]
    step = 16
    while len(active):
        step = min(4 * step, MAX_EXTENSION_CELLS // len(active) + 1)
        positions = frontier[active, None] + np.arange(step + 1)
        right_symbols = right.take(positions + diagonals[active, None], mode="clip")
        mismatches = left.take(positions, mode="clip") != right_symbols
        mismatches[:, step] = True
        match_lengths = mismatches.argmax(axis=1)
        frontier[active] += match_lengths
        active = active[match_lengths == step]


def _parity_bitmaps(shingle_hashes: list[np.ndarray], num_bits: int) -> np.ndarray:
    def build_bitmap(hashes: np.ndarray) -> np.ndarray:
        bit_positions = (hashes % np.uint64(num_bits)).view(np.int64)
        return np.packbits(np.bincount(bit_positions, minlength=num_bits) & 1).view(
            np.uint64
        )

    return np.stack([build_bitmap(hashes) for hashes in shingle_hashes])
