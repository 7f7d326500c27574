"""Order MinHash signatures of word shingles.

Each hash function samples the few shingles with the smallest hashes, and the signature combines
them in text order. Repeated shingles are distinguished by occurrence number. Two texts therefore
share a signature only if they agree in both content and order, as edit similarity requires.
See Marçais et al., "Locality-sensitive hashing for the edit distance", Bioinformatics 2019.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollgate.llm.alignment import hash_occurrences
from tollgate.llm.arrays import split_bytes, mix64, window_hashes
from tollgate.llm.words import split_words, stable_hashes

# Hash functions are applied to a text in batches that produce about this many values each.
HASH_BATCH_SIZE = 1 << 16


def word_codes(texts: pa.Array) -> pa.Array:
    """Encode each text as the 32-bit hashes of its lowercased words."""
    words = split_words(texts)
    hashes = stable_hashes(pc.utf8_lower(words.distinct)).astype(np.uint32)
    return split_bytes(hashes[words.codes], words.offsets)


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of `signatures` hashes, each over `sampled` shingles of `shingle_words` words.

    With the defaults, the probability that two long texts share no signature is 1 in 70,000 at
    edit similarity 0.8, and 1 in 100 billion at 0.9.
    """

    shingle_words: int = 5
    sampled: int = 3
    signatures: int = 32

    def shingles(self, codes: bytes) -> np.ndarray:
        """Return non-negative shingle hashes in order. Short texts are padded to one shingle."""
        words = np.frombuffer(codes.ljust(4 * self.shingle_words, b"\0"), np.uint32)
        return (window_hashes(words, self.shingle_words) >> np.uint64(1)).view(np.int64)

    def sign(self, texts: list[bytes]) -> np.ndarray:
        """Return one row of signatures per encoded text."""
        multipliers = window_hashes(np.arange(self.signatures), 1)[:, None] | np.uint64(
            1
        )
        samples = np.empty((len(texts), self.signatures, self.sampled), dtype=np.uint64)
        for sample, codes in zip(samples, texts):
            hashes = hash_occurrences(self.shingles(codes))
            batch_size = max(1, HASH_BATCH_SIZE // len(hashes))
            for start in range(0, self.signatures, batch_size):
                batch = slice(start, start + batch_size)
                sample[batch] = hashes[
                    self._least_in_order(hashes * multipliers[batch])
                ]
        signatures = multipliers.T
        for i in range(self.sampled):
            signatures = mix64(signatures + samples[:, :, i])
        return signatures.view(np.int64)

    def _least_in_order(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.arange(len(hashes))
        positions = np.empty((len(hashes), self.sampled), dtype=np.int64)
        for i in range(self.sampled):
            positions[:, i] = min_positions = hashes.argmin(axis=1)
            hashes[rows, min_positions] = np.iinfo(np.uint64).max
        positions.sort()
        return positions
