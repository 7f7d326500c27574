"""Quality scoring by weighted k-nearest-neighbour voting in a latent semantic space.

Each text is a bag of hashed terms: words, word shapes and repetition features. A truncated SVD of
the labelled texts' TF-IDF matrix defines the latent space. The labelled vectors are broadcast, so
every document is compared with all of them in blocks, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.arrays import split_bytes, occurrence_numbers, mix64, window_hashes
from tollgate.llm.examples import sample_labelled_examples
from tollgate.llm.frames import map_texts
from tollgate.llm.words import split_words, stable_hashes

WORD_TERMS = 1536
SHAPE_TERMS = 507
REPEAT_TERMS = 4
# The last term flags a text with no words.
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS + 1
# A word shape replaces each run of uppercase letters, other letters or digits with one symbol.
SHAPE_SYMBOLS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "0"}
# Cosine similarities are computed for this many text pairs per block.
BLOCK_PAIRS = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, with the examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space."""
        return _normalise_rows(term_frequencies(texts) @ self.projection)

    def vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the weighted fraction of label 1 among each vector's nearest neighbours."""
        scores = np.full(len(vectors), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if not len(self.labels):
            return scores
        kth = -min(neighbours, len(self.labels))
        block_rows = max(1, BLOCK_PAIRS // len(self.labels))
        for start in range(0, len(vectors), block_rows):
            similarities = vectors[start : start + block_rows] @ self.vectors.T
            cutoff = np.partition(similarities, kth)[:, kth, None]
            flat_idx = np.flatnonzero(similarities >= np.maximum(cutoff - 1e-9, 1e-6))
            row, example_idx = np.divmod(flat_idx, len(self.labels))
            weights = similarities[row, example_idx] ** sharpness
            total_weight = np.bincount(row, weights, len(similarities))
            positive_weight = np.bincount(
                row, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_rows],
                where=total_weight > 0,
            )
        return scores


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, dimensions: int = 64
) -> QualityModel:
    """Fit a quality model on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `label` (1 for good, 0 for bad). The limit also bounds the data
    collected (4 KB per example) and broadcast (`dimensions` doubles per example and per term).
    """

    def encode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            terms = term_frequencies(texts).astype(np.float16)
            yield split_bytes(terms.ravel(), np.arange(len(texts) + 1) * NUM_TERMS)

    examples = (
        sample_labelled_examples(docs, labels, max_examples)
        .withColumn("terms", map_texts(encode, "binary"))
        .select(F.xxhash64("text").alias("key"), "label", "terms")
        .toArrow()
    )
    if not examples.num_rows:
        return QualityModel(np.zeros((NUM_TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    order = np.lexsort([examples["label"], examples["key"]])
    terms = np.empty((len(order), NUM_TERMS), dtype=np.float32)
    for row, example_idx in zip(terms, order):
        row[:] = np.frombuffer(examples["terms"][example_idx].as_buffer(), np.float16)
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    terms *= idf
    components = _top_singular_vectors(_normalise_rows(terms), dimensions)
    vectors = _normalise_rows((terms @ components).astype(np.float64))
    return QualityModel(
        idf[:, None] * components, vectors, examples["label"].to_numpy()[order]
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 10, sharpness: float = 8.0
) -> DataFrame:
    """Add `score`, from 0 to 1: the weighted fraction of good texts among the nearest examples.

    Each example is weighted by its cosine similarity raised to `sharpness`. Ties with the k-th
    neighbour are included. A text with no similar example falls back to the smoothed positive rate,
    which is 0.5 without examples. So does a null or empty text, unless such texts were labelled.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(**broadcast_model.value)
        for texts in chunks:
            yield pa.array(
                local_model.vote(local_model.embed(texts), neighbours, sharpness)
            )

    return docs.withColumn("score", map_texts(score, "double"))


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency, with one row per text."""
    words = split_words(texts)
    text_idx = words.owners()
    lengths = np.diff(words.offsets)
    hashes = stable_hashes(pc.utf8_lower(words.distinct))
    terms = [
        (hashes % WORD_TERMS).astype(np.int64)[words.codes],
        WORD_TERMS + _shape_terms(words.distinct)[words.codes],
        WORD_TERMS
        + SHAPE_TERMS
        + _repeat_terms(hashes[words.codes] + text_idx.astype(np.uint64)),
    ]
    flat_idx = np.concatenate([text_idx * NUM_TERMS + term for term in terms])
    counts = np.bincount(flat_idx, minlength=len(texts) * NUM_TERMS).reshape(
        -1, NUM_TERMS
    )
    counts[:, -1] = lengths == 0
    frequencies = counts / np.maximum(lengths, 1)[:, None]
    return np.sqrt(frequencies, out=frequencies)


def _shape_terms(words: pa.Array) -> np.ndarray:
    length_bucket = np.log2(pc.utf8_length(words).to_numpy()).astype(np.uint64)
    for pattern, symbol in SHAPE_SYMBOLS.items():
        words = pc.replace_substring_regex(words, pattern, symbol)
    return (mix64(stable_hashes(words) + length_bucket) % SHAPE_TERMS).astype(np.int64)


def _repeat_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Flag whether each word equals the previous one (bit 0) or ends a repeated trigram (bit 1)."""
    terms = np.zeros(len(word_hashes), dtype=np.int64)
    terms[1:] += word_hashes[1:] == word_hashes[:-1]
    terms[2:] += 2 * (occurrence_numbers(window_hashes(word_hashes, 3)) > 0)
    return terms


def _top_singular_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Compute up to `k` leading right singular vectors by randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * k), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    components = basis @ vt[:k][singular_values[:k] > 1e-4 * singular_values[0]].T
    return components * matrix.any(axis=0)[:, None]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place. Rows with a near-zero norm are set to 0."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, np.where(norms > 1e-4, norms, np.inf), out=matrix)
