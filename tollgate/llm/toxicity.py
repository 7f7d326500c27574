"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios.

Each feature is an n-gram count multiplied by its ratio, and the classifier is a logistic
regression. See Wang and Manning, "Baselines and bigrams", ACL 2012.

A few words can make a long text toxic, so counts are normalised only by the square root of its
length. To stop noisy n-grams from accumulating, each ratio is first shrunk by its uncertainty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.arrays import GOLDEN_RATIO_64
from tollgate.llm.examples import sample_labelled_examples
from tollgate.llm.frames import map_texts, persist_intermediate
from tollgate.llm.logistic import fit_logistic, sigmoid

GRAM_LENGTHS = range(3, 7)
# Feature hash width, which bounds the model size regardless of the vocabulary.
HASH_BITS = 22
# Long texts are hashed in blocks of this many characters.
STRETCH = 1 << 16
# Per-text cap on an n-gram's count when estimating ratios: insults recur while noisy n-grams do
# not, but one repetitive text must not outweigh the others.
SATURATION = 3
# Ratios are shrunk towards 0 by DOUBT standard errors plus a fixed MARGIN.
DOUBT, MARGIN = 2.5, 0.5
# Counts are normalised to USUAL_LENGTH, after adding LENGTH_SMOOTHING to the text's length.
USUAL_LENGTH, LENGTH_SMOOTHING = 2_000, 200
# Sliding window size and overlap for long texts, in characters.
PASSAGE, PASSAGE_OVERLAP = 2_000, 50
# Approximate number of non-zero feature values in each task's regression.
CELLS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the informative n-grams, with their log-count ratios and learned weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `label` (1 for toxic). Counting and regression both run on the
    executors. The log loss is class-balanced, and `penalty` is the L2 regularisation strength.
    If no n-gram separates the classes, such as when one or both are missing, the model always
    predicts the smoothed toxic rate.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    n_clean, n_toxic = examples.agg(
        *(F.count_if(F.col("label") == y) for y in (0, 1))
    ).first()
    grams, ratios = _log_count_ratios(examples)
    if not len(grams):
        return ToxicityModel(
            grams, ratios, np.zeros(0), math.log((n_toxic + 1) / (n_clean + 1))
        )
    features = persist_intermediate(
        _scaled_features(examples, grams, ratios), "features"
    )
    coefs = _fit_averaged_regression(
        features, len(grams), n_clean / n_toxic, penalty / (n_clean + n_toxic)
    )
    return ToxicityModel(grams, ratios, coefs[:-1], coefs[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, without a shuffle.

    Long texts take the maximum score over the full text and its passages, so length cannot dilute
    toxic content. Case and whitespace are normalised. Null or empty text scores the same as any
    other text with no informative n-grams.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(**broadcast_model.value)
        matcher = _NgramMatcher(local_model.grams)
        coefs = local_model.ratios * local_model.weights

        def max_passage_score(text: str) -> float:
            return max(
                coefs[idx] @ counts
                for idx, counts in map(matcher.find, _iter_passages(text))
            )

        for texts in chunks:
            raw_scores = np.fromiter(
                map(max_passage_score, texts.to_pylist()), np.float64
            )
            yield pa.array(sigmoid(raw_scores + local_model.intercept))

    return docs.withColumn("score", map_texts(score_chunks, "double"))


def count_grams(
    text: str, hash_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Count a text's n-grams by hash, optionally restricted to those set in `hash_mask`."""
    padded = f" {' '.join(text.lower().split())} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    block_counts = []
    for start in range(0, len(code_points), STRETCH):
        block = code_points[start : start + STRETCH + GRAM_LENGTHS[-1]].astype(
            np.uint64
        )
        rolling_hash = block * GOLDEN_RATIO_64
        matches = []
        for length in range(2, GRAM_LENGTHS.stop):
            rolling_hash = (rolling_hash[:-1] + block[length - 1 :]) * GOLDEN_RATIO_64
            if length in GRAM_LENGTHS:
                hashes = (rolling_hash[:STRETCH] >> np.uint64(64 - HASH_BITS)).view(
                    np.int64
                )
                matches.append(
                    hashes if hash_mask is None else hashes[hash_mask[hashes]]
                )
        block_counts.append(
            np.unique(np.concatenate(matches, dtype=np.int32), return_counts=True)
        )
    if len(block_counts) == 1:
        return block_counts[0]
    grams, counts = map(np.concatenate, zip(*block_counts))
    grams, inverse_idx = np.unique(grams, return_inverse=True)
    return grams, np.bincount(inverse_idx, counts)


def _iter_passages(text: str) -> Iterator[str]:
    yield text
    if len(text) > PASSAGE:
        for start in range(0, len(text), PASSAGE - PASSAGE_OVERLAP):
            start = min(start, len(text) - PASSAGE)
            yield text[start : start + PASSAGE]


class _NgramMatcher:
    """Finds known n-grams in a text, returning their indices and length-normalised counts."""

    def __init__(self, grams: np.ndarray) -> None:
        self._grams = grams
        self._wanted = np.zeros(1 << HASH_BITS, dtype=bool)
        self._wanted[grams] = True

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = count_grams(text, self._wanted)
        scale = math.sqrt(USUAL_LENGTH / (len(text) + LENGTH_SMOOTHING))
        return self._grams.searchsorted(grams), counts * scale


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their shrunk log-count ratios, omitting those shrunk to 0."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_counts = np.zeros((2, 1 << HASH_BITS), dtype=np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                grams, occurrences = count_grams(text.as_py())
                label_counts[label][grams] += np.minimum(
                    occurrences, SATURATION
                ).astype(np.int32)
        grams = np.flatnonzero(label_counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [grams, *label_counts[:, grams]], ["gram", "clean", "toxic"]
        )

    sum_exprs = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        count_by_label, "gram int, clean int, toxic int"
    )
    counts = persist_intermediate(
        partial_counts.groupBy("gram").agg(*sum_exprs), "gram_counts"
    )
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not (total_clean and total_toxic):
        return np.zeros(0, dtype=np.int32), np.zeros(0)
    # Smooth in proportion to the class totals so that an unseen n-gram has a log ratio of 0.
    toxic_share = total_toxic / (total_clean + total_toxic)
    clean = F.col("clean") + 2 * (1 - toxic_share)
    toxic = F.col("toxic") + 2 * toxic_share
    ratio = F.log(toxic / total_toxic) - F.log(clean / total_clean)
    shrunk_abs = F.abs(ratio) - DOUBT * F.sqrt(1 / toxic + 1 / clean) - MARGIN
    informative = counts.filter(shrunk_abs > 0).select(
        "gram", (F.signum(ratio) * shrunk_abs).alias("ratio")
    )
    table = informative.toArrow().sort_by("gram")
    return table["gram"].to_numpy(), table["ratio"].to_numpy()


def _scaled_features(
    examples: DataFrame, grams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    def vectorise(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _NgramMatcher(grams)
        for texts in chunks:
            matches = list(map(matcher.find, texts.to_pylist()))
            indices = pa.array([idx.astype(np.int32) for idx, _ in matches])
            values = pa.array(
                [(ratios[idx] * counts).astype(np.float32) for idx, counts in matches]
            )
            yield pa.StructArray.from_arrays([indices, values], ["places", "values"])

    vector = map_texts(vectorise, "places array<int>, values array<float>").alias(
        "vector"
    )
    keyed = examples.select(F.xxhash64("text", "label").alias("key"), "label", vector)
    return keyed.select("key", "label", "vector.*")


def _fit_averaged_regression(
    features: DataFrame,
    n_features: int,
    toxic_weight: float,
    penalty_per_example: float,
) -> np.ndarray:
    """Fit a logistic regression on each random shard and return the averaged coefficients."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        indices, values = (
            shard[name].combine_chunks() for name in ("places", "values")
        )
        columns = (
            indices.value_parent_indices(),
            indices.flatten().cast("int64"),
            values.flatten(),
        )
        coo_arrays = tuple(col.to_numpy() for col in columns)
        labels = shard["label"].to_numpy()
        sample_weights = np.where(labels == 1, toxic_weight, 1.0)
        coefs = fit_logistic(
            coo_arrays,
            n_features,
            labels,
            sample_weights,
            penalty_per_example * len(labels),
        )
        return pa.table({"place": np.arange(n_features + 1), "weight": coefs})

    n_shards = math.ceil(
        features.agg(F.sum(F.size("places") + 1)).first()[0] / CELLS_PER_SHARD
    )
    by_shard = features.withColumn("shard", F.pmod("key", F.lit(n_shards))).groupBy(
        "shard"
    )
    shard_coefs = by_shard.applyInArrow(fit_shard, "place bigint, weight double")
    mean_coefs = (
        shard_coefs.groupBy("place")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return mean_coefs["weight"].to_numpy()
