import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_rows
from tollgate.llm import queries, toxicity
from tollgate.llm.examples import sample_labelled_examples
from tollgate.llm.logistic import fit_logistic, sigmoid
from tollgate.llm.quality import QualityModel, fit_quality, score_quality
from tollgate.llm.toxicity import count_grams, fit_toxicity, score_toxicity

CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
QUERIES = [
    (queries.quality_scores, "quality", 5, 0, 0.3),
    (queries.toxicity_scores, "toxic", 3, 1, 0.7),
]
# Synthetic insults used only for testing.
INSULTS = ["blorgwit", "snarfle", "quxhead"]


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, label int")


def low_quality_text(seed):
    """Generate text that is deliberately corrupted in one of three ways."""
    words = random_text(seed, 80).split()
    variants = [
        [f"{word.upper()}?!" for word in words],
        sorted(words[:3] * 30),
        [" ; ".join(words)],
    ]
    return " ".join(variants[seed % 3])


def toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = random_text(seed, num_words).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.mark.parametrize("sample, accuracy", [("sf0.01", 0.85), ("sf0.1", 0.9)])
@pytest.mark.parametrize("query, label, folds, fold, threshold", QUERIES)
def test_held_out_accuracy_meets_minimum_for_each_class(
    spark, data_root, query, label, folds, fold, threshold, sample, accuracy
):
    data_dir = str(data_root / sample)
    scored_df = query(spark, data_dir)
    true_labels = dict(
        collect_rows(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", label)
    )
    correct_by_class = {0: [], 1: []}
    for doc_id, held_out, score, predicted in collect_rows(scored_df):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in true_labels:
            correct_by_class[true_labels[doc_id]].append(
                predicted == true_labels[doc_id]
            )
    assert min(np.mean(correct_by_class[0]), np.mean(correct_by_class[1])) >= accuracy
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("query, label, folds, fold, threshold", QUERIES)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_root, tmp_path, query, label, folds, fold, threshold
):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_label = F.when(held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores_before = dict(collect_rows(query(spark, str(data_dir)), "doc_id", "score"))
    scores_after = dict(collect_rows(query(spark, str(tmp_path)), "doc_id", "score"))
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


def test_rejects_low_quality_text_with_unseen_words(spark):
    rows = [
        (n, low_quality_text(n) if n % 4 == 0 else random_text(n, 80))
        for n in range(160)
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 4 != 0)) for n in range(100)])
    docs = documents(spark, rows)
    scores = dict(
        collect_rows(
            score_quality(docs, fit_quality(docs, labels_df)), "doc_id", "score"
        )
    )
    assert all((scores[n] >= 0.3) == (n % 4 != 0) for n in range(100, 160))


def test_knn_vote_matches_brute_force():
    rng = np.random.default_rng(0)
    raw_vectors = rng.random((2, 2000, 6))
    train_vectors, query_vectors = raw_vectors / np.linalg.norm(
        raw_vectors, axis=2, keepdims=True
    )
    labels = rng.integers(0, 2, len(train_vectors))
    scores = QualityModel(np.eye(6), train_vectors, labels).vote(
        query_vectors, neighbours=5, sharpness=2
    )
    for vector, score in zip(query_vectors, scores):
        similarities = (train_vectors * vector).sum(axis=1)
        nearest = similarities.argsort()[-5:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=similarities[nearest] ** 2)
        )


def test_knn_vote_includes_all_tied_neighbours():
    model = QualityModel(np.eye(1), np.ones((4, 1)), np.array([1, 0, 0, 0]))
    assert model.vote(np.ones((1, 1)), neighbours=1, sharpness=1).tolist() == [0.25]


def test_embedding_is_independent_of_other_texts_in_batch(spark):
    texts = [random_text(1, 50), "", random_text(1, 50), "an an", "an"]
    model = fit_quality(
        documents(spark, enumerate(texts)), create_labels_df(spark, [(0, 1), (3, 0)])
    )
    unbatched_embeddings = np.vstack([model.embed(pa.array([text])) for text in texts])
    assert model.embed(pa.array(texts)) == pytest.approx(unbatched_embeddings)


def test_logistic_regression_matches_newtons_method():
    rng = np.random.default_rng(0)
    features = rng.random((300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = rng.random(300) < sigmoid(features @ rng.normal(0, 3, 8))
    sample_weights = rng.random(300)
    actual = fit_logistic(
        (*features.nonzero(), features[features != 0]), 8, labels, sample_weights, 0.5
    )

    design = np.column_stack([features, np.ones(300)])
    ridge = np.diag([0.5] * 8 + [0])
    newton_coefs = np.zeros(9)
    for _ in range(20):
        probs = sigmoid(design @ newton_coefs)
        hessian = design.T * (sample_weights * probs * (1 - probs)) @ design + ridge
        gradient = design.T @ (sample_weights * (probs - labels)) + ridge @ newton_coefs
        newton_coefs -= np.linalg.solve(hessian, gradient)
    assert actual == pytest.approx(newton_coefs, abs=0.01)


@pytest.mark.parametrize("cells_per_shard", [2_000_000, 1_000])
def test_detects_toxicity_at_end_of_very_long_text(spark, monkeypatch, cells_per_shard):
    monkeypatch.setattr(toxicity, "CELLS_PER_SHARD", cells_per_shard)
    rows = [
        (n, toxic_text(n, 100) if n % 4 == 0 else random_text(n, 100))
        for n in range(240)
    ]
    labels_df = create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(240)])
    model = fit_toxicity(documents(spark, rows), labels_df)
    long_text = random_text(999, 40_000)
    unseen_df = documents(
        spark, [(0, long_text), (1, f"{long_text} SNARFLE\tblorgwit"), (2, None)]
    )
    scores = dict(collect_rows(score_toxicity(unseen_df, model), "doc_id", "score"))
    assert max(scores[0], scores[2]) < 0.3 and scores[1] > 0.7


def test_counts_ngrams_across_chunk_boundaries(monkeypatch):
    text = random_text(1, 30)
    padded = f" {text} "
    ngram_counts = Counter(
        padded[i : i + n]
        for n in toxicity.GRAM_LENGTHS
        for i in range(len(padded) - n + 1)
    )
    monkeypatch.setattr(toxicity, "STRETCH", 7)
    assert sorted(count_grams(text)[1]) == sorted(ngram_counts.values())


def test_labelled_examples_are_capped_and_deduplicated(spark):
    docs = documents(spark, [(n, f"text {min(n, 30)}") for n in range(60)])
    labels_df = create_labels_df(
        spark, [(n, 1) for n in range(60)] * 2 + [(None, 1), (1, None), (2, 7)]
    )
    assert sample_labelled_examples(docs, labels_df, 100).count() == 31
    assert 0 < sample_labelled_examples(docs, labels_df, 10).count() <= 10


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
@pytest.mark.parametrize(
    "labelled",
    [[], [(9004, 1)], [(9001, 0), (9004, 1), (9004, 0), (9005, None), (None, 1)]],
)
def test_handles_edge_case_rows_with_few_labels(spark, fit, score, labelled):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = collect_rows(
        score(docs, fit(docs, create_labels_df(spark, labelled))), "text", "score"
    )
    scores = dict(actual)
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[None] == scores[""]
    assert labelled or set(scores.values()) == {0.5}


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_handles_empty_table(spark, fit, score):
    docs = documents(spark, [])
    assert (
        collect_rows(score(docs, fit(docs, create_labels_df(spark, [(1, 1)]))), "score")
        == []
    )
