import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_rows
from tollgate.llm import queries
from tollgate.llm.neighbours import build_index, measure_recall, search_index
from tollgate.llm.pruned_graph import build_graph, prune, scale_vectors

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_vectors(kind, count=3_000):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((count, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(count, 1))
    elif kind == "clusters":
        vectors = vectors[rng.integers(0, 40, count)] + 0.1 * vectors
    elif kind == "positive":
        vectors = np.abs(vectors)
    elif kind == "copies":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def compute_recall(results, vectors, k):
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    assert all(
        score == pytest.approx(dot_products[query, hit])
        for query, _, hit, score in results
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    np.fill_diagonal(dot_products, -np.inf)
    query_ids = range(0, len(vectors), 20)
    ground_truth = {
        (q, hit)
        for q in query_ids
        for hit in (-dot_products[q].round(9)).argsort(kind="stable")[:k]
    }
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    return len(ground_truth & {(query, hit) for query, _, hit, _ in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(
    "kind", ["random", "uneven lengths", "clusters", "positive", "copies"]
)
def test_recall_against_brute_force(spark, kind):
    vectors = generate_vectors(kind)
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings_df, shard_rows=1_500)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index.agg(F.sum(F.size("vec_ids"))).first()[0] == len(vectors)
    assert (
        compute_recall(
            collect_rows(search_index(index, query_df, 20, block_rows=60)), vectors, 20
        )
        >= 0.97
    )


def test_beam_width_increases_when_recall_is_low(spark):
    vectors = np.random.default_rng(0).standard_normal((2_000, 256)).astype(np.float32)
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings_df, degree=8)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            collect_rows(search_index(index, query_df, 20, min_recall=0)), vectors, 20
        )
        < 0.85
    )
    assert (
        compute_recall(collect_rows(search_index(index, query_df, 20)), vectors, 20)
        >= 0.93
    )


def test_measured_recall_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = np.array(
        [vector for _, vector in collect_rows(embeddings_df, "vec_id", "embedding")]
    )
    recall = compute_recall(
        collect_rows(queries.nearest_neighbours(spark, data_dir)), vectors, 20
    )
    assert recall >= 0.97
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert measure_recall(build_index(embeddings_df), query_df, 20) == recall


def test_pruning_keeps_diverse_edges_and_slack_adds_long_range_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [20, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0]])
    assert prune(points, node, candidates, 4, slack=1.0).tolist() == [[1, 3, 0, 0]]
    assert prune(points, node, candidates, 4, slack=1.2).tolist() == [[1, 3, 4, 0]]


def test_all_nodes_are_reachable():
    points = scale_vectors(generate_vectors("uneven lengths", 400))
    neighbours, _ = build_graph(points, degree=4, width=8, slack=1.2).search(
        points[:1], len(points)
    )
    assert sorted(neighbours[0]) == list(range(len(points)))


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [2, 0]),
        (4, [-1, 5]),
        (4, [7, 7]),
        (5, [1]),
    ]
    rows += enumerate([None, [], [0, 0], [1, None], [1, nan], [-inf, 1]], 10)
    embeddings_df = with_conflicting_columns(
        create_df(spark, [*rows, (None, [9, 9])], SCHEMA)
    )
    query_df = embeddings_df.filter("vec_id NOT IN (2, 3, 4)")
    actual = collect_rows(search_index(build_index(embeddings_df), query_df, 20))
    assert actual == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert search_index(build_index(empty_df), empty_df, 5).count() == 0
