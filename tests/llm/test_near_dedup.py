import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    id_order,
    random_text,
    with_conflicting_columns,
)
from tests.support import reference_components, create_df, collect_rows
from tollgate.llm import alignment, near_dedup
from tollgate.llm.alignment import edit_distance, link_similar
from tollgate.llm.near_dedup import remove_near_duplicates, find_near_duplicates
from tollgate.llm.order_minhash import OrderMinHash, word_codes
from tollgate.llm.rare_shingles import select_rarest_shingles

SYMBOLS = st.lists(st.integers(0, 2), max_size=25)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_symbol in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_similar(left, right):
    max_length = max(len(left), len(right))
    overlap = (Counter(left) & Counter(right)).total()
    return (
        5 * overlap >= 4 * max_length
        and 5 * reference_edit_distance(left, right) <= max_length
    )


def reference_clusters(rows):
    words = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [[tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] for w in words]
    pairs = combinations(range(len(rows)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(shingles[a], shingles[b])]
    for members in reference_components(edges + [(n, n) for n in range(len(rows))]):
        ids = sorted((rows[n][0] for n in members), key=id_order)
        yield from ((doc_id, ids[0], len(ids)) for doc_id in ids)


def with_constant_signature(sketch_texts):
    return lambda *args: sketch_texts(*args).withColumn("signatures", F.array(F.lit(0)))


@settings(max_examples=500)
@given(SYMBOLS, SYMBOLS, st.integers(0, 30))
def test_banded_edit_distance_matches_reference(left, right, limit):
    distance = reference_edit_distance(left, right)
    actual = edit_distance(np.array(left, np.int64), np.array(right, np.int64), limit)
    assert actual == (distance if distance <= limit else None)


@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=5, max_size=12), min_size=2, max_size=15
    )
)
def test_link_similar_components_match_brute_force(symbol_lists):
    pairs = combinations(range(len(symbol_lists)), 2)
    expected = reference_components(
        (a, b) for a, b in pairs if is_similar(symbol_lists[a], symbol_lists[b])
    )
    sequences = [np.array(symbols) for symbols in symbol_lists]
    edges = link_similar(
        sequences, np.arange(len(symbol_lists)), np.zeros(len(symbol_lists)), 0.8
    )
    assert reference_components(edges) == expected


def test_link_similar_runs_about_one_alignment_per_sequence(monkeypatch):
    edit_distance_spy = Mock(wraps=edit_distance)
    monkeypatch.setattr(alignment, "edit_distance", edit_distance_spy)
    codes = word_codes(
        pa.array([apply_random_edits(random_text(1, 200), 2, n) for n in range(300)])
    )
    sequences = [OrderMinHash().shingles(doc_codes) for doc_codes in codes.to_pylist()]
    assert len(list(link_similar(sequences, np.arange(300), np.zeros(300), 0.8))) == 299
    assert edit_distance_spy.call_count < 330


def test_signatures_are_order_sensitive():
    parts = [random_text(n, 300) for n in range(8)]
    texts = [
        " ".join(parts),
        apply_random_edits(" ".join(parts), 7, 0),
        " ".join(reversed(parts)),
    ]
    original, edited, reordered = OrderMinHash().sign(
        word_codes(pa.array(texts)).to_pylist()
    )
    assert (original == edited).mean() > 0.7 and (original == reordered).mean() < 0.15


@pytest.mark.parametrize("block_words", [1 << 20, 10_000])
def test_duplicate_clusters_match_brute_force(spark, block_words):
    chain = [random_text(2, 100)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = [
        apply_random_edits(random_text(1, 80), 1 + n % 6, n) for n in range(70)
    ] + chain
    texts += [
        f"{random_text(3, 30)} {random_text(100 + n // 2, 20)} {n}" for n in range(40)
    ]
    texts += [random_text(4, 50)] * 50 + [
        random_text(4, 50).upper().replace(" ", "\n"),
        "one two",
        "one three",
    ]
    texts += [
        f"{random_text(5, 60)} {random_text(6, 60)}",
        f"{random_text(6, 60)} {random_text(5, 60)}",
    ]
    rows = [(500 - n, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    clusters_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), block_words=block_words
    )
    assert Counter(collect_rows(clusters_df.drop("kept"))) == Counter(
        reference_clusters(rows)
    )


def test_similar_texts_always_share_one_of_their_rarest_shingles(spark):
    rng = random.Random(0)
    word_lists = [rng.choices("abc", k=rng.randint(1, 11)) for _ in range(400)]
    codes = word_codes(pa.array(map(" ".join, word_lists))).to_pylist()
    texts_df = create_df(spark, enumerate(codes), "node bigint, codes binary")
    rarest_shingles = defaultdict(set)
    for node, shingle in collect_rows(
        select_rarest_shingles(texts_df, OrderMinHash(shingle_words=1), 0.8)
    ):
        rarest_shingles[node].add(shingle)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if is_similar(word_lists[a], word_lists[b])
    ]
    assert len(similar_pairs) > 300 and all(
        rarest_shingles[a] & rarest_shingles[b] for a, b in similar_pairs
    )


def test_finds_duplicates_with_shared_boilerplate_without_pairing_blocks(
    spark, monkeypatch
):
    link_spy = Mock(wraps=near_dedup._link_in_tiles)
    monkeypatch.setattr(near_dedup, "_link_in_tiles", link_spy)
    # Force all texts into one bucket so that duplicates can only be matched by regrouping.
    monkeypatch.setattr(
        near_dedup, "_sketch_texts", with_constant_signature(near_dedup._sketch_texts)
    )
    texts = [f"{random_text(1, 70)} {random_text(100 + n, 30)}" for n in range(1_000)]
    texts += [apply_random_edits(text, 2, n) for n, text in enumerate(texts[:50])]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_words=40_000
    )
    assert collect_rows(clusters_df, "doc_id", "class_id") == [
        (n, n % 1_000) for n in range(len(texts))
    ]
    assert (
        link_spy.call_count == 2 and link_spy.call_args.args[0].count() < len(texts) / 2
    )


def test_long_texts_are_compared_without_truncation(spark):
    long_text = random_text(1, 60_000)
    rows = [
        (1, long_text),
        (2, apply_random_edits(long_text, 200, 0)),
        (3, f"{random_text(1, 40_000)} {random_text(2, 20_000)}"),
    ]
    rows += [(4, "ha " * 50_000), (5, "ha " * 20_000 + "ho " + "ha " * 29_000)]
    actual = collect_rows(
        find_near_duplicates(documents(spark, rows)), "doc_id", "class_id", "kept"
    )
    assert actual == [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (4, 4, True),
        (5, 4, False),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")]
    assert ids == [None, -9007, 9001, 9004, 9005, 9005, 9006]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
