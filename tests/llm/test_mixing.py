import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, random_text, with_conflicting_columns
from tests.support import create_df, collect_rows
from tollgate.llm import mixing
from tollgate.llm.queries import plan_training_mix

SCHEMA = "doc_id bigint, text string, source string"


def compute_targets(spark, source_sizes, share=1.5):
    sources_df = create_df(
        spark, source_sizes.items(), "source string, source_size bigint"
    )
    targets_df = mixing.set_targets(
        mixing.assign_weights_round_robin(sources_df, (3, 1, 2)), share, 2
    )
    return dict(collect_rows(targets_df, "source", "target"))


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sizes = dict.fromkeys(["Z", "a", "～", "🙂", None], 1_000)
    assert compute_targets(spark, sizes, share=1) == dict(
        zip(sizes, [1_500, 500, 1_000, 1_500, 500])
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    assert compute_targets(spark, {"a": 10, "b": 690, "c": 300}) == {
        "a": 20,
        "b": 880,
        "c": 600,
    }
    assert compute_targets(spark, {"a": 0, "b": 10}) == {"a": 0, "b": 15}
    assert compute_targets(spark, {"a": 5, "b": 10}, share=3) == {"a": 10, "b": 20}


def test_pivotal_rounding_preserves_weighted_sum_and_expected_values():
    rng = random.Random(0)
    probs = [0.2, 0.5, 0.0, 0.9, 0.35, 0.6]
    sizes = [7, 1, 5, 30, 4, 12]
    trials = ([rng.random() for _ in sizes] for _ in range(20_000))
    outcomes = np.array(
        [mixing.pivotal_rounding(probs, sizes, draws) for draws in trials]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(probs, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probs, abs=0.015)


def test_tree_sampling_is_within_half_a_document_of_each_source_target(
    spark, many_tasks
):
    rows = [
        (n, random_text(n, 1 + n % 40), "hot" if n % 2 else f"s{n % 7}")
        for n in range(1_500)
    ]
    sizes_df = mixing.compute_document_sizes(create_df(spark, rows, SCHEMA))
    sources_df = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(sizes_df), (3, 1, 2)
    )
    targets_df = mixing.set_targets(sources_df, 1.1, 2)
    sample, repartitioned_sample = (
        collect_rows(mixing.sample_copy_counts(df, targets_df, node_documents=8))
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == len(rows)
    assert sample != collect_rows(
        mixing.sample_copy_counts(sizes_df, targets_df, seed=1, node_documents=8)
    )
    sampled_words = defaultdict(int)
    for _, source, _, size, _, source_size, target, copies in sample:
        assert abs(copies - target / source_size) < 1
        sampled_words[source, target] += size * copies
    assert all(
        abs(num_words - target) <= 20
        for (_, target), num_words in sampled_words.items()
    )


def test_counts_words_and_upsamples_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, random_text(1, 500), "a")
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    plan_df = plan_training_mix(docs)
    expected_sizes = [
        (row[0], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for row in rows
    ]
    actual_sizes = collect_rows(plan_df, "doc_id", "size", "rows")
    assert Counter(row[:2] for row in actual_sizes for _ in range(row[2])) == Counter(
        expected_sizes
    )

    mixed_df = mixing.repeat_documents(docs, plan_df)
    expected = [
        row for row, (_, size) in zip(rows[:-1], expected_sizes) if size
    ] * 2 + rows[-1:]
    assert mixed_df.columns == docs.columns
    assert Counter(collect_rows(mixed_df, "doc_id", "text", "source")) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert collect_rows(
        plan_training_mix(create_df(spark, rows, SCHEMA)), "target", "copies"
    ) == [(0, 0)] * len(rows)
