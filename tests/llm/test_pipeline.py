from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from tollgate.llm.frames import persist_intermediate

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def ids_of(df):
    return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))


def results_by_stage(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = persist_intermediate(
            stage(spark, with_conflicting_columns(docs_df), data_dir), name
        )
        assert (
            name == "packing"
            or tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
    return results


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    high_quality_df = docs_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1"), "doc_id"
    )
    _, text = collect_rows(high_quality_df.filter("n_chars > 2000"), "doc_id", "text")[
        0
    ]
    # Inject a synthetic low-quality document, an exact duplicate and a near duplicate.
    variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "  "),
        apply_random_edits(text, 2, 0),
    ]
    synthetic_df = create_df(
        spark,
        [(n, variant, "en", "src0") for n, variant in enumerate(variants, 5000)],
        SCHEMA,
    )

    results = results_by_stage(spark, docs_df.union(synthetic_df), data_dir)
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, _ = map(
        ids_of, results.values()
    )
    assert [
        sorted(n for n in ids if n >= 5000)
        for ids in (quality_ids, exact_dedup_ids, near_dedup_ids)
    ] == [
        [5001, 5002],
        [5002],
        [],
    ]
    assert (
        ids_of(high_quality_df) <= quality_ids
        and near_dedup_ids < exact_dedup_ids < quality_ids
    )
    assert set(mixed_ids) <= set(near_dedup_ids) and set(mixed_ids.values()) == {1, 2}
    assert ids_of(results["packing"].filter("piece = 0")) == mixed_ids


def test_end_to_end_packing_efficiency(spark, data_root):
    sequence_lengths = Counter()
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.01"))
    for sequence_id, length in collect_rows(packed_df, "sequence_id", "length"):
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.97 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_handles_edge_case_rows_and_empty_input(spark, data_root, rows):
    results = results_by_stage(
        spark, create_df(spark, rows, SCHEMA), str(data_root / "sf0.001")
    )
    texts = collect_rows(results["near_dedup"], "text")
    assert len(texts) == len(set(texts))
    assert ids_of(results["packing"].filter("piece = 0")) == ids_of(results["mixing"])


def test_stages_are_deterministic_under_task_retries(spark, data_root):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("broken on purpose")

    data_dir = str(data_root / "sf0.001")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert collect_rows(stage(spark, flaky_df, data_dir)) == collect_rows(
            stage(spark, docs_df, data_dir)
        )
