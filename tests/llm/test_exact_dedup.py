import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, create_df, collect_rows, run_duckdb_query
from tollgate.llm import exact_dedup, queries
from tollgate.llm.exact_dedup import mark_duplicates
from tollgate.sql_text import load_sql

WHITESPACE_VARIANTS = [
    "a b",
    "a\t\n b",
    "a\x0bb",
    " a b",
    "a b ",
    "a b",
    "A b",
    "a\x1cb",
]
ROWS = [
    *((n, random_text(n % 150, 12)) for n in range(200)),
    *((300 - n, "a third of all rows") for n in range(100)),
    *enumerate(WHITESPACE_VARIANTS, 400),
    *EDGE_CASE_ROWS,
]


def assert_matches_reference_dedup(marked_df):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: id_order(row[0])):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    )
    actual = collect_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
    assert Counter(actual) == expected


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 4_000, "max_fan_out": 4}])
def test_keeps_one_row_per_distinct_text(spark, options):
    marked_df = mark_duplicates(
        with_conflicting_columns(documents(spark, ROWS, 5)), **options
    )
    assert_matches_reference_dedup(marked_df)
    assert collect_rows(marked_df.select("record", "row").distinct()) == [
        ("own", "own")
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", len)
    assert_matches_reference_dedup(mark_duplicates(documents(spark, ROWS)))


def test_oversized_buckets_are_split_to_fit_size_limit(spark):
    rows = [(0, n, 10) for n in range(300)] + [(0, -1, 10)] * 100
    records_df = create_df(spark, rows, "bucket bigint, hash bigint, size bigint")
    bucketed_df = exact_dedup._partition(
        records_df, 4_000, bucket_bytes=200, max_fan_out=4
    )
    sizes = collect_rows(
        bucketed_df.groupBy("bucket").agg(F.sum("size").alias("size")), "size"
    )
    assert sum(size for (size,) in sizes) == 4_000
    assert sizes[-2][0] <= 200 and sizes[-1][0] == 1_000


def test_matches_reference_sql_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_duckdb_query(load_sql("llm", "exact_copies"), data_dir)
    assert_same_table(queries.exact_copies(spark, data_dir).toArrow(), expected)


def test_handles_empty_table(spark):
    assert collect_rows(mark_duplicates(documents(spark, [])), "keep_id") == []
