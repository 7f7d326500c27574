import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    id_order,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tollgate.llm import queries
from tollgate.llm.repeats import remove_duplicate_substrings
from tollgate.llm.suffixes import longest_previous_factors
from tollgate.session import default_settings


def reference_remove_repeats(rows, length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference_removal(spark, rows, length, **options):
    cleaned_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), length, **options
    )
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept)
        for r in cleaned_df.collect()
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, length))


@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=8, max_size=80), st.integers(1, 8)
)
def test_longest_previous_factors_match_brute_force(symbols, depth):
    prefixes = [
        bytes(symbols[start : start + depth])
        for start in range(len(symbols) - depth + 1)
    ]
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, previous]))
                for previous in prefixes[:i]
            ),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    actual = longest_previous_factors(
        np.array(symbols, np.uint8), np.arange(len(prefixes)), depth
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize("options", [{}, {"block_bytes": 3_000, "max_variety": 3}])
def test_handles_repeated_passages_duplicates_and_edge_case_rows(spark, options):
    passage = random_text(1, 60)
    line = random_text(2, 15)[:95]
    rows = [
        (n, f"{random_text(100 + n, 20)} {passage} {random_text(200 + n, n)}")
        for n in range(20)
    ]
    rows += [
        (20 + n, f"{random_text(300 + n, 20)} {line}{random_text(400 + n, 20)}")
        for n in range(60)
    ]
    rows += [
        (100 + n, apply_random_edits(random_text(3, 300), 4, n)) for n in range(10)
    ]
    rows += [(200 + n, random_text(4, 50)) for n in range(80)]
    rows += [
        (300, "ha " * 500),
        (301, random_text(5, 30) * 3),
        (302, "y" * 100),
        (303, "w" * 101),
    ]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_matches_reference_removal(spark, rows + EDGE_CASE_ROWS, 100, **options)


@pytest.mark.parametrize("length", [1, 2, 7, 12])
def test_removes_overlapping_repeats_in_random_texts(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(120)))) for n in range(120)]
    assert_matches_reference_removal(
        spark, rows, length, block_bytes=1_000, max_variety=20
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(1, 40)[:140]
    rows = [(1, text[:70]), (2, text[70:]), (3, text)]
    assert all(
        row.spans == []
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    )


def test_sample_document_digests_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in reference_remove_repeats(rows, 100)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_reference_removal(spark, rows, 100)
