import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from tollgate.llm.packing import assemble_sequences, best_fit, pack
from tollgate.llm.queries import pack_sequences_with_checksums
from tollgate.llm.token_pieces import tokenize_and_chunk


def expected_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(token_ids), 0, -max_tokens))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def sequence_fills(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in lengths:
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return bin_loads


def create_lengths_df(spark, lengths):
    return with_conflicting_columns(
        create_df(spark, [(length,) for length in lengths], "length bigint")
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [*"    \n\t\r\x1f\x85   　ab1'.é漢", "'s", "'ll", "the"]
    fuzz_rows = [(100 + n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    rows = [(n, random_text(n, 2 * n)) for n in range(40)] + fuzz_rows + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks_df = tokenize_and_chunk(docs_df, tokenizer_file(name), 32, end_id=2)
    assert Counter(collect_rows(chunks_df)) == Counter(expected_pieces(rows, name, 32))


def test_best_fit_matches_brute_force():
    lengths = random.Random(1).choices(range(1, 101), k=500)
    bin_loads = np.bincount(best_fit(lengths, 100)[0], lengths)
    assert sorted(bin_loads[bin_loads > 0]) == sorted(reference_best_fit(lengths, 100))


def test_hierarchical_packing_approximates_global_best_fit(spark):
    lengths = random.Random(2).choices(
        range(1, 101), [1 / n for n in range(10, 110)], k=3_000
    )
    bin_loads = sequence_fills(
        pack(create_lengths_df(spark, lengths), 100, node_items=200, fan_in=3), 100
    )
    assert sum(bin_loads) == sum(lengths)
    assert len(bin_loads) <= 1.02 * len(
        reference_best_fit(sorted(lengths, reverse=True), 100)
    )


def test_merges_underfilled_bins_across_leaf_nodes(spark):
    packed_df = pack(create_lengths_df(spark, [1] * 90), 100, node_items=8, fan_in=2)
    assert sequence_fills(packed_df, 100) == [90]


def test_handles_unmergeable_chunks_and_edge_case_lengths(spark):
    packed_df = pack(
        create_lengths_df(spark, [60] * 50 + [100, 0, None]),
        100,
        node_items=8,
        fan_in=4,
    )
    assert packed_df.count() == 53
    assert sorted(sequence_fills(packed_df, 100)) == [60] * 50 + [100]
    with pytest.raises(ValueError, match="outside 0 to 100"):
        pack(create_lengths_df(spark, [101]), 100)


def test_chunks_round_trip_through_assembled_sequences(spark):
    rows = [(n, random_text(n, n)) for n in range(30)]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_file("byte_bpe_50k.json"), 48, 2
    )
    restored = [
        (
            chunk.doc_id,
            chunk.piece,
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for sequence in assemble_sequences(pack(chunks_df, 48)).collect()
        for chunk in sequence.pieces
    ]
    assert sorted(restored) == collect_rows(chunks_df, "doc_id", "piece", "ids")


def test_packing_handles_edge_case_rows_and_empty_input(spark):
    packed_df = pack_sequences_with_checksums(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = expected_pieces(EDGE_CASE_ROWS, "byte_bpe_50k.json", 1024)
    actual = collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert Counter(actual) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert sum(length < 1024 for length in sequence_fills(packed_df, 1024)) == 1
    assert pack_sequences_with_checksums(documents(spark, [])).count() == 0
