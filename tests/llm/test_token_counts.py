import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows
from tollgate.llm import queries, token_counts
from tollgate.llm.token_counts import (
    SPACE_MARKER,
    TokenCounter,
    Vocabulary,
    count_tokens,
    read_vocabulary,
    build_trie_levels,
)

ROWS = [
    (n, random_text(n, 60).replace("a ", "a.\n").replace("o ", "o   "))
    for n in range(40)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_file("piece_bpe_32k.model"))


def test_counts_match_unigram_tokenizer(spark, vocabulary):
    min_score = min(vocabulary.scores.values())
    reserved_tokens = [
        (token, min_score) for token in ["<unk>", *(f"<0x{n:02X}>" for n in range(256))]
    ]
    tokenizer = Tokenizer(
        Unigram([*reserved_tokens, *vocabulary.scores.items()], 0, byte_fallback=True)
    )

    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, ROWS)), vocabulary
    )
    actual = collect_rows(counts_df, "text", "n_tokens", "row")
    assert len(actual) == len(ROWS)
    for text, n_tokens, passthrough_value in actual:
        normalized_text = f" {text}".replace(" ", SPACE_MARKER) if text else ""
        assert (n_tokens, passthrough_value) == (
            len(tokenizer.encode(normalized_text)),
            "own",
        )


def test_segmentation_prefers_highest_score_over_longest_match():
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -1.5, "abc": -9.0}
    texts = pa.array(["abc", "aé", ""])
    assert TokenCounter(Vocabulary(scores)).count(texts).tolist() == [3, 4, 0]
    assert TokenCounter(Vocabulary(scores, byte_fallback=False)).count(
        texts
    ).tolist() == [3, 3, 0]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_per_branch_counts_match_batched_counts(monkeypatch, byte_fallback):
    scores = {
        "a": -1.0,
        "b": -1.0,
        "aa": -2.0,
        "ab": -1.5,
        "bbé": -3.0,
        "éa": -20.0,
        "baéé": -4.0,
    }
    counter = TokenCounter(Vocabulary(scores, byte_fallback))
    rng = random.Random(0)
    texts = pa.array("".join(rng.choices("abé", k=length)) for length in range(200))
    batched_counts = counter.count(texts).tolist()
    monkeypatch.setattr(token_counts, "LONE_BRANCHES", 10_000)
    monkeypatch.setattr(token_counts, "DEEP_BRANCH", 0)
    assert counter.count(texts).tolist() == batched_counts


def test_trie_shares_nodes_for_common_prefixes():
    levels = build_trie_levels(pa.array(["walk", "walked", "walker", "wa"]))
    assert ["".join(map(chr, level[1])) for level in levels] == [
        "w",
        "a",
        "l",
        "k",
        "e",
        "dr",
    ]


def test_counts_approximate_sentencepiece_bpe_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        text
        for (text,) in collect_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
        )
    ]
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    counts_df = queries.token_counts(spark, data_dir)
    total_tokens = sum(n_tokens for (n_tokens,) in collect_rows(counts_df, "n_tokens"))
    assert total_tokens == pytest.approx(sum(map(len, model.encode(texts))), rel=0.05)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_rows(count_tokens(documents(spark, []), vocabulary), "n_tokens") == []
    )
