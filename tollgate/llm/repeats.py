"""Exact substring deduplication across a corpus, using longest previous factor (LPF) arrays.

A window is the first `min_length` bytes of a suffix. A byte is removed if it lies in the window of
a suffix whose LPF reaches that length. The suffix array of a large corpus is too big for one task,
so it is built in shards that co-locate identical windows:

1. A window's anchor is its minimizer: the minimum hash of its n-grams. Adjacent windows usually
   share an anchor and are shuffled together as one excerpt.
2. Anchors are counted across the corpus. Windows whose anchor occurs only once must be unique, so
   most of the text is never sorted.
3. The remaining excerpts are sharded by anchor. Each shard sorts its suffixes and computes LPFs.
4. Duplicate window positions are cogrouped with their documents, and those windows are removed.

Identical excerpts are deduplicated before and after the shuffle, so a heavily repeated passage uses
no more memory than a single copy. For a skewed anchor with many distinct excerpts, such as a common
line, windows are sharded individually. Hashes only determine partitioning; matching compares bytes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.arrays import (
    split_bytes,
    expand_indices,
    flatten_bytes,
    gather,
    lengths_to_offsets,
    run_bounds,
    slice_by_size,
    window_hashes,
)
from tollgate.llm.frames import persist_intermediate, text_bytes
from tollgate.llm.suffixes import longest_previous_factors
from tollgate.llm.words import stable_hashes

# Batch size for hashing windows, and approximate batch size for sorting suffixes.
HASHED_AT_ONCE, SORTED_AT_ONCE = 1 << 15, 1 << 13

# An excerpt is a run of windows, located by its offset in a block. Known duplicates have null text.
_EXCERPT_SCHEMA = (
    "shard bigint, doc_id bigint, block int, start bigint, windows bigint, text binary"
)
_ANCHOR_SCHEMA = "anchor bigint, block int, look short, looks int, twice boolean"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
_CORPUS_ORDER = [
    ("doc_id", "ascending"),
    ("block", "ascending"),
    ("start", "ascending"),
]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    block_bytes: int = 2 << 20,
    max_variety: int = 2_048,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Matches never cross document boundaries and are evaluated against the original input. Rows with
    the same id are processed in an arbitrary but deterministic order.

    Returns, for each row, `doc_id`, `n_bytes`, the maximal removed `spans` as byte offsets, and the
    `kept` bytes, which may split a multi-byte character. A task holds about `block_bytes` of
    documents at a time, and a shard holds at most about `max_variety` distinct excerpts.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    binary_docs = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    total_bytes = binary_docs.agg(F.sum(F.length("text") + min_length)).first()[0] or 1
    block_id = F.pmod(
        F.hash("doc_id", "text"), F.lit(math.ceil(total_bytes / block_bytes))
    )
    blocks = binary_docs.withColumn("block", block_id).groupBy("block")

    def extract_anchors(documents: pa.Table) -> pa.Table:
        return _DocumentBlock(documents, min_length).anchors()

    def extract_excerpts(documents: pa.Table, anchors: pa.Table) -> pa.Table:
        return _DocumentBlock(documents, min_length).excerpts(anchors)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for duplicates in _find_duplicate_windows(batches, min_length):
            yield from duplicates.select(["block", "start", "windows"]).to_batches()

    def remove_duplicates(documents: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _DocumentBlock(documents, min_length).without(duplicates)

    anchors = blocks.applyInArrow(extract_anchors, _ANCHOR_SCHEMA)
    duplicate_anchors = persist_intermediate(
        _find_duplicate_anchors(anchors, max_variety), "anchors"
    ).groupBy("block")
    excerpts = blocks.cogroup(duplicate_anchors).applyInArrow(
        extract_excerpts, _EXCERPT_SCHEMA
    )
    # Known duplicates pass through unchanged, so they need not be partitioned by anchor.
    shard_key = F.when(F.isnull("text"), F.xxhash64("block", "start")).otherwise(
        F.col("shard")
    )
    shards = (
        excerpts.withColumn("shard", shard_key)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    duplicates = persist_intermediate(
        shards.mapInArrow(find_duplicates, "block int, start bigint, windows bigint"),
        "repeats",
    )
    return blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        remove_duplicates, _CLEANED_SCHEMA
    )


def _find_duplicate_anchors(anchors: DataFrame, max_variety: int) -> DataFrame:
    """Return each block's anchors that repeat in the corpus, flagging skewed ones as `crowded`.

    An anchor has at most one row per block. Its distinct excerpt count is an upper bound: blocks
    with the same excerpts count once, and any other block counts as if all its excerpts were new.
    """
    by_anchor = Window.partitionBy("anchor")
    cardinality_bound = F.max("kind").over(by_anchor) * F.max("looks").over(
        by_anchor
    ).cast("bigint")
    return (
        anchors.withColumn(
            "recurs", F.col("twice") | (F.count("*").over(by_anchor) > 1)
        )
        .filter("recurs")
        .withColumn("kind", F.dense_rank().over(by_anchor.orderBy("look")))
        .select("block", "anchor", (cardinality_bound > max_variety).alias("crowded"))
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    `look` is a 16-bit fingerprint used to distinguish excerpts. `twice` flags runs in which the
    anchor occurs more than once.
    """

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    look: np.ndarray
    twice: np.ndarray


class _DocumentBlock:
    """Documents concatenated in a deterministic order, so offsets are stable across rebuilds."""

    def __init__(self, documents: pa.Table, length: int) -> None:
        self.documents = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.data, self.offsets = flatten_bytes(self.documents["text"])
        self.length = length

    def anchors(self) -> pa.Table:
        """Return each distinct anchor with the count and combined hash of its distinct excerpts."""
        runs = self._runs()
        order = np.lexsort([runs.look, runs.anchor])
        anchors = runs.anchor[order]
        fingerprints = runs.look[order]
        bounds = run_bounds(anchors)
        is_new = np.zeros(len(order) + 1, dtype=np.int32)
        is_new[run_bounds(fingerprints)] = is_new[bounds] = 1
        starts, is_new = bounds[:-1], is_new[:-1]
        return pa.table(
            {
                "anchor": anchors[starts],
                "block": pa.repeat(self.documents["block"][0], len(starts)),
                "look": np.add.reduceat(fingerprints * is_new, starts).astype(np.int16),
                "looks": np.add.reduceat(is_new, starts, dtype=np.int32),
                "twice": np.logical_or.reduceat(runs.twice[order], starts)
                | (np.diff(bounds) > 1),
            }
        )

    def excerpts(self, duplicate_anchors: pa.Table) -> pa.Table:
        """Return the excerpts for `duplicate_anchors`, with null text for in-block duplicates."""
        runs = self._runs()
        match_idx = pc.index_in(runs.anchor, duplicate_anchors["anchor"])
        has_match = match_idx.is_valid().to_numpy(zero_copy_only=False)
        excerpts = self._cut(
            runs.start[has_match], runs.windows[has_match], runs.anchor[has_match]
        )
        distinct, duplicates = _split_duplicate_excerpts(excerpts)
        is_skewed = pc.is_in(
            distinct["shard"],
            duplicate_anchors.filter(duplicate_anchors["crowded"])["anchor"],
        )
        parts = [duplicates, distinct.filter(pc.invert(is_skewed))]
        skewed_excerpts = distinct.filter(is_skewed)
        for batch in slice_by_size(
            skewed_excerpts["windows"].to_numpy(), SORTED_AT_ONCE
        ):
            excerpt_idx, window_idx = expand_indices(
                skewed_excerpts[batch]["windows"].to_numpy()
            )
            starts = (
                skewed_excerpts[batch]["start"].to_numpy()[excerpt_idx] + window_idx
            )
            parts += _split_duplicate_excerpts(self._cut(starts, np.ones_like(starts)))
        return pa.concat_tables(parts)

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Merge duplicate windows into spans and remove them from the documents."""
        duplicates = duplicates.sort_by("start")
        starts = duplicates["start"].to_numpy()
        ends = starts + duplicates["windows"].to_numpy() + self.length - 1
        doc_idx = self._owners(starts)
        is_gap = np.ones(len(starts) + 1, dtype=bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        doc_idx = doc_idx[is_gap[:-1]]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = starts.searchsorted(self.offsets)
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        relative_bounds = [starts - self.offsets[doc_idx], ends - self.offsets[doc_idx]]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return pa.table(
            {
                "doc_id": self.documents["doc_id"],
                "n_bytes": np.diff(self.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": split_bytes(
                    self.data[keep_mask], self.offsets - cumulative_removed
                ),
            }
        )

    def _owners(self, starts: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(starts, side="right") - 1

    def _runs(self) -> _AnchorRuns:
        sizes = np.diff(self.offsets)
        tail_sizes = np.minimum(sizes, self.length - 1)
        segment_sizes = np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
        is_window = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        padded = np.pad(self.data, (0, self.length))
        parts = [
            _find_anchor_runs(
                padded, start, is_window[start : start + HASHED_AT_ONCE], self.length
            )
            for start in range(0, len(self.data) + 1, HASHED_AT_ONCE)
        ]
        return _AnchorRuns(*map(np.concatenate, zip(*parts)))

    def _cut(
        self,
        starts: np.ndarray,
        window_counts: np.ndarray,
        anchors: np.ndarray | None = None,
    ) -> pa.Table:
        """Build bounded-length excerpts, sharded by `anchors` if given, otherwise by text hash."""
        run_idx, chunk_idx = expand_indices(-(-window_counts // self.length))
        starts = starts[run_idx] + chunk_idx * self.length
        window_counts = np.minimum(
            window_counts[run_idx] - chunk_idx * self.length, self.length
        )
        sizes = window_counts + self.length - 1
        parts = [
            split_bytes(
                gather(self.data, starts[batch], sizes[batch]),
                lengths_to_offsets(sizes[batch]),
            )
            for batch in slice_by_size(sizes, 4 * HASHED_AT_ONCE)
        ]
        texts = pa.chunked_array(parts, pa.binary()).combine_chunks()
        source_docs = self.documents.select(["doc_id", "block"]).take(
            self._owners(starts)
        )
        return pa.table(
            {
                "shard": (
                    stable_hashes(texts).view(np.int64)
                    if anchors is None
                    else anchors[run_idx]
                ),
                "doc_id": source_docs["doc_id"],
                "block": source_docs["block"],
                "start": starts,
                "windows": window_counts,
                "text": texts,
            }
        )


def _find_anchor_runs(
    data: np.ndarray, offset: int, is_window: np.ndarray, length: int
) -> _AnchorRuns:
    """Find anchor runs from `offset` onwards, where `is_window` marks the valid window starts."""
    ngram_size = max(1, length * 2 // 5)
    hashes = window_hashes(
        data[offset : offset + len(is_window) + length - 1], ngram_size
    ).view(np.int64)
    anchors = hashes
    covered = 1
    num_ngrams = length - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    continues_run = np.zeros(len(is_window) + 1, dtype=bool)
    continues_run[1:-1] = is_window[1:] & is_window[:-1] & (anchors[1:] == anchors[:-1])
    starts = np.flatnonzero(is_window & ~continues_run[:-1])
    last_idx = np.flatnonzero(is_window & ~continues_run[1:])
    # If a run continues after its anchor slides out of the window, the anchor must occur again.
    repeat_positions = np.flatnonzero(
        continues_run[1:] & (hashes[: len(anchors)] == anchors)
    )
    has_repeat = repeat_positions.searchsorted(starts) < repeat_positions.searchsorted(
        last_idx
    )
    fingerprints = (
        (3 * hashes[starts] + hashes[last_idx + num_ngrams - 1]) >> 48
    ).astype(np.int16)
    return _AnchorRuns(
        offset + starts,
        last_idx - starts + 1,
        anchors[starts],
        fingerprints,
        has_repeat,
    )


def _split_duplicate_excerpts(excerpts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split excerpts into first occurrences, in corpus order, and duplicates with null text."""
    excerpts = excerpts.sort_by(_CORPUS_ORDER)
    codes = excerpts["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    duplicates = excerpts.drop_columns("text").filter(~is_first)
    return excerpts.filter(is_first), duplicates.append_column(
        "text", pa.nulls(len(duplicates), "binary")
    )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Yield the duplicate windows in batches of excerpts, which must be sorted by shard."""
    pending: list[pa.Table] = []
    for batch in map(pa.table, batches):
        yield batch.filter(batch["text"].is_null())
        candidates = batch.filter(batch["text"].is_valid())
        distinct, duplicates = _split_duplicate_excerpts(
            pa.concat_tables([*pending, candidates])
        )
        yield duplicates
        in_last_shard = pc.equal(distinct["shard"], batch["shard"][-1])
        pending = [distinct.filter(in_last_shard)]
        yield from _find_full_window_factors(
            distinct.filter(pc.invert(in_last_shard)), length
        )
    for distinct in pending:
        yield from _find_full_window_factors(distinct, length)


def _find_full_window_factors(excerpts: pa.Table, length: int) -> Iterator[pa.Table]:
    """Yield the runs of suffixes whose longest previous factor covers a full window.

    Several shards are batched into one suffix array. This is safe as they have no window in common.
    """
    excerpts = excerpts.sort_by(
        [("shard", "ascending"), *_CORPUS_ORDER]
    ).combine_chunks()
    data, offsets = flatten_bytes(excerpts["text"])
    starts = excerpts["start"].to_numpy()
    window_counts = excerpts["windows"].to_numpy()
    shard_bounds = run_bounds(excerpts["shard"].to_numpy())
    batch_bounds = shard_bounds[
        run_bounds(
            lengths_to_offsets(window_counts)[shard_bounds[:-1]] // SORTED_AT_ONCE
        )
    ]
    for batch_start, batch_end in pairwise(batch_bounds):
        excerpt_idx, window_idx = expand_indices(window_counts[batch_start:batch_end])
        excerpt_idx += batch_start
        is_duplicate = (
            longest_previous_factors(data, offsets[excerpt_idx] + window_idx, length)
            == length
        )
        excerpt_idx = excerpt_idx[is_duplicate]
        window_idx = window_idx[is_duplicate]
        bounds = run_bounds(
            offsets[excerpt_idx] + excerpt_idx + window_idx - np.arange(len(window_idx))
        )
        run_starts = bounds[:-1]
        yield pa.table(
            {
                "block": excerpts["block"].take(excerpt_idx[run_starts]),
                "start": starts[excerpt_idx[run_starts]] + window_idx[run_starts],
                "windows": np.diff(bounds),
            }
        )
