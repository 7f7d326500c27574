"""Exact deduplication using Grace hash partitioning.

1. While rows are spilled to shared storage, duplicate texts within a batch are pre-aggregated into
   one record. A heavily duplicated text therefore has one record per batch, not one per copy.
2. Records are hash-partitioned. Oversized buckets are spilled again and repartitioned with a
   different hash until every bucket fits in a task's hash table.
3. Each bucket is streamed through an open-addressing hash table that compares full contents, so a
   hash collision can never merge two distinct texts.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tollgate.llm.frames import unpack_row, persist_intermediate, text_bytes, pack_row

MIN_FAN_OUT = 16
# Hash table overhead per record, excluding its content.
ENTRY_BYTES = 128

_PREAGGREGATED_SCHEMA = "record bigint, copies bigint, hash bigint, size bigint"
_RESOLVED_SCHEMA = (
    "record bigint, keeper bigint, keep_id bigint, group_size bigint, digest binary"
)


def mark_duplicates(
    docs: DataFrame, bucket_bytes: int = 16 << 20, max_fan_out: int = 1 << 24
) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space;
    null equals empty. Exactly one row per group is kept: the one with the smallest id (nulls last),
    with ties broken by read order. `text_sha256` is the digest of the normalised text.

    Each hash table holds at most `bucket_bytes` of text, or a single oversized text. Each level of
    partitioning splits a bucket into at most `max_fan_out` sub-buckets.
    """
    rows = docs.select(pack_row(), F.monotonically_increasing_id().alias("number"))
    doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
    text = text_bytes("row.text").alias("text")
    preaggregate_udf = F.arrow_udf(
        _preaggregate_batch, _PREAGGREGATED_SCHEMA
    ).asNondeterministic()
    preaggregated = rows.withColumn("folded", preaggregate_udf("number", doc_id, text))
    spilled = persist_intermediate(
        preaggregated.select("row", "number", "folded.*"), "spill"
    )

    records = spilled.filter(F.col("number") == F.col("record")).select(
        F.lit(0).cast("bigint").alias("bucket"),
        "record",
        "copies",
        "hash",
        "size",
        doc_id,
        text,
    )
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    buckets = _partition(records, total_bytes, bucket_bytes, max_fan_out)
    groups = persist_intermediate(
        buckets.groupBy("bucket").applyInArrow(_resolve_bucket, _RESOLVED_SCHEMA),
        "groups",
    )
    return unpack_row(
        spilled.join(groups, "record"),
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.col("number") == F.col("keeper"),
        text_sha256=F.lower(F.hex("digest")),
    )


def normalise_whitespace(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace to one space, including leading and trailing runs."""
    return b" ".join((b"." + text + b".").split())[1:-1]


def content_hash(content: bytes) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(content) >> 1


class ContentHashTable:
    """Assigns zero-based ids to distinct contents, using open addressing with linear probing."""

    def __init__(self) -> None:
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self._slots: list[int | None] = [None] * 64

    def add(self, content: bytes, hash_value: int) -> int:
        """Insert `content` if it is not already present and return its entry id."""
        slot = self._slot_for(content, hash_value)
        entry = self._slots[slot]
        if entry is None:
            entry = self._slots[slot] = len(self.contents)
            self.contents.append(content)
            self.hashes.append(hash_value)
            if 2 * len(self.contents) > len(self._slots):
                self._grow()
        return entry

    def _slot_for(self, content: bytes, hash_value: int) -> int:
        slot = hash_value % len(self._slots)
        while (entry := self._slots[slot]) is not None and self.contents[
            entry
        ] != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry, (content, hash_value) in enumerate(zip(self.contents, self.hashes)):
            self._slots[self._slot_for(content, hash_value)] = entry


def _partition(
    records: DataFrame, largest_size: int, bucket_bytes: int, max_fan_out: int
) -> DataFrame:
    """Recursively split buckets of up to `largest_size` bytes until each fits or has one hash."""
    fan_out = min(
        max_fan_out, max(MIN_FAN_OUT, math.ceil(2 * largest_size / bucket_bytes))
    )
    sub_bucket = F.pmod(F.xxhash64("bucket", "hash"), F.lit(fan_out))
    records = records.withColumn("bucket", F.xxhash64("bucket", sub_bucket))
    bucket_sizes = records.groupBy("bucket").agg(
        F.sum("size").alias("size"), (F.min("hash") < F.max("hash")).alias("divisible")
    )
    oversized = bucket_sizes.filter(F.col("divisible") & (F.col("size") > bucket_bytes))
    largest_size = oversized.agg(F.max("size")).first()[0]
    if largest_size is None:
        return records
    oversized = persist_intermediate(oversized.select("bucket"), "overfull")
    spilled = persist_intermediate(records.join(oversized, "bucket", "semi"), "spill")
    partitioned = records.join(oversized, "bucket", "anti")
    return partitioned.unionByName(
        _partition(spilled, largest_size, bucket_bytes, max_fan_out)
    )


def _preaggregate_batch(
    numbers: pa.Array, doc_ids: pa.Array, texts: pa.Array
) -> pa.Array:
    table = ContentHashTable()
    entries = _add_texts(table, texts)
    columns = {
        "record": numbers.take(_select_canonical_rows(entries, doc_ids, numbers)),
        "copies": np.bincount(entries)[entries],
        "hash": np.array(table.hashes, dtype=np.int64)[entries],
        "size": np.fromiter(map(len, table.contents), np.int64)[entries] + ENTRY_BYTES,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, metadata_batches = ContentHashTable(), []
    for batch in batches:
        # `take` copies the rows, so the batch and its text buffers can be freed.
        metadata = batch.select(["record", "copies", "doc_id"]).take(
            np.arange(len(batch))
        )
        metadata_batches.append(
            metadata.append_column("entry", pa.array(_add_texts(table, batch["text"])))
        )
    records = pa.concat_batches(metadata_batches)
    entries = records["entry"].to_numpy()
    canonical_indices = _select_canonical_rows(
        entries, records["doc_id"], records["record"]
    )
    digests = pa.array([hashlib.sha256(content).digest() for content in table.contents])
    columns = {
        "record": records["record"],
        "keeper": records["record"].take(canonical_indices),
        "keep_id": records["doc_id"].take(canonical_indices),
        "group_size": np.bincount(entries, records["copies"].to_numpy()).astype(
            np.int64
        )[entries],
        "digest": digests.take(entries),
    }
    yield pa.record_batch(columns)


def _add_texts(table: ContentHashTable, texts: pa.Array) -> np.ndarray:
    normalised = (normalise_whitespace(text.as_py()) for text in texts)
    return np.fromiter(
        (table.add(text, content_hash(text)) for text in normalised), np.int64
    )


def _select_canonical_rows(
    entries: np.ndarray, doc_ids: pa.Array, numbers: pa.Array
) -> np.ndarray:
    """For each row, return the index of the canonical row in its duplicate group."""
    keys = pa.table(
        {"doc_id": doc_ids, "number": numbers, "position": np.arange(len(entries))}
    )
    order = keys.sort_by([("doc_id", "ascending"), ("number", "ascending")])[
        "position"
    ].to_numpy()
    return order[np.unique(entries[order], return_index=True)[1]][entries]
