"""Near-duplicate clustering using Order MinHash and banded alignment.

Two texts share an edge if the edit similarity of their shingle sequences, 1 - distance / longer
length, reaches a threshold. Each connected component is a cluster.

1. Texts with identical words are collapsed into one node, regardless of how many there are.
2. Nodes that share a signature form a bucket. Words are loaded only for those nodes.
3. Each bucket is split into bounded-size blocks. A task aligns just enough pairs in a block to
   connect its similar nodes, and returns those edges. Candidate pairs are never materialised.
4. In a multi-block bucket, nodes outside the largest component are compared with the other blocks.
   No connection is missed, and a large near-duplicate cluster costs about one alignment per member.
5. Shared boilerplate can fill a bucket with such nodes. Its members are then first rebucketed by
   their rarest shingles, which separates otherwise unrelated texts and keeps every similar pair.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tollgate.llm.alignment import link_similar
from tollgate.llm.frames import (
    map_texts,
    unpack_row,
    persist_intermediate,
    text_bytes,
    pack_row,
)
from tollgate.llm.order_minhash import OrderMinHash, word_codes
from tollgate.llm.rare_shingles import select_rarest_shingles
from tollgate.operators.components import connected_components
from tollgate.operators.skew import join_lookup, with_group_aggregates

# Per-text overhead, in words, when sizing blocks. This also bounds the number of texts per block.
ROW_WORDS = 2_048
# Above this many blocks outside the largest component, rebucketing is cheaper than pairing blocks.
LARGE_BUCKET_BLOCKS = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    block_words: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for every row.

    `class_id` is the smallest id in the cluster (nulls last), and `kept` marks that document. Words
    are split on whitespace and lowercased. A text shorter than one shingle only matches identical
    words, so null, empty and blank texts form one cluster. Rows with the same id and text get the
    same result. Each block holds about `block_words` words.
    """
    clusters = _cluster_documents(docs, similarity, sketch, block_words)
    return clusters.select("key.doc_id", "class_id", "class_size", "kept")


def remove_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    block_words: int = 1 << 20,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, preserving all columns."""
    canonical_keys = (
        _cluster_documents(docs, similarity, sketch, block_words)
        .filter("kept")
        .select("key")
    )
    rows = docs.select(pack_row(), _row_key()).join(canonical_keys, "key", "semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_row(rows.withColumn("turn", row_number).filter(F.col("turn") == 1))


def _cluster_documents(
    docs: DataFrame, similarity: float, sketch: OrderMinHash, block_words: int
) -> DataFrame:
    texts = docs.select(_row_key(), "text")
    sketches = persist_intermediate(_sketch_texts(texts, sketch), "sketches")
    first_doc = F.min(
        F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "node", "words")
    )
    deduplicated = sketches.groupBy("fingerprint").agg(
        first_doc.alias("first"),
        F.count("*").alias("rows"),
        F.first("signatures").alias("signatures"),
    )
    nodes = persist_intermediate(
        deduplicated.select("fingerprint", "first.*", "rows", "signatures"), "nodes"
    )

    members = _assign_buckets(nodes, block_words)
    # A shuffle hash join streams the texts, whereas a sort-merge join would sort them all.
    candidates = (
        nodes.join(members, "node", "semi").select("key", "node").hint("shuffle_hash")
    )
    codes = map_texts(lambda batches: map(word_codes, batches), "binary").alias("codes")
    words = persist_intermediate(
        texts.join(candidates, "key").dropDuplicates(["key"]).select("node", codes),
        "words",
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return persist_intermediate(
            _link_in_tiles(tiles.join(words, "node"), sketch, similarity), "links"
        )

    tile_columns = {
        "tile": F.xxhash64("bucket", "block"),
        "side": F.lit(0),
        "component": F.col("node"),
    }
    labels = connected_components(find_edges(members.withColumns(tile_columns)))
    multi_block = members.filter(F.col("blocks") > 1)
    if not multi_block.isEmpty():
        multi_block = multi_block.select("bucket", "node", "words").distinct()
        multi_block = persist_intermediate(
            _with_component(multi_block, labels), "members"
        )
        cross_edges = find_edges(
            _candidate_tiles(multi_block, words, sketch, similarity, block_words)
        )
        labels = (
            labels
            if cross_edges.isEmpty()
            else connected_components(labels.union(cross_edges))
        )

    nodes = persist_intermediate(
        _with_component(nodes.drop("signatures"), labels), "nodes"
    )
    canonical_key = F.min(F.struct("unnamed", "key"))["key"].alias("keeper")
    clusters = nodes.groupBy("component").agg(
        canonical_key, F.sum("rows").alias("class_size")
    )
    by_fingerprint = join_lookup(
        nodes.select("fingerprint", "component"), clusters, ["component"]
    )
    rows = sketches.select("key", "fingerprint")
    return join_lookup(rows, by_fingerprint, ["fingerprint"]).select(
        "key",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def _row_key() -> Column:
    """Build a join key from the id and text hash, so null or duplicate ids can still be matched."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_bytes()).alias("text_hash")).alias("key")


def _sketch_texts(texts: DataFrame, sketch: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes = word_codes(batch).to_pylist()
            offsets = np.arange(len(codes) + 1) * sketch.signatures
            columns = {
                "fingerprint": pa.array(map(xxh3_128_digest, codes), pa.binary()),
                "words": pa.array([len(encoded) // 4 + ROW_WORDS for encoded in codes]),
                "signatures": pa.ListArray.from_arrays(
                    offsets, sketch.sign(codes).ravel()
                ),
            }
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    sketch_struct = map_texts(
        sketch_batches, "fingerprint binary, words bigint, signatures array<bigint>"
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return texts.select("key", sketch_struct.alias("signed")).select(
        node_id, "key", "signed.*"
    )


def _assign_buckets(nodes: DataFrame, block_words: int) -> DataFrame:
    """Persist the `bucket`, block count (`blocks`) and `block` of nodes that share a signature.

    The node whose id identifies a bucket is replicated to all its blocks, which usually connects
    them in one pass.
    """
    entries = nodes.select("node", "words", F.explode("signatures").alias("signature"))
    members = _bucket_by_key(entries, "signature", F.count("*") > 1)
    num_blocks = F.ceil(F.sum("words") / block_words).alias("blocks")
    block_ids = F.when(
        F.col("node") == F.col("bucket"), _index_range(F.col("blocks"))
    ).otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))
    with_counts = with_group_aggregates(members, ["bucket"], num_blocks)
    return persist_intermediate(
        with_counts.withColumn("block", F.explode(block_ids)), "members"
    )


def _bucket_by_key(entries: DataFrame, key: str, group_filter: Column) -> DataFrame:
    """Persist entries whose key passes the aggregate `group_filter`, mapping each to a `bucket`.

    The bucket id is the smallest node id for the key. Near-duplicates share many keys, so this
    collapses them into a few buckets.
    """
    keys = entries.groupBy(key).agg(
        F.min("node").alias("bucket"), group_filter.alias("wanted")
    )
    matched = join_lookup(
        entries,
        persist_intermediate(keys.filter("wanted").drop("wanted"), "keys"),
        [key],
    )
    return persist_intermediate(matched.drop(key).distinct(), "members")


def _candidate_tiles(
    members: DataFrame,
    words: DataFrame,
    sketch: OrderMinHash,
    similarity: float,
    block_words: int,
) -> DataFrame:
    """Return tiles covering every similar pair in a bucket that is not already connected."""
    buckets = _multi_component_buckets(members, block_words)
    large_buckets = buckets.filter(F.col("outer") > LARGE_BUCKET_BLOCKS).select(
        "bucket"
    )
    if not large_buckets.isEmpty():
        nodes = (
            join_lookup(members, large_buckets, ["bucket"], "semi")
            .drop("bucket")
            .distinct()
        )
        texts = persist_intermediate(words.join(nodes, "node", "semi"), "words")
        entries = persist_intermediate(
            select_rarest_shingles(texts, sketch, similarity).join(nodes, "node"),
            "rarest",
        )
        rebucketed = _bucket_by_key(
            entries, "shingle", F.min("component") < F.max("component")
        )
        unchanged = join_lookup(members, large_buckets, ["bucket"], "anti")
        members = persist_intermediate(
            unchanged.unionByName(rebucketed).distinct(), "members"
        )
        buckets = _multi_component_buckets(members, block_words)
    return _tiles_across_blocks(members, buckets)


def _multi_component_buckets(members: DataFrame, block_words: int) -> DataFrame:
    """Persist the buckets that contain more than one component.

    `main` is the largest component, `inner` its block count, and `outer` that of the rest.
    """
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("words").alias("words"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("words", "component")).alias("main"),
            F.ceil(F.max("words") / block_words).alias("inner"),
            F.ceil((F.sum("words") - F.max("words")) / block_words).alias("outer"),
        )
    )
    return persist_intermediate(buckets.filter(F.col("outer") > 0), "buckets")


def _tiles_across_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each block outside a bucket's largest component with every other block in the bucket.

    Nodes outside that component are hashed to the first blocks, and its own nodes to the rest, so
    blocks that are already connected are never compared.
    """
    in_main = F.col("component") == F.col("main")
    num_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    block = F.when(in_main, num_outer + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, num_outer)
    )
    other_blocks = _index_range(
        F.when(in_main, num_outer).otherwise(num_outer + F.col("inner"))
    )
    paired = join_lookup(members, buckets, ["bucket"]).withColumn(
        "other", F.explode(other_blocks)
    )
    return paired.select(
        F.xxhash64("bucket", F.least(block, "other"), F.greatest(block, "other")).alias(
            "tile"
        ),
        F.signum(block - F.col("other")).cast("int").alias("side"),
        "node",
        "component",
    )


def _link_in_tiles(
    members: DataFrame, sketch: OrderMinHash, similarity: float
) -> DataFrame:
    """Return edges between the components of similar nodes that share a tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        edges = []
        for _, tile in groupby(rows, itemgetter(0)):
            _, sides, components, codes = zip(*tile)
            sequences = [sketch.shingles(encoded) for encoded in codes]
            pairs = link_similar(
                sequences, np.array(components), np.array(sides), similarity
            )
            edges += [{"a": components[i], "b": components[j]} for i, j in pairs]
            if len(edges) >= 10_000:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    # Tile sizes are skewed. Range partitioning balances them; hashing could colocate large tiles.
    tiles = members.select("tile", "side", "component", "codes").repartitionByRange(
        "tile"
    )
    return tiles.sortWithinPartitions("tile").mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)
