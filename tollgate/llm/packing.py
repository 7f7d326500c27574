"""Pack pieces into bounded-length sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into bounded-size leaves, and each leaf is packed with best-fit
decreasing. Nearly full bins are closed. Underfull bins move to the parent node as single items,
where they are repacked with those of sibling nodes, and so on up to the root. Only ids and
lengths are shuffled through the tree.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.frames import unpack_row, persist_intermediate, pack_row

# A bin filled to at least this fraction of its capacity is closed.
FILL_THRESHOLD = 0.99

_PLACEMENT_SCHEMA = (
    "node bigint, item bigint, bin bigint, offset bigint, open_length bigint"
)


def pack(
    pieces: DataFrame, capacity: int, node_items: int = 65_536, fan_in: int = 16
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of at most `capacity`.

    Every row, including duplicates, gets its own slot, and slots in a sequence are contiguous.
    A null length counts as 0, and a length outside 0 to `capacity` raises `ValueError`. Each tree
    node has `fan_in` children and packs about `node_items` items.
    """
    if not 2 <= fan_in <= node_items:
        raise ValueError("fan_in must be between 2 and node_items")
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length")
    item_id = F.monotonically_increasing_id().alias("item")
    indexed = persist_intermediate(pieces.select(pack_row(), item_id, length), "pieces")
    is_short = F.col("length") < capacity
    is_invalid = ~F.col("length").between(0, capacity)
    num_short, num_invalid = indexed.agg(
        F.count_if(is_short), F.count_if(is_invalid)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    num_nodes = max(1, math.ceil(num_short / node_items))
    leaf_id = F.pmod(F.xxhash64("item"), F.lit(num_nodes)).alias("node")
    items = indexed.filter(is_short).select(leaf_id, "item", "length")
    placements = _assign_bins(items, num_nodes, capacity, fan_in, node_items // fan_in)
    return unpack_row(
        indexed.join(placements, "item", "left"),
        sequence_id=F.coalesce("bin", "item"),
        offset=F.coalesce("offset", F.lit(0)),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `ids` and ordered `pieces`."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins, offsets = [], []
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    for position, length in enumerate(lengths):
        bin_id, free_space = position, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bins, dtype=np.int64), np.array(offsets, dtype=np.int64)


def _assign_bins(
    items: DataFrame, num_nodes: int, capacity: int, fan_in: int, max_open_bins: int
) -> DataFrame:
    """Recursively assign a final `bin` and `offset` to each item at one level of the tree.

    To bound its parent's input, a node forwards only its `max_open_bins` emptiest underfull bins
    and closes the rest. The emptiest bins are the ones that can still merge: best fit leaves at
    most one bin per node half empty, and every merge requires such a bin.
    """

    def pack_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("length", "descending"), ("item", "ascending")])
        bins, offsets = best_fit(node["length"].to_pylist(), capacity)
        bin_lengths = np.bincount(bins, node["length"].to_numpy(), len(bins)).astype(
            np.int64
        )
        underfull = np.unique(bins[bin_lengths[bins] < FILL_THRESHOLD * capacity])
        is_closed = np.ones(len(bins), dtype=bool)
        is_closed[
            underfull[bin_lengths[underfull].argsort(kind="stable")[:max_open_bins]]
        ] = False
        return pa.table(
            {
                "node": node["node"],
                "item": node["item"],
                "bin": node["item"].take(bins),
                "offset": offsets,
                "open_length": pa.array(bin_lengths, mask=is_closed),
            }
        )

    placements = items.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA)
    if num_nodes == 1:
        return placements.select("item", "bin", "offset")
    placements = persist_intermediate(placements, "bins")
    open_bins = placements.filter(F.col("open_length").isNotNull()).select(
        F.expr(f"node DIV {fan_in}").alias("node"),
        "item",
        F.col("open_length").alias("length"),
    )
    merged = _assign_bins(
        open_bins, math.ceil(num_nodes / fan_in), capacity, fan_in, max_open_bins
    )
    return placements.join(
        merged.toDF("bin", "outer_bin", "shift"), "bin", "left"
    ).select(
        "item",
        F.coalesce("outer_bin", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
