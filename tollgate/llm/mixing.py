"""Mix sources to target weights using pivotal dependent rounding.

A source's target gives each of its documents the same expected number of copies. The fractional
parts are rounded pairwise: expected words are randomly transferred between two documents until one
has probability 0 or 1. Each step preserves both documents' expectations and their combined word
count. Each bounded-size leaf passes at most one unrounded document up a reduction tree, so a source
misses its target by at most half of one document. See Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", Biometrika 1998.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.frames import (
    map_texts,
    unpack_row,
    persist_intermediate,
    text_bytes,
    pack_row,
)
from tollgate.llm.words import count_words
from tollgate.operators.ordered import running_total
from tollgate.operators.skew import join_lookup

# Probabilities this close to 0 or 1 are rounded to absorb floating-point error.
TOLERANCE = 1e-12

_KEY_COLUMNS = ("doc_id", "source", "text_hash")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Persist each document's `doc_id`, `source` and `size` in words (0 for null text).

    Rows with the same id, source and `text_hash` are indistinguishable downstream. They are
    counted in `rows` and all get the same number of copies.
    """

    def count_batch_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(count_words(texts)) for texts in batches)

    sizes = docs.select(
        "doc_id",
        "source",
        _text_hash(),
        map_texts(count_batch_words, "bigint").alias("size"),
    )
    return persist_intermediate(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    """Aggregate `source_size` and `documents` per `source`. Null is treated as its own source."""
    source_size = F.sum(F.col("size") * F.col("rows")).alias("source_size")
    return sizes.groupBy("source").agg(source_size, F.count("*").alias("documents"))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    ranked = running_total(sources, [], [F.col("source").asc_nulls_last()], F.lit(1))
    weight_index = (F.col("total_before") % len(weights)).cast("int")
    weight = F.lit([float(w) for w in weights])[weight_index]
    return ranked.select(*sources.columns, weight.alias("weight"))


def set_targets(sources: DataFrame, fraction: float, max_repeats: float) -> DataFrame:
    """Add a `target` word count to each weighted source, totalling `fraction` of all words.

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed
    by weight until no target exceeds its cap. A null weight counts as 0.
    """
    sources = persist_intermediate(sources.fillna(0, "weight"), "sources")
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (fraction * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, node_documents: int = 1_024
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to every document in `sizes`.

    `copies` is the source's target divided by its size, rounded up or down; documents with no words
    get 0. The last unrounded document of a source is rounded to the nearest integer. The result
    depends only on the rows and the seed. Each tree node holds about `node_documents` documents.
    """
    if node_documents < 2:
        raise ValueError("a node must hold at least two documents")
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    num_leaves = F.ceil(F.col("documents") / node_documents)
    pending = join_lookup(sizes, targets, ["source"]).select(
        *sizes.columns,
        "source_size",
        "target",
        expected_copies.alias("copies"),
        F.pmod(F.xxhash64(F.lit(seed), *_KEY_COLUMNS), num_leaves).alias("node"),
    )
    num_nodes = targets.agg(F.max(num_leaves)).first()[0] or 1
    resolved = []
    is_integer = F.col("copies") == F.floor("copies")
    while num_nodes > 1:
        level_df = persist_intermediate(
            _pivotal_round_by_node(pending, seed, len(resolved)), "duels"
        )
        resolved.append(level_df.filter(is_integer))
        pending = level_df.filter(~is_integer).withColumn(
            "node", F.expr(f"node DIV {node_documents}")
        )
        num_nodes = math.ceil(num_nodes / node_documents)
    rounded = reduce(
        DataFrame.unionByName,
        resolved,
        _pivotal_round_by_node(pending, seed, len(resolved)),
    )
    return rounded.withColumn("copies", F.round("copies").cast("int")).drop("node")


def repeat_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to its count from `sample_copy_counts`."""
    # A struct join key is null-safe: unlike plain columns, null fields compare equal.
    sampled = copy_counts.filter(F.col("copies") > 0).select(
        F.struct(*_KEY_COLUMNS).alias("key"), "copies"
    )
    join_key = F.struct("doc_id", "source", _text_hash()).alias("key")
    joined = docs.select(pack_row(), join_key).join(sampled, "key")
    return unpack_row(
        joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def pivotal_rounding(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving the size-weighted sum.

    `draws` holds one uniform random number between 0 and 1 per item.
    """
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if not 0 < probs[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        max_gain = min(
            (1 - probs[pivot]) * sizes[pivot], probs[current] * sizes[current]
        )
        max_loss = min(
            probs[pivot] * sizes[pivot], (1 - probs[current]) * sizes[current]
        )
        transfer = max_gain if draw * (max_gain + max_loss) < max_loss else -max_loss
        for i, delta in ((pivot, transfer), (current, -transfer)):
            prob = probs[i] + delta / sizes[i]
            probs[i] = round(prob) if abs(prob - round(prob)) < TOLERANCE else prob
        pivot = next((i for i in (pivot, current) if 0 < probs[i] < 1), None)
    return probs


def _pivotal_round_by_node(docs: DataFrame, seed: int, level: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        # Largest documents first: they need the most steps and cause the most error if left over.
        node = node.sort_by([("size", "descending"), ("draw", "ascending")])
        probs, base_copies = np.modf(node["copies"].to_numpy())
        sizes = np.multiply(node["size"], node["rows"]).tolist()
        draws = node["draw"].to_pylist()
        copies = pa.array(base_copies + pivotal_rounding(probs.tolist(), sizes, draws))
        return node.drop_columns(["draw", "copies"]).append_column("copies", copies)

    draw = F.xxhash64(F.lit(seed), F.lit(level), *_KEY_COLUMNS) / 2.0**64 + 0.5
    schema = docs.schema.toNullable()
    return (
        docs.withColumn("draw", draw)
        .groupBy("source", "node")
        .applyInArrow(round_node, schema)
    )


def _text_hash() -> Column:
    return F.xxhash64(text_bytes()).alias("text_hash")
