"""Connected components, by randomised contraction.

Each iteration maps every node to a leader among the nodes it is connected to, and merges nodes with
the same leader. Leaders are picked with a new hash seed each time, so the graph shrinks by a
constant factor per iteration regardless of its shape: even long chains converge in a logarithmic
number of iterations. See Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.kernels import label_components
from tollgate.operators.skew import find_hot_key_hashes, join_lookup
from tollgate.session import materialize

# Arrow batches that a task processes together: two million edges at Spark's default batch size.
BATCHES_AT_ONCE = 200
# Coalesce as the graph shrinks, since tiny partitions would need many more iterations.
MIN_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, ignoring self-loops.

    `edges` must have two non-null columns of the same integer or string type. The result is
    materialized.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    leader_mappings = []
    while edge_count := edges.count():
        coalesced = edges.coalesce(math.ceil(edge_count / MIN_EDGES_PER_TASK))
        leaders = materialize(_pick_leaders(coalesced, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _contract_edges(
            edges, leaders, fits_one_task=edge_count <= MIN_EDGES_PER_TASK
        )

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        resolved = join_lookup(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = materialize(resolved.select("node", component))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.where(F.col("a") != F.col("b")).distinct())


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, fits_one_task: bool
) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    hot_hashes = [] if fits_one_task else find_hot_key_hashes(endpoints, ["node"])
    for side in "ab":
        edges = join_lookup(
            edges, leaders.toDF(side, f"leader_{side}"), [side], hot=hot_hashes
        )
    return _normalize_edges(edges.select("leader_a", "leader_b").toDF("a", "b"))


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any one batch of edges.

    Using a batch's local components, rather than only direct neighbours, saves most iterations.
    """

    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in map(pd.concat, itertools.batched(batches, BATCHES_AT_ONCE)):
            endpoints = np.concatenate([chunk["a"], chunk["b"]])
            hashes = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
            hash_order = hashes.argsort()
            codes = np.empty_like(hash_order)
            codes[hash_order], nodes = pd.factorize(endpoints[hash_order])
            node_hashes = np.empty(len(nodes), dtype=np.int64)
            node_hashes[codes] = hashes
            roots = label_components(codes.reshape(2, -1), len(nodes))
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[roots], "hash": node_hashes[roots]}
            )

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.withColumns(
            {f"hash_{side}": F.xxhash64(F.lit(seed), side) for side in "ab"}
        )
        .mapInPandas(
            find_local_leaders, f"node {node_type}, leader {node_type}, hash bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", F.struct("hash", "leader")).alias("leader"))
    )
