"""Approximate nearest neighbour search by inner product over a sharded graph index.

Vectors are hash-partitioned by id into bounded-size shards, each with its own robust-pruned graph.
The index is a table with one row per node, so it can be written once and searched many times.
Each query block runs a beam search on every shard, and the top results are merged. The required
beam width depends on the data, so each shard first measures its recall on a sample of the queries.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tollgate.llm.arrays import expand_indices, occurrence_numbers, lengths_to_offsets
from tollgate.llm.frames import persist_intermediate
from tollgate.llm.pruned_graph import BATCH_SIZE, Graph, build_graph, scale_vectors
from tollgate.operators.ordered import top_per_group
from tollgate.operators.skew import join_lookup

BEAM, MIN_RECALL = 128, 0.95
# Queries sampled per block to measure a shard's recall against brute-force search.
CALIBRATION_QUERIES = 64
INDEX_SCHEMA = (
    "dimensions int, shard int, node int, vec_ids array<bigint>, vector array<double>,"
    " edges array<int>, is_entry boolean"
)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8_192,
    degree: int = 32,
    beam_width: int = 64,
    prune_alpha: float = 1.2,
) -> DataFrame:
    """Build and persist an index of all valid (`vec_id`, `embedding`) rows.

    A row is invalid if its id is null, or its vector is null, zero, or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. Vectors of different
    dimensions are sharded separately and never compared. Identical vectors in a shard share a node.
    """

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        vectors, first_indices, row_to_node = np.unique(
            _to_matrix(rows), True, True, axis=0
        )
        graph = build_graph(scale_vectors(vectors), degree, beam_width, prune_alpha)
        nodes = np.arange(len(vectors), dtype=np.int32)
        vec_ids = rows["vec_id"].to_numpy()[row_to_node.argsort(kind="stable")]
        is_edge = graph.edges != nodes[:, None]
        edges = graph.edges[is_edge].astype(np.int32)
        return pa.table(
            {
                "dimensions": rows["dimensions"].take(first_indices),
                "shard": rows["shard"].take(first_indices),
                "node": nodes,
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(row_to_node)), vec_ids
                ),
                "vector": rows["vector"].take(first_indices),
                "edges": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_edge.sum(axis=1)), edges
                ),
                "is_entry": np.isin(nodes, graph.entries),
            }
        )

    shards = _assign_partitions(
        _get_valid_vectors(embeddings), shard_rows, "shard"
    ).groupBy("dimensions", "shard")
    return persist_intermediate(shards.applyInArrow(index_shard, INDEX_SCHEMA), "index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int | None = BEAM,
    block_rows: int = 8_192,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of the top `k` matches found for each query.

    `queries` has `vec_id` and `embedding`. Invalid queries return no rows, and a query never
    matches its own id. `score` is the exact inner product in double precision, with ties broken by
    the smaller id. The beam starts at `beam_width` and doubles until the calibration queries reach
    `min_recall` within the shard. Pass `beam_width=None` for brute-force search.
    """

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not (nodes.num_rows and block.num_rows):
            return _HITS_SCHEMA.empty_table()
        shard, block = _Shard(nodes), block.sort_by("vec_id")
        calibrated_width = beam_width and shard.sufficient_width(
            block, k, beam_width, min_recall
        )
        batch_size = BATCH_SIZE if calibrated_width else 8
        batches = (
            block.slice(start, batch_size)
            for start in range(0, block.num_rows, batch_size)
        )
        return pa.concat_tables(
            shard.best_rows(batch, k, calibrated_width) for batch in batches
        )

    blocks = _assign_partitions(_get_valid_vectors(queries), block_rows, "block")
    group_keys = ["dimensions", "shard", "block"]
    nodes = _replicate_across_partitions(index, blocks, "block").groupBy(*group_keys)
    query_groups = _replicate_across_partitions(blocks, index, "shard").groupBy(
        *group_keys
    )
    hits = nodes.cogroup(query_groups).applyInArrow(
        search_shard, from_arrow_schema(_HITS_SCHEMA)
    )
    ranked = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = BEAM,
    min_recall: float = MIN_RECALL,
) -> float:
    """Return the recall@k of `search_index`, or 1 if there are no true neighbours."""
    approximate = search_index(index, queries, k, beam_width, min_recall=min_recall)
    approximate = approximate.withColumnRenamed("rank", "hit")
    joined = search_index(index, queries, k, None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


class _Shard:
    """One index shard loaded into NumPy arrays."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node")
        self.vectors = _to_matrix(nodes)
        self.members = pc.list_flatten(nodes["vec_ids"]).to_numpy()
        self.member_offsets = lengths_to_offsets(
            pc.list_value_length(nodes["vec_ids"]).to_numpy()
        )
        degrees = pc.list_value_length(nodes["edges"]).to_numpy()
        edges = np.repeat(
            np.arange(nodes.num_rows)[:, None], degrees.max(initial=1), axis=1
        )
        edges[expand_indices(degrees)] = pc.list_flatten(nodes["edges"]).to_numpy()
        self.graph = Graph(
            scale_vectors(self.vectors), edges, np.flatnonzero(nodes["is_entry"])
        )

    def sufficient_width(
        self, queries: pa.Table, k: int, beam_width: int, min_recall: float
    ) -> int:
        """Double the beam until evenly sampled queries reach `min_recall` or it spans the shard."""
        sample = scale_vectors(
            _to_matrix(queries)[:: math.ceil(len(queries) / CALIBRATION_QUERIES)],
            axis=1,
        )
        scores = sample @ self.graph.points.T
        num_neighbours = min(k + 1, len(self.vectors))
        beam_width = max(beam_width, 2 * k)
        is_neighbour = (
            scores >= np.partition(scores, -num_neighbours)[:, -num_neighbours, None]
        )
        while beam_width < len(self.vectors):
            candidates = self.graph.search(sample, beam_width)[0][:, :num_neighbours]
            if (
                np.take_along_axis(is_neighbour, candidates, axis=1).mean()
                >= min_recall
            ):
                break
            beam_width *= 2
        return beam_width

    def best_rows(self, queries: pa.Table, k: int, beam_width: int | None) -> pa.Table:
        """Search the graph, rerank candidates by exact score, and return the top `k` per query."""
        vectors = _to_matrix(queries)
        query_ids = queries["vec_id"].to_numpy()
        if beam_width is None:
            candidates = np.tile(np.arange(len(self.vectors)), (len(vectors), 1))
        else:
            candidates = self.graph.search(scale_vectors(vectors, axis=1), beam_width)[
                0
            ]
        query_idx = np.nonzero(candidates >= 0)[0]
        node_idx = candidates[candidates >= 0]
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        scores = np.zeros(len(node_idx))
        for query_values, node_values in zip(vectors.T, self.vectors.T):
            scores += query_values[query_idx] * node_values[node_idx]

        hit_idx, member_idx = expand_indices(
            np.minimum(np.diff(self.member_offsets)[node_idx], k + 1)
        )
        vec_ids = self.members[self.member_offsets[node_idx[hit_idx]] + member_idx]
        columns = [query_ids[query_idx[hit_idx]], vec_ids, scores[hit_idx]]
        order = np.lexsort([vec_ids, -scores[hit_idx], query_idx[hit_idx]])
        order = order[vec_ids[order] != columns[0][order]]
        order = order[occurrence_numbers(query_idx[hit_idx][order]) < k]
        return pa.table([column[order] for column in columns], schema=_HITS_SCHEMA)


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    valid_rows = embeddings.where(F.col("vec_id").isNotNull() & is_valid)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("vector")).withColumn(
        "dimensions", F.size("vector")
    )


def _assign_partitions(
    vectors: DataFrame, partition_rows: int, partition_col: str
) -> DataFrame:
    """Add `partition_col`, with about `partition_rows` same-dimension vectors per partition."""
    vectors = persist_intermediate(vectors, "vectors")
    counts = vectors.groupBy("dimensions").agg(
        F.ceil(F.count("*") / partition_rows).alias("parts")
    )
    partition_id = F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    joined = join_lookup(
        vectors, persist_intermediate(counts, "counts"), ["dimensions"]
    )
    return joined.select(*vectors.columns, partition_id.alias(partition_col))


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row for every partition of `other_df` with the same vector dimension."""
    max_ids = persist_intermediate(
        other_df.groupBy("dimensions").agg(F.max(partition_col).alias(partition_col)),
        "counts",
    )
    joined = join_lookup(df, max_ids, ["dimensions"])
    return joined.withColumn(
        partition_col, F.explode(F.sequence(F.lit(0), partition_col))
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)
