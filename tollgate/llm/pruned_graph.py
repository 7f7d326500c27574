"""A directed nearest-neighbour graph over one vector shard, with robust pruning and batch search.

See Subramanya et al., "DiskANN: fast accurate billion-point nearest neighbor search on a single
node", NeurIPS 2019. Search ranks by inner product, while pruning uses Euclidean distance.
"""

from dataclasses import dataclass

import numpy as np

from tollgate.llm.arrays import occurrence_numbers

# Search entry points include this many random nodes and this many of the largest-norm vectors.
ENTRY_NODES = 64
# Number of queries searched per batch.
BATCH_SIZE = 256

# A beam entry packs its distance bits, node id and expanded flag into one sortable int64.
_NO_ENTRY = np.iinfo(np.int64).max


@dataclass
class Graph:
    """A search graph where `edges[n]` lists the out-neighbours of `n`, padded with `n` itself."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search for each query until its top `width` nodes are all expanded.

        Returns those nodes, best first, and all expanded nodes. Both are padded with -1.
        """
        visited = np.zeros((len(queries), len(self.points)), dtype=bool)
        visited[:, self.entries] = True
        beam = np.full((len(queries), width), _NO_ENTRY)
        beam = _merge_beam(
            beam,
            _encode_beam_entries(queries @ self.points[self.entries].T, self.entries),
        )
        expanded = []
        while len(
            active := np.flatnonzero((is_unexpanded := beam & 1 == 0).any(axis=1))
        ):
            slot = is_unexpanded[active].argmax(axis=1)
            nodes = _decode_beam_nodes(beam[active, slot])
            beam[active, slot] |= 1
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active] = nodes

            neighbours = self.edges[nodes]
            scores = (self.points.take(neighbours, axis=0) @ queries[active, :, None])[
                :, :, 0
            ]
            flat_idx = active[:, None] * len(self.points) + neighbours
            candidates = np.where(
                visited.take(flat_idx),
                _NO_ENTRY,
                _encode_beam_entries(scores, neighbours),
            )
            visited.put(flat_idx, True)
            beam[active] = _merge_beam(beam[active], candidates)
        return np.where(
            beam == _NO_ENTRY, -1, _decode_beam_nodes(beam)
        ), np.column_stack(expanded)


def scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors to a maximum L2 norm of 1, as float32. With `axis=1`, normalise each one."""
    vectors = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / norms.max(axis=axis, keepdims=True)).astype(np.float32)


def build_graph(points: np.ndarray, degree: int, width: int, slack: float) -> Graph:
    """Build a graph by inserting points of norm at most 1 in random order, in growing batches.

    A beam search of `width` finds each new node's candidate neighbours, pruning keeps at most
    `degree` of them, and reverse edges are added. Unreachable nodes become entry points, so every
    node can be found.
    """
    order = np.random.default_rng(0).permutation(len(points))
    capacity = degree + degree // 2
    graph = Graph(
        points, np.repeat(np.arange(len(points))[:, None], capacity, axis=1), order[:1]
    )
    num_inserted = 1
    while num_inserted < len(points):
        batch = order[
            num_inserted : num_inserted + min(BATCH_SIZE, num_inserted // 4 + 1)
        ]
        candidates = graph.search(points[batch], width)[1]
        neighbours = prune(
            points,
            batch,
            np.where(candidates < 0, batch[:, None], candidates),
            degree,
            slack,
        )
        graph.edges[batch, :degree] = neighbours
        rows, slots = np.nonzero(neighbours != batch[:, None])
        _add_edges(graph, neighbours[rows, slots], batch[rows], degree, slack)
        num_inserted += len(batch)
        graph.entries = order[: min(num_inserted, ENTRY_NODES)]
    # Large-norm vectors have the highest inner products but few incoming edges.
    largest_norm_nodes = np.linalg.norm(points, axis=1).argsort()[-ENTRY_NODES:]
    graph.entries = np.union1d(graph.entries, largest_norm_nodes)
    graph.entries = np.concatenate([graph.entries, _find_unreachable_nodes(graph)])
    return graph


def prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    slack: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node, padding with the node's own id.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than
    to the node. Remaining slots go to those for which no selected neighbour is `slack` times closer.
    """
    rows = np.arange(len(nodes))
    deltas = points.take(candidates, axis=0) - points[nodes, None]
    gram_matrix = deltas @ deltas.transpose(0, 2, 1)
    sq_dists = np.einsum("ncc->nc", gram_matrix)
    sq_dists_to_selected = np.where(candidates == nodes[:, None], -1, np.inf).astype(
        np.float32
    )
    selected = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        strict = np.where(sq_dists_to_selected > sq_dists, sq_dists, np.inf)
        relaxed = np.where(slack**2 * sq_dists_to_selected > sq_dists, sq_dists, np.inf)
        best_idx = strict.argmin(axis=1)
        best_idx = np.where(
            strict[rows, best_idx] < np.inf, best_idx, relaxed.argmin(axis=1)
        )
        has_candidate = relaxed[rows, best_idx] < np.inf
        if not has_candidate.any():
            break
        selected[has_candidate, slot] = candidates[rows, best_idx][has_candidate]
        sq_dists_to_best = (
            sq_dists + sq_dists[rows, best_idx, None] - 2 * gram_matrix[rows, best_idx]
        )
        np.minimum(sq_dists_to_selected, sq_dists_to_best, out=sq_dists_to_selected)
    return selected


def _add_edges(
    graph: Graph, sources: np.ndarray, targets: np.ndarray, degree: int, slack: float
) -> None:
    """Append edges to their sources' adjacency lists, and prune the lists that overflow."""
    round_idx, slot = np.divmod(occurrence_numbers(sources), degree)
    capacity = graph.edges.shape[1]
    for mask in (round_idx == i for i in range(round_idx.max(initial=-1) + 1)):
        nodes, row = np.unique(sources[mask], return_inverse=True)
        padding = np.repeat(nodes[:, None], slot[mask].max() + 1, axis=1)
        adjacency = np.hstack([graph.edges[nodes], padding])
        adjacency[row, (adjacency != nodes[:, None]).sum(axis=1)[row] + slot[mask]] = (
            targets[mask]
        )
        overflow_rows = np.flatnonzero(adjacency[:, capacity] != nodes)
        for batch in np.split(
            overflow_rows, range(BATCH_SIZE, len(overflow_rows), BATCH_SIZE)
        ):
            neighbours = prune(
                graph.points, nodes[batch], adjacency[batch], degree, slack
            )
            adjacency[batch] = nodes[batch, None]
            adjacency[batch, :degree] = neighbours
        graph.edges[nodes] = adjacency[:, :capacity]


def _find_unreachable_nodes(graph: Graph) -> np.ndarray:
    visited = np.zeros(len(graph.points), dtype=bool)
    frontier = graph.entries
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(graph.edges[frontier])
        frontier = frontier[~visited[frontier]]
    return np.flatnonzero(~visited)


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    sortable_bits = bits ^ ((bits >> 31) & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | nodes << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _merge_beam(beam: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.sort(np.hstack([beam, candidates]))[:, : beam.shape[1]]
