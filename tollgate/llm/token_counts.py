"""Unigram token counting with the Viterbi algorithm over a prefix trie.

A unigram tokenizer picks the segmentation that maximises the sum of piece scores. The best
segmentation of a prefix does not depend on what follows it. Each task therefore builds a trie of
the distinct pre-tokens in each chunk of texts, computes the forward score once per node, and stores
a pre-token's count at its terminal node. Tokens are never materialised, and no shuffle is needed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tollgate.llm.arrays import flatten_bytes, lengths_to_offsets
from tollgate.llm.frames import map_texts
from tollgate.llm.words import split_at_boundaries

# SentencePiece vocabularies represent a space with this character.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# An out-of-vocabulary character scores this much below the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# One vectorised trie level costs as much as a scalar step on LONE_BRANCHES branches, so that many
# of the deepest branches are scored individually if they exceed DEEP_BRANCH characters.
LONE_BRANCHES, DEEP_BRANCH = 16, 256

_CODE_POINT_BITS = 21
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = np.array([0, 0x80, 0x800, 0x10000])


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their log probabilities.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with `byte_fallback`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True


def read_vocabulary(path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file.

    Unigram models store log probabilities. BPE models store integer ranks instead, so their pieces
    are assigned Zipf probabilities and the resulting counts only approximate those of the
    original model.
    """
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    has_byte_pieces = any(map(model.is_byte, range(len(model))))
    return Vocabulary(
        dict(zip(model.id_to_piece(ids), scores.tolist())), has_byte_pieces
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `n_tokens` column, which is 0 for null or empty text.

    Text is prefixed with one space and is neither normalised nor truncated. Ties between
    segmentations go to the one with the longer final piece.
    """
    counter = TokenCounter(vocabulary)

    def count_chunk_tokens(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(counter.count(texts)) for texts in chunks)

    return docs.withColumn("n_tokens", map_texts(count_chunk_tokens, "bigint"))


class TokenCounter:
    """Array-backed vocabulary automaton with one state per piece prefix; -1 means no match."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in vocabulary.scores.items()
        }
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        # This ordering also sorts the edges, and makes edge n lead to state n + 1.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        state_ids = {prefix: i for i, prefix in enumerate(["", *sorted_prefixes])}
        edges = [
            state_ids[p[:-1]] << _CODE_POINT_BITS | ord(p[-1]) for p in sorted_prefixes
        ]
        self._edges = np.array([*edges, np.iinfo(np.int64).max])
        self._prefix_scores = {
            prefix: scores.get(prefix, -np.inf) for prefix in state_ids
        }
        self._scores = np.array([*self._prefix_scores.values(), -np.inf])
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._joins = np.zeros((256, 256), dtype=bool)
        self._joins[:, 0x80:0xC0] = True
        for char, next_char in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._joins[char.encode()[-1], next_char.encode()[0]] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, splitting into pre-tokens at boundaries no piece can span."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data), dtype=bool)
        is_boundary[1:] = ~self._joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        pretokens = split_at_boundaries(data, offsets, is_boundary)
        depths = pc.utf8_length(pretokens.distinct).to_numpy()
        is_deep = depths > DEEP_BRANCH
        is_deep[depths.argsort()[:-LONE_BRANCHES]] = False
        counts = np.empty(len(depths))
        counts[~is_deep] = self._terminal_counts(pretokens.distinct.filter(~is_deep))
        counts[is_deep] = list(
            map(self._follow, pretokens.distinct.filter(is_deep).to_pylist())
        )
        return pretokens.totals(counts).astype(np.int64)

    def _terminal_counts(self, pretokens: pa.Array) -> np.ndarray:
        """Count tokens per pre-token by scoring the trie breadth-first, one level in memory.

        Each node has a column per ancestor where a piece could start, holding that piece's state
        and the ancestor's forward score and token count. The last column is the node itself.
        """
        counts = np.zeros(len(pretokens))
        states = np.zeros((1, 1), np.int64)
        scores = np.zeros((1, 1))
        n_tokens = np.zeros((1, 1))
        for parents, code_points, completed_ids, terminal_nodes in build_trie_levels(
            pretokens
        ):
            states = self._advance(states[parents], code_points)
            scores = scores[parents]
            n_tokens = n_tokens[parents]
            path_scores = scores + self._scores[states]
            is_unknown = np.isinf(path_scores[:, -1])
            path_scores[is_unknown, -1] = scores[is_unknown, -1] + self._unknown_score
            best_idx = np.arange(len(path_scores)), path_scores.argmax(axis=1)
            use_bytes = (
                is_unknown
                & (best_idx[1] == path_scores.shape[1] - 1)
                & self._byte_fallback
            )
            n_added = np.where(
                use_bytes,
                _UTF8_LENGTH_BOUNDARIES.searchsorted(code_points, side="right"),
                1,
            )

            is_active = (states >= 0).any(axis=0)
            states = np.column_stack([states[:, is_active], np.zeros_like(parents)])
            scores = np.column_stack([scores[:, is_active], path_scores[best_idx]])
            n_tokens = np.column_stack(
                [n_tokens[:, is_active], n_tokens[best_idx] + n_added]
            )
            counts[completed_ids] = n_tokens[terminal_nodes, -1]
        return counts

    def _follow(self, pretoken: str) -> int:
        """Count the tokens in a single pre-token with a scalar Viterbi pass."""
        prefix_scores, active_prefixes, score, n_tokens = (
            self._prefix_scores,
            [],
            0.0,
            0,
        )
        for char in pretoken:
            active_prefixes.append(("", score, n_tokens))
            active_prefixes = [
                (extended, base_score, count)
                for piece, base_score, count in active_prefixes
                if (extended := piece + char) in prefix_scores
            ]
            candidates = [
                (base_score + prefix_scores[piece], count + 1)
                for piece, base_score, count in active_prefixes
            ]
            if prefix_scores.get(char, -np.inf) == -np.inf:
                fallback_count = len(char.encode()) if self._byte_fallback else 1
                candidates.append(
                    (score + self._unknown_score, n_tokens + fallback_count)
                )
            score, n_tokens = max(candidates, key=itemgetter(0))
        return n_tokens

    def _advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        is_active = states >= 0
        edge_keys = (states << _CODE_POINT_BITS | code_points[:, None])[is_active]
        edge_idx = self._edges.searchsorted(edge_keys)
        states[is_active] = np.where(
            self._edges[edge_idx] == edge_keys, edge_idx + 1, -1
        )
        return states


def build_trie_levels(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Bulk-insert non-empty words into a trie and yield its levels in breadth-first order.

    Each level is (parent nodes, code points, indices of words ending here, their terminal nodes).
    """
    text = flatten_bytes(words)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    word_ids = np.arange(len(words))
    pos = offsets[:-1]
    nodes = np.zeros(len(words), dtype=np.int64)
    while len(word_ids):
        edges, nodes = np.unique(
            nodes << _CODE_POINT_BITS | code_points[pos], return_inverse=True
        )
        is_terminal = pos + 1 == offsets[word_ids + 1]
        yield *np.divmod(edges, 1 << _CODE_POINT_BITS), word_ids[is_terminal], nodes[
            is_terminal
        ]
        word_ids = word_ids[~is_terminal]
        pos = pos[~is_terminal] + 1
        nodes = nodes[~is_terminal]
