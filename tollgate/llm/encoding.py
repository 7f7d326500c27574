"""Encode chunks of texts as token ids, tokenizing each distinct word only once."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tollgate.llm.arrays import (
    split_bytes,
    flatten_bytes,
    gather,
    lengths_to_offsets,
    slice_by_size,
)
from tollgate.llm.words import split_at_boundaries, is_non_whitespace

ID_TYPE = np.dtype("<u4")
# A task clears its word cache once the cached words exceed this many bytes.
CACHE_BYTES = 8 << 20
# Approximate bytes of text per tokenizer call, and maximum words joined into one input string.
CALL_BYTES, JOINED_WORDS = 1 << 17, 256

_ASCII_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


class Encoder:
    """Encodes text using a `tokenizers` JSON definition, treating special tokens as plain text.

    A plain byte-level tokenizer never merges across words, so token ids are cached per word. Any
    other tokenizer is called on the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            # Disable the built-in BPE cache, which is thread-local and would outlive the task.
            tokenizer.model._resize_cache(0)
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._works_by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._works_by_word:
            return self._encode_whole(texts)
        data, offsets = flatten_bytes(texts)
        words = split_at_boundaries(data, offsets, _safe_split_points(data))
        entries = self._remember(words.distinct)
        starts = self._offsets[entries]
        lengths = np.diff(self._offsets)[entries][words.codes]
        return (
            gather(self._ids, starts[words.codes], lengths),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, ID_TYPE)], []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), CALL_BYTES
        ):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encodings), ID_TYPE)
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, many per input string, and return each word's cache index."""
        if self._words.nbytes > CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary[num_cached:])
        split_mask = ~np.append(_safe_split_points(data), False)[offsets]
        split_mask[::JOINED_WORDS] = True
        ids, _ = self._encode_whole(
            split_bytes(data, offsets[split_mask]).cast(pa.string())
        )
        ends = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._words, self._ids = dict_encoded.dictionary, np.concatenate(
            [self._ids, ids]
        )
        return dict_encoded.indices[num_cached:].to_numpy()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.zeros(0, ID_TYPE), np.zeros(1, np.int64)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex splits regardless of context.

    These are whitespace after a non-whitespace character, and punctuation after a letter.
    """
    non_whitespace = is_non_whitespace(data)
    split_mask = np.zeros(len(data), dtype=bool)
    split_mask[1:] = non_whitespace[:-1] & ~non_whitespace[1:]
    after_non_ascii = np.flatnonzero(split_mask[1:] & (data[:-1] >= 0x80)) + 1
    suffixes = (
        data[after_non_ascii - 2].astype(np.int64) << 8 | data[after_non_ascii - 1]
    )
    split_mask[after_non_ascii[np.isin(suffixes, _WHITESPACE_SUFFIXES)]] = False
    split_mask[1:] |= _ASCII_LETTERS[data[:-1]] & _PUNCTUATION[data[1:]]
    return split_mask
