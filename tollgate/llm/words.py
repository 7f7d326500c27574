"""Split texts into dictionary-encoded words, so later steps process each distinct word once."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tollgate.llm.arrays import split_bytes, flatten_bytes


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum word values within each text, given one value per distinct word."""
        return np.bincount(
            self.owners(), word_values[self.codes], len(self.offsets) - 1
        )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, delimited by ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    return np.diff(_word_starts(is_non_whitespace(data), offsets).searchsorted(offsets))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, discarding the delimiters."""
    data, offsets = flatten_bytes(texts)
    starts = _word_starts(is_non_whitespace(data), offsets)
    untrimmed = _encode_words(starts, data, offsets)
    return untrimmed._replace(distinct=pc.ascii_rtrim_whitespace(untrimmed.distinct))


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> EncodedWords:
    """Split concatenated texts at each text offset and before each byte set in `is_boundary`."""
    is_start = np.append(is_boundary, True)
    is_start[offsets] = True
    return _encode_words(np.flatnonzero(is_start[:-1]), data, offsets)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def stable_hashes(words: pa.Array) -> np.ndarray:
    """Return 64-bit string hashes that are deterministic across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(encoded, categorize=False)


def _word_starts(is_word_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    follows_delimiter = np.concatenate([[True], ~is_word_byte])
    follows_delimiter[offsets] = True
    return np.flatnonzero(is_word_byte & follows_delimiter[:-1])


def _encode_words(
    starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> EncodedWords:
    encoded = split_bytes(data, np.append(starts, len(data))).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return EncodedWords(
        distinct, encoded.indices.to_numpy(), starts.searchsorted(offsets)
    )
