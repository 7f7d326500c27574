"""Turning documents into pieces of token ids that each fit a training sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollgate.llm.arrays import split_bytes, expand_indices, lengths_to_offsets
from tollgate.llm.encoding import Encoder
from tollgate.llm.frames import chunk_texts, sanitise_text

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Return the rows (`doc_id`, `piece`, `start`, `length`, `ids`) of every document.

    A document is its text's ids under a `tokenizers` file, followed by `end_id`; a null or empty
    text gives that id alone. The names of special tokens are ordinary text. Only a document over
    `max_length` is cut, and all but its first piece are then full. A repeated row repeats its
    pieces. `ids` holds little-endian unsigned 32-bit numbers.
    """
    definition = Tokenizer.from_file(tokenizer_file).to_str()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        encoder = None
        for chunk in (
            batch[part] for batch in batches for part in chunk_texts(batch["text"])
        ):
            encoder = encoder or Encoder(shared.value)
            ids, offsets = encoder.encode(chunk["text"])
            sizes = np.diff(offsets) + 1
            doc, piece = expand_indices(-(-sizes // max_length))
            ends = (sizes[doc] - 1) % max_length + 1 + piece * max_length
            lengths = np.minimum(ends, max_length)
            columns = {
                "doc_id": chunk["doc_id"].take(doc),
                "piece": piece.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": split_bytes(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)
