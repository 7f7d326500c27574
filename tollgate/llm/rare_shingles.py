"""Prefix filtering: select each text's rarest shingles so that similar texts always share one.

Similar texts have most of their shingles in common, so under a global shingle ordering their last
shared shingle is near the end of both lists. Ordering by descending frequency keeps boilerplate
shared by many texts out of those tails. See Chaudhuri, Ganti and Kaushik,
"A primitive operator for similarity joins in data cleaning", ICDE 2006.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.alignment import allowed_edits, hash_occurrences
from tollgate.llm.frames import chunk_texts, persist_intermediate
from tollgate.llm.order_minhash import OrderMinHash
from tollgate.operators.skew import join_lookup


def select_rarest_shingles(
    texts: DataFrame, minhash: OrderMinHash, threshold: float
) -> DataFrame:
    """Return (`node`, `shingle`) rows for a persisted table of encoded texts (`node`, `codes`).

    Two texts that meet the edit similarity `threshold` always share a selected shingle. Shingles
    unique to one text are dropped, so a text with too many of them to match another yields no rows.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_texts(batch["codes"])
        ):
            hashes_by_text = [
                hash_occurrences(minhash.shingles(codes.as_py()))
                for codes in chunk["codes"]
            ]
            lengths = np.array([len(hashes) for hashes in hashes_by_text])
            columns = {
                "node": np.repeat(chunk["node"].to_numpy(), lengths),
                "must_share": np.repeat(
                    lengths - allowed_edits(lengths, threshold), lengths
                ),
                "shingle": np.concatenate(hashes_by_text).view(np.int64),
            }
            yield pa.record_batch(columns)

    shingles = texts.mapInArrow(
        explode_shingles, "node bigint, must_share bigint, shingle bigint"
    )
    counts = persist_intermediate(
        shingles.groupBy("shingle").count().filter(F.col("count") > 1), "shingles"
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked_shingles = join_lookup(shingles, counts, ["shingle"]).withColumn(
        "place", rank
    )
    return ranked_shingles.filter(F.col("place") >= F.col("must_share")).select(
        "node", "shingle"
    )
