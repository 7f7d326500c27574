"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.arrays import slice_by_size
from tollgate.session import default_settings, materialize

# Approximate bytes of text a task processes at a time, including `ROW_BYTES` of overhead per row.
CHUNK_BYTES = 6 << 20
ROW_BYTES = 2 << 10

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_INTERMEDIATE_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def limit_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches to roughly one chunk, unless the session already sets a limit.

    This does not affect results. It only saves executor memory by avoiding large batch buffers.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, CHUNK_BYTES // 2)
    return spark


def persist_intermediate(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to shared storage so that it survives executor loss."""
    with default_settings(df.sparkSession, _INTERMEDIATE_WRITE_CONF):
        return materialize(df, label)


def sanitise_text(column: str = "text") -> Column:
    """Return valid UTF-8 for Python to decode, mapping null to "" and invalid bytes to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF that maps a task's chunks of texts to one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(texts[chunk] for texts in batches for chunk in chunk_texts(texts))

    return F.arrow_udf(apply, return_type)(sanitise_text(column))


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch at row boundaries so that working memory is independent of batch size."""
    for chunk in slice_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, CHUNK_BYTES
    ):
        yield chunk
        # Workers are reused, so Arrow's pool would otherwise retain freed memory in later stages.
        pa.default_memory_pool().release_unused()


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the `row` struct and add `results`, replacing any columns with the same names."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in results.items()),
    )
