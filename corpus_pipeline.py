"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return only the columns of `documents`. See each stage's operator in `tollgate.llm`
for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.exact_dedup import mark_duplicates
from tollgate.llm.frames import persist_intermediate
from tollgate.llm.mixing import repeat_documents
from tollgate.llm.near_dedup import remove_near_duplicates
from tollgate.llm.quality import score_quality
from tollgate.llm.queries import (
    QUALITY_THRESHOLD,
    pack_sequences_with_checksums,
    plan_training_mix,
    quality_model,
)
from tollgate.sources.datasets import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    scored_df = score_quality(
        docs.select(*DOCUMENT_COLUMNS), quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest ID."""
    return (
        mark_duplicates(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest ID in each near-duplicate cluster."""
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original ID."""
    return repeat_documents(docs.select(*DOCUMENT_COLUMNS), plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    return pack_sequences_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_intermediate(stage(spark, docs, sf_dir), name)
    return docs
