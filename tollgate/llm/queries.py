"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import mixing
from tollgate.llm.exact_dedup import mark_duplicates
from tollgate.llm.examples import in_fold
from tollgate.llm.frames import limit_arrow_batch_size
from tollgate.llm.html_text import extract_main_text
from tollgate.llm.near_dedup import find_near_duplicates
from tollgate.llm.neighbours import build_index, search_index
from tollgate.llm.packing import pack
from tollgate.llm.quality import QualityModel, fit_quality, score_quality
from tollgate.llm.repeats import remove_duplicate_substrings
from tollgate.llm.token_counts import count_tokens, read_vocabulary
from tollgate.llm.token_pieces import tokenize_and_chunk
from tollgate.llm.toxicity import fit_toxicity, score_toxicity
from tollgate.sources.datasets import read_table

# Vocabulary files, relative to the directory set by the TOKENIZER_DIR environment variable.
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH, END_OF_DOCUMENT = 1024, 2
# Per classifier: (held-out fold, number of folds), and the minimum score for a positive prediction.
QUALITY_FOLD, QUALITY_THRESHOLD = (0, 5), 0.3
TOXICITY_FOLD, TOXICITY_THRESHOLD = (1, 3), 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
QUERY_EVERY, NEIGHBOURS = 20, 20


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    vocabulary = read_vocabulary(_tokenizer_path(COUNTING_VOCABULARY))
    counts = count_tokens(_read(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored_docs = score_quality(
        _read(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return _threshold_predictions(
        scored_docs, in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_sequences_with_checksums(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of at least 100 bytes."""
    return remove_duplicate_substrings(_read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = plan_training_mix(_read(spark, data_dir, "documents"))
    exploded = copy_counts.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(_read(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    marked_docs = mark_duplicates(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of those with an id divisible by 20."""
    embeddings = _read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search_index(build_index(embeddings), queries, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = _read(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity(docs, _training_labels(spark, data_dir, "toxic", held_out))
    return _threshold_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_near_duplicates(_read(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the held-out fold."""
    labels = _training_labels(spark, data_dir, "quality", in_fold(*QUALITY_FOLD))
    return fit_quality(_read(spark, data_dir, "documents"), labels)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Compute the number of copies of each document in the production training mix."""
    sizes = mixing.compute_document_sizes(docs)
    sources = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(sizes), SOURCE_WEIGHTS
    )
    return mixing.sample_copy_counts(
        sizes, mixing.set_targets(sources, MIX_SHARE, MAX_REPEATS)
    )


def pack_sequences_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences, replacing each chunk's token ids with a checksum."""
    tokenizer_path = _tokenizer_path(PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(limit_arrow_batch_size(spark), data_dir, table_name)


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = _read(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _threshold_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
