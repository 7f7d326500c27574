"""Sampling and fold assignment of labelled training examples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.frames import persist_intermediate, sanitise_text


def in_fold(fold: int, num_folds: int) -> Column:
    """Return true if the CRC-32 of the id string modulo `num_folds` is `fold`; false for null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Persist distinct (`text`, `label`) rows and return at most `max_examples` of them.

    `labels` has `doc_id` and `label`. Rows with a null id or a label other than 0 or 1 are ignored.
    Ids are sampled deterministically by lowest hash, and the sample size bounds the broadcast that
    avoids shuffling the corpus. Duplicate texts with the same label count only once.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("double").isin(0, 1)
    )
    valid_labels = valid_labels.select("doc_id", F.col("label").cast("int")).distinct()
    sampled_labels = _sample_by_hash(valid_labels, max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = persist_intermediate(
        texts.select(sanitise_text().alias("text"), "label").distinct(), "examples"
    )
    # The row count can exceed the limit only when an id maps to multiple texts.
    return (
        examples
        if examples.count() <= max_examples
        else _sample_by_hash(examples, max_examples)
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(F.xxhash64(df.columns[0]), *df.columns).limit(max_rows)
