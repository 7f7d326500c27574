"""Categorical feature encoding for incidents."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def traits(**features: Column) -> Column:
    """Build a `traits` array column of "name=value" tokens. Null is its own category."""
    tokens = [F.concat_ws("=", F.lit(name), value) for name, value in features.items()]
    return F.array(*tokens).alias("traits")


def build_feature_encoder() -> CountVectorizer:
    """Build the stage that one-hot encodes every token seen in training into `features`."""
    return CountVectorizer(inputCol="traits", outputCol="features", vocabSize=2**31 - 1)
