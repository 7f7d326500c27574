"""Predict missing issue labels with naive Bayes on road type, time and duration."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.incidents import (
    ADDRESS,
    ARCHIVED,
    ISSUE,
    PUBLISHED,
    STATUS,
    STATUS_TIME,
)
from tollgate.functions.addresses import road_type
from tollgate.functions.periods import seconds_between
from tollgate.models.features import build_feature_encoder, traits
from tollgate.session import materialize

# Durations are bucketed on a log scale, with this ratio between consecutive bucket widths.
DURATION_BAND_RATIO = 1.35
HOURS_PER_BAND = 3


def issue_label() -> Column:
    """Return a refined report's trimmed issue, or null if it is missing or blank."""
    return F.nullif(F.trim(ISSUE), F.lit(""))


def train_issue_model(reports: DataFrame, path: str) -> None:
    """Train on refined reports that have an issue label and save the model to a new folder."""
    labelled = reports.select(_feature_tokens(), issue_label().alias("issue")).filter(
        F.isnotnull("issue")
    )
    examples = materialize(labelled.groupBy("traits", "issue").count())
    stages = [
        StringIndexer(
            inputCol="issue", outputCol="label", stringOrderType="alphabetAsc"
        ),
        build_feature_encoder(),
        NaiveBayes(weightCol="count", smoothing=0.5),
    ]
    model = (
        PipelineModel([])
        if examples.isEmpty()
        else Pipeline(stages=stages).fit(examples)
    )
    model.save(path)


def predict_issue(reports: DataFrame, path: str) -> DataFrame:
    """Add `predicted_issue` using the model saved at `path`; null if it had no training data."""
    stages = PipelineModel.load(path).stages
    if not stages:
        return reports.withColumn("predicted_issue", F.lit(None).cast("string"))
    indexer, encoder, classifier = stages
    scored = classifier.transform(
        encoder.transform(reports.select("*", _feature_tokens()))
    )
    issue = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return scored.select(*reports.columns, issue.alias("predicted_issue"))


def _feature_tokens() -> Column:
    seconds = seconds_between(PUBLISHED, STATUS_TIME)
    is_cleared = (F.trim(STATUS) == ARCHIVED) & (seconds > 0)
    return traits(
        road=road_type(ADDRESS),
        hours=F.floor(F.hour(PUBLISHED) / HOURS_PER_BAND),
        month=F.month(PUBLISHED),
        duration=F.when(is_cleared, F.floor(F.log(DURATION_BAND_RATIO, seconds))),
    )
