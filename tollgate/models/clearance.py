"""Predict how long a newly reported incident will take to clear.

Issue, road type and hour have multiplicative effects, so the model is additive in log seconds.
Issue cardinality is unbounded, so per-issue intercepts (`level`) are joined from a lookup table.
Road type and hour have low cardinality, so a regression fits their effects on the residuals.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ISSUE, PUBLISHED
from tollgate.functions.addresses import road_type
from tollgate.functions.periods import HOUR
from tollgate.models.features import build_feature_encoder, traits
from tollgate.operators.ordered import exact_percentile, lower_medians, ranked_histogram
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize
from tollgate.sources.files import read_record, write_record

# Rounds of alternately fitting effects and intercepts. Intercepts start at each issue's median.
TRAINING_PASSES = 2
# Examples whose absolute residual in log seconds exceeds this threshold are downweighted.
OUTLIER_DISTANCE = 0.5
# Strength, in incidents, of the ridge penalty that shrinks road and hour factors towards 1.
PRIOR_INCIDENTS = 5.0
# Fallback prediction when there is no training data.
DEFAULT_SECONDS = HOUR


def train_clearance_model(cleared: DataFrame, path: str) -> None:
    """Train on incidents labelled with clearance `seconds` and save the model to a new folder."""
    log_seconds = F.ln(F.greatest("seconds", F.lit(1))).alias("log_seconds")
    train_df = materialize(cleared.select(ISSUE, _feature_tokens(), log_seconds))
    intercepts = materialize(
        lower_medians(train_df, [ISSUE], ["log_seconds"]).toDF(ISSUE, "level")
    )
    histogram = ranked_histogram(train_df, [], "log_seconds")
    default_intercept, n_incidents = histogram.agg(
        exact_percentile("log_seconds", 50), F.sum("copies")
    ).first()
    if n_incidents:
        effects_model, intercepts = _fit_alternating(train_df, intercepts, n_incidents)
    else:
        default_intercept = math.log(DEFAULT_SECONDS)
        effects_model = PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 prediction FROM __THIS__")]
        )
    intercepts.write.parquet(f"{path}/issue_levels")
    effects_model.save(f"{path}/effects")
    write_record(cleared.sparkSession, f"{path}/usual_level.json", default_intercept)


def predict_clearance(incidents: DataFrame, path: str) -> DataFrame:
    """Add `predicted_seconds`, a whole number of at least 1, using the model saved at `path`.

    Unseen issues use the median log duration of all training incidents as their intercept.
    """
    spark = incidents.sparkSession
    joined = join_lookup(
        incidents, spark.read.parquet(f"{path}/issue_levels"), [ISSUE], "left"
    )
    scored = PipelineModel.load(f"{path}/effects").transform(
        joined.select("*", _feature_tokens())
    )
    intercept = F.coalesce(
        "level", F.lit(read_record(spark, f"{path}/usual_level.json"))
    )
    seconds = F.greatest(F.round(F.exp(intercept + F.col("prediction"))), F.lit(1.0))
    return scored.select(*incidents.columns, seconds.alias("predicted_seconds"))


def _fit_alternating(
    train_df: DataFrame, intercepts: DataFrame, n_incidents: int
) -> tuple[PipelineModel, DataFrame]:
    grouped = train_df.groupBy(ISSUE, "traits", F.round("log_seconds", 1).alias("band"))
    observed = F.avg("log_seconds").alias("observed")
    examples = materialize(grouped.agg(observed, F.count("*").alias("n")))
    encoder = build_feature_encoder().fit(examples)
    regression = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=PRIOR_INCIDENTS / n_incidents,
        standardization=False,
    )
    error = F.abs(F.col("label") - F.col("prediction"))
    weight = F.col("n") / F.greatest(error / OUTLIER_DISTANCE, F.lit(1.0))
    intercept = F.sum(weight * (F.col("observed") - F.col("prediction"))) / F.sum(
        weight
    )

    model = None
    for _ in range(TRAINING_PASSES):
        residuals = encoder.transform(
            materialize(join_lookup(examples, intercepts, [ISSUE]))
        )
        residuals = residuals.withColumn("label", F.col("observed") - F.col("level"))
        scored = (
            model.transform(residuals)
            if model
            else residuals.withColumn("prediction", F.lit(0.0))
        )
        model = regression.fit(
            scored.select("features", "label", weight.alias("weight"))
        )
        intercepts = materialize(
            model.transform(residuals).groupBy(ISSUE).agg(intercept.alias("level"))
        )
    return PipelineModel([encoder, model]), intercepts


def _feature_tokens() -> Column:
    return traits(road=road_type(ADDRESS), hour=F.hour(PUBLISHED))
