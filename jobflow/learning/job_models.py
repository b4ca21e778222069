"""Predict a job's failure probability and run time from features available at creation time.

Both are linear models over hashed payload features. Feature hashing needs no vocabulary, so unseen or
missing values contribute nothing to the score, and model size does not grow with the data.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat_ws,
    count,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    unwrap_udt,
    when,
    zeroifnull,
    zip_with,
)

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import map_value
from jobflow.functions.times import timestamp_literal, seconds_between
from jobflow.operators.keyed import lookup_join
from jobflow.operators.payloads import DISPATCHED_TYPES, valid_payloads
from jobflow.operators.state_log import first_sent, with_current_state
from jobflow.sources.scratch import materialize

FEATURES = ["payload_type", "file_type", "kind_of_work", "log_files", "log_channels"]
HASHED_FEATURES = 1024
FAILURE_REG_PARAM = 0.001
RUN_TIME_REG_PARAM = 0.001


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and evaluation metrics for the held-out jobs. Undefined metrics are None."""

    rows: DataFrame
    metrics: dict[str, float | None]


def build_job_examples(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, held_out_from: datetime
) -> DataFrame:
    """Build examples for jobs that run as tasks, with ``FEATURES``, labels where known and a ``held_out`` flag."""
    payload_features_df = valid_payloads(
        payloads,
        DISPATCHED_TYPES,
        file_type=json_fields.string("fileType"),
        files=json_fields.list_length("files"),
        channels=json_fields.list_length("channels"),
    )
    run_seconds = seconds_between(
        first_sent(states.RUNNING), first_sent(states.SUCCEEDED)
    ).alias("run_seconds")
    outcomes_df = with_current_state(
        jobs.filter(col("created_at").isNotNull()), job_state, run_seconds, how="left"
    )
    state = col("state")
    return lookup_join(outcomes_df, payload_features_df, "payload_id", "inner").select(
        "job_id",
        (col("created_at") >= timestamp_literal(held_out_from)).alias("held_out"),
        when(state.isin(states.FAILURES), True)
        .when(state == states.SUCCEEDED, False)
        .alias("failed"),
        when(col("run_seconds") > 0, col("run_seconds")).alias("run_seconds"),
        "payload_type",
        "file_type",
        concat_ws("/", "payload_type", "file_type").alias("kind_of_work"),
        log1p(zeroifnull("files")).alias("log_files"),
        log1p(zeroifnull("channels")).alias("log_channels"),
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    ).transform(df)


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    """Compute the linear score of sparse ``features`` as an expression, to avoid shipping the model to executors."""
    weights = {
        index: float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
        if weight
    }
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: value * map_value(index, {0: 0.0} | weights),
    )
    return aggregate(
        terms, lit(model.intercept), lambda acc, term: acc + zeroifnull(term)
    )


def _train_test_split(
    examples: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    dataset_df = materialize(
        examples.select("job_id", "held_out", label_col, *FEATURES)
    )
    return dataset_df.filter(
        ~col("held_out") & col(label_col).isNotNull()
    ), dataset_df.filter("held_out")


def score_failure_risk(examples: DataFrame) -> EvaluationResult:
    """Train a logistic regression on earlier jobs and predict ``failure_probability`` for held-out jobs."""
    train_df, test_df = _train_test_split(examples, "failed")
    # Aggregate identical examples into weighted rows so each optimizer iteration scans only distinct examples.
    weighted_df = materialize(
        train_df.groupBy(*FEATURES, col("failed").cast("double").alias("label")).count()
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) == 2:
        model = LogisticRegression(
            weightCol="count", regParam=FAILURE_REG_PARAM, maxIter=25
        ).fit(_hash_features(weighted_df))
        probability = 1 / (1 + exp(-_linear_score(model)))
    else:
        probability = lit(
            (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        )
    predictions_df = _hash_features(test_df).select(
        "job_id", "failed", probability.alias("failure_probability")
    )
    return EvaluationResult(
        predictions_df, {"area_under_roc": _area_under_roc(predictions_df)}
    )


def _area_under_roc(predictions_df: DataFrame) -> float | None:
    labelled_df = predictions_df.dropna().select(
        col("failed").cast("double").alias("label"), "failure_probability"
    )
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability"
    ).evaluate(labelled_df)


def score_run_time(examples: DataFrame) -> EvaluationResult:
    """Train a linear regression on earlier jobs' log run time and compute ``predicted_seconds`` for held-out jobs."""
    train_df, test_df = _train_test_split(examples, "run_seconds")
    median = train_df.agg(percentile_approx("run_seconds", 0.5)).first()[0]
    if median is None:
        return EvaluationResult(
            test_df.select(
                "job_id", "run_seconds", lit(1.0).alias("predicted_seconds")
            ),
            {"log_error": None, "log_error_of_median": None},
        )
    weighted_df = materialize(
        train_df.groupBy(FEATURES).agg(
            avg(log("run_seconds")).alias("label"), count("*").alias("count")
        )
    )
    model = LinearRegression(
        weightCol="count", regParam=RUN_TIME_REG_PARAM, solver="normal"
    ).fit(_hash_features(weighted_df))
    predictions_df = _hash_features(test_df).select(
        "job_id", "run_seconds", exp(_linear_score(model)).alias("predicted_seconds")
    )
    metrics_df = predictions_df.agg(
        avg(F.abs(log("predicted_seconds") - log("run_seconds"))).alias("log_error"),
        avg(F.abs(math.log(median) - log("run_seconds"))).alias("log_error_of_median"),
    )
    return EvaluationResult(predictions_df, metrics_df.first().asDict())
