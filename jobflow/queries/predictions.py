"""Score recent jobs with models trained on earlier ones. Evaluation metrics are written to ``model_metrics``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobflow.plans.predictions import score_jobs
from jobflow.queries.common import SNAPSHOT, create_sandbox_store

LAST_WEEK = SNAPSHOT - timedelta(days=7)


def predict_job_failure(
    spark: SparkSession, data_dir: str, held_out_from: datetime = LAST_WEEK
) -> DataFrame:
    """Return each recent job's predicted failure probability alongside its observed outcome so far."""
    return score_jobs(
        create_sandbox_store(spark, data_dir), "failure_risks", held_out_from
    )


def predict_run_time(
    spark: SparkSession, data_dir: str, held_out_from: datetime = LAST_WEEK
) -> DataFrame:
    """Predict each recent job's run time, to distinguish overdue jobs from those that are simply large."""
    return score_jobs(create_sandbox_store(spark, data_dir), "run_times", held_out_from)
