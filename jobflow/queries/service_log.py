"""Service log ingestion and analysis."""

from pyspark.sql import DataFrame, SparkSession

from jobflow.learning.log_templates import mine_log_templates
from jobflow.operators import service_log
from jobflow.plans import loading
from jobflow.queries.common import read, create_sandbox_store


def ingest_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log into a typed table that can be queried by job and organization."""
    store = create_sandbox_store(spark, data_dir)
    return loading.ingest_service_log(store, store.read("log_lines"))


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive scheduler and watchdog alarms into incidents and count the jobs that failed during each."""
    return service_log.detect_incidents(
        *read(spark, data_dir, "log_lines", "job_state")
    )


def failed_job_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed or lost job with the last error logged for it in the preceding hour."""
    return service_log.failure_causes(
        *read(spark, data_dir, "jobs", "job_state", "log_lines")
    )


def learn_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates from warnings and errors, and flag whether an alarm rule covers each."""
    return mine_log_templates(*read(spark, data_dir, "log_lines"))
