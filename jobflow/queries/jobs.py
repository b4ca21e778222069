"""Queries over jobs and their current and historical states."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobflow import states
from jobflow.operators import job_views, state_log
from jobflow.queries.common import SNAPSHOT, read


def jobs_with_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job with its latest state by ``sent_at``, regardless of ingestion time."""
    return job_views.get_current_jobs(*read(spark, data_dir, "jobs", "job_state"))


def open_jobs_with_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that are not completed, with their state and main payload fields."""
    return job_views.get_open_jobs_with_payload(
        *read(spark, data_dir, "jobs", "job_state", "payloads")
    )


def job_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job's state history as numbered steps, each with its validity interval."""
    return state_log.state_history(*read(spark, data_dir, "jobs", "job_state"))


def open_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered state history of jobs that are not completed, showing how each reached its current state."""
    return state_log.open_history(*read(spark, data_dir, "jobs", "job_state"))


def jobs_in_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that are launching or running, with the time they entered that state."""
    return job_views.get_jobs_in_motion(*read(spark, data_dir, "jobs", "job_state"))


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each organization's running jobs and whether it has any jobs waiting."""
    return job_views.get_organization_activity(
        *read(spark, data_dir, "jobs", "job_state", "organization_quota")
    )


def organization_jobs_in_state(
    spark: SparkSession,
    data_dir: str,
    organization_id: int | None = None,
    state: str | None = None,
) -> DataFrame:
    """Filter jobs by organization and current state. Defaults to AVAILABLE and RUNNING for all organizations with a quota."""
    target_states = [states.AVAILABLE, states.RUNNING] if state is None else [state]
    tables = read(spark, data_dir, "jobs", "job_state", "organization_quota")
    return job_views.get_organization_records(*tables, target_states, organization_id)


def state_retry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each job entered each state. The retry limit applies to this count."""
    return state_log.retry_counts(*read(spark, data_dir, "jobs", "job_state"))


def terminal_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated user notifications for finished jobs."""
    return job_views.build_terminal_notifications(
        *read(spark, data_dir, "jobs", "job_state")
    )


def job_state_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = SNAPSHOT - timedelta(hours=12),
) -> DataFrame:
    """Return each job's state as of ``moment``, both by event time and as known to the service at that time."""
    return state_log.state_as_of(*read(spark, data_dir, "jobs", "job_state"), moment)
