"""Watchdogs and audits for stuck jobs, orphaned tasks and queued uploads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobflow import states
from jobflow.operators import stuck, tasks
from jobflow.plans import watchdogs
from jobflow.plans.watchdogs import MAX_RUNNING_AGE, MAX_UPLOADING_AGE
from jobflow.queries.common import SNAPSHOT, read, create_sandbox_store


def stale_job_watchdog(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT,
    max_age: timedelta = MAX_RUNNING_AGE,
) -> DataFrame:
    """Close jobs that have run longer than ``max_age`` and have no running task."""
    stale_jobs = watchdogs.close_stale_jobs(
        create_sandbox_store(spark, data_dir), run_time, max_age
    )
    return stale_jobs.select(
        "job_id", "organization_id", "new_state", "task.task_arn", "package_state"
    )


def stuck_upload_watchdog(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT,
    max_age: timedelta = MAX_UPLOADING_AGE,
    max_tries: int = stuck.MAX_TRIES,
) -> DataFrame:
    """Resend the manifests of stuck uploads, throttled by the queue backlog."""
    return watchdogs.resend_stuck_uploads(
        create_sandbox_store(spark, data_dir), run_time, max_age, max_tries
    ).drop("run_at")


def orphan_task_watchdog(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT,
    max_age: timedelta = MAX_RUNNING_AGE,
) -> DataFrame:
    """Report this service's orphaned tasks older than ``max_age`` and request removal of the stopped ones."""
    return watchdogs.stop_orphan_tasks(
        create_sandbox_store(spark, data_dir), run_time, max_age
    ).drop("run_at")


def stuck_job_report(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT,
    max_age: timedelta = MAX_UPLOADING_AGE,
) -> DataFrame:
    """Find jobs stuck in any non-terminal state, including those past the retry limit, which the watchdogs skip."""
    jobs, job_state = read(spark, data_dir, "jobs", "job_state")
    return stuck.stuck_jobs(
        jobs, job_state, states.UNFINISHED, run_time - max_age
    ).drop("payload_id")


def job_task_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile in-flight jobs with running tasks in both directions, regardless of age."""
    return tasks.reconcile_jobs_and_tasks(
        *read(spark, data_dir, "jobs", "job_state", "tasks")
    )


def unidentified_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find this service's tasks that the orphan check must skip, and report what each is missing."""
    return tasks.find_unidentified_tasks(*read(spark, data_dir, "tasks"))


def upload_queue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify queued upload messages by whether they are still needed or only block resends."""
    return stuck.classify_queued_uploads(
        *read(spark, data_dir, "upload_queue", "jobs", "job_state")
    )
