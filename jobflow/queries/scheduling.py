"""Scheduler queries: job eligibility, capacity and dispatch decisions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators import eligibility, fair_share, queueing, tasks
from jobflow.plans import dispatch
from jobflow.plans.dispatch import SCHEDULER_TABLES
from jobflow.queries.common import MANIFEST_BUCKET, SNAPSHOT, read, create_sandbox_store


def schedule_and_dispatch(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT,
    max_tasks: int = tasks.MAX_TASKS_PER_CLUSTER,
) -> DataFrame:
    """Dispatch waiting jobs round-robin across users, subject to cluster capacity, quotas and package locks."""
    selected_jobs = dispatch.schedule_and_dispatch(
        create_sandbox_store(spark, data_dir), run_time, max_tasks
    )
    return selected_jobs.select(
        "job_id",
        "pick_number",
        "organization_id",
        "user_id",
        "manifest_type",
        "new_state",
    )


def plan_task_launches(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT,
    bucket: str = MANIFEST_BUCKET,
    max_tasks: int = tasks.MAX_TASKS_PER_CLUSTER,
) -> DataFrame:
    """Assign submitted jobs that have no task yet to clusters with available capacity."""
    launches = dispatch.request_launches(
        create_sandbox_store(spark, data_dir), run_time, bucket, max_tasks
    )
    return launches.select(
        "job_id",
        "launch_number",
        "cluster_arn",
        "payload_id",
        "manifest_uri",
        "outcome",
    )


def next_job(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT
) -> DataFrame:
    """Submit the next job in fair-share order."""
    submitted_job = dispatch.submit_next_job(
        create_sandbox_store(spark, data_dir), run_time
    )
    return submitted_job.select(
        "job_id", "organization_id", "user_id", "payload_id", "state", "last_submitted"
    )


def ranked_eligible_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all currently eligible jobs in fair-share order."""
    ranked = eligibility.ranked(
        eligibility.get_candidate_jobs(*read(spark, data_dir, *SCHEDULER_TABLES))
    )
    return ranked.select(
        "job_id",
        "queue_rank",
        "organization_id",
        "user_id",
        "last_submitted",
        "used_share",
        "available_at",
    )


def admit_until_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that would start, and their order, if quotas and package locks were the only constraints."""
    selected_jobs = fair_share.pick_in_fixed_order(
        eligibility.get_candidate_jobs(*read(spark, data_dir, *SCHEDULER_TABLES))
    )
    return selected_jobs.select(
        "job_id",
        "pick_number",
        "organization_id",
        "user_id",
        "package_id",
        "used_share",
    )


def waiting_job_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waiting job with the reason it has not been scheduled."""
    waiting = eligibility.waiting_jobs(*read(spark, data_dir, *SCHEDULER_TABLES))
    return waiting.select("job_id", "organization_id", "available_at", "reason")


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each organization's used and free slots, backlog, and open jobs not visible to the scheduler."""
    return eligibility.compute_quota_usage(*read(spark, data_dir, *SCHEDULER_TABLES))


def backlog_drain_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each organization's backlog drain time and whether the bottleneck is its quota or a single package."""
    return queueing.estimate_backlog_drain(*read(spark, data_dir, *SCHEDULER_TABLES))


def busy_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages locked by an in-flight job, with the number of jobs waiting on each."""
    return eligibility.get_locked_packages(*read(spark, data_dir, *SCHEDULER_TABLES))


def user_last_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last submission time from both the stored column and the state log."""
    return eligibility.get_last_submissions(*read(spark, data_dir, "jobs", "job_state"))


def cluster_capacity(
    spark: SparkSession, data_dir: str, max_tasks: int = tasks.MAX_TASKS_PER_CLUSTER
) -> DataFrame:
    """Return each cluster's running task count and remaining capacity."""
    return tasks.cluster_capacity(*read(spark, data_dir, "tasks"), max_tasks)
