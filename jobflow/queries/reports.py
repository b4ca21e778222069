"""Service performance reports: durations, load, fairness, outcomes and traffic."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators import activity, occupancy, outcomes, queueing, timeline
from jobflow.queries.common import FIRST_DAY, LAST_DAY, SNAPSHOT, read


def job_phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the queue, startup and run durations of each job."""
    return timeline.phase_durations(*read(spark, data_dir, "jobs", "job_state"))


def state_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and latency of each state transition to surface invalid transitions."""
    return timeline.transition_matrix(*read(spark, data_dir, "job_state"))


def state_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outcome probabilities for each non-terminal state from historical transitions."""
    return timeline.outcome_probabilities(*read(spark, data_dir, "job_state"))


def daily_state_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count unfinished jobs by organization and state at the end of each day to track backlog growth."""
    return timeline.daily_state_counts(
        *read(spark, data_dir, "jobs", "job_state"), first_day, last_day
    )


def late_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and out-of-order state rows by day and state."""
    return timeline.late_arrival_counts(*read(spark, data_dir, "job_state"))


def organization_peak_concurrency(
    spark: SparkSession, data_dir: str, until: datetime = SNAPSHOT
) -> DataFrame:
    """Compute each organization's peak job concurrency and time spent over quota."""
    return occupancy.peak_concurrency(
        *read(spark, data_dir, "jobs", "job_state", "organization_quota"), until
    )


def package_exclusivity_violations(
    spark: SparkSession, data_dir: str, until: datetime = SNAPSHOT
) -> DataFrame:
    """Find packages that had concurrent in-flight jobs, which the scheduler should prevent."""
    return occupancy.package_overlaps(
        *read(spark, data_dir, "jobs", "job_state", "payloads"), until
    )


def daily_slot_usage(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute the slot time used per organization and day."""
    return occupancy.daily_slot_usage(
        *read(spark, data_dir, "jobs", "job_state"), first_day, last_day
    )


def queue_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find FIFO violations: jobs overtaken by a newer job from the same user."""
    return queueing.find_fifo_violations(*read(spark, data_dir, "jobs", "job_state"))


def user_service_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure scheduling fairness across the users of each organization."""
    return queueing.service_fairness(*read(spark, data_dir, "jobs", "job_state"))


def queue_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail queue wait times per organization."""
    return queueing.wait_percentiles(*read(spark, data_dir, "jobs", "job_state"))


def job_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successes and failures by payload type and file type, with subtotals."""
    return outcomes.outcome_rollup(
        *read(spark, data_dir, "jobs", "job_state", "payloads")
    )


def dataset_upload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total files and bytes successfully uploaded to each dataset."""
    return outcomes.upload_volume(
        *read(spark, data_dir, "jobs", "job_state", "payloads")
    )


def upload_to_ready_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each upload's start to the first successful processing of its package."""
    return outcomes.time_to_ready(
        *read(spark, data_dir, "jobs", "job_state", "payloads")
    )


def distinct_activity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active jobs and users, per day and over the trailing week."""
    return activity.estimate_active_jobs_and_users(
        *read(spark, data_dir, "jobs", "job_state")
    )


def noisy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jobs that flood the state log each day, such as those with a task in a restart loop."""
    return activity.find_noisy_jobs(*read(spark, data_dir, "job_state"))
