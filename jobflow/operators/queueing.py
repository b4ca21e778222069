"""Queue metrics: historical and estimated wait times, FIFO violations and fairness across users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    percentile_approx,
    try_divide,
    when,
)

from jobflow import states
from jobflow.functions.columns import first_match
from jobflow.functions.times import elapsed_seconds, micros_between, total_seconds
from jobflow.operators import ordered
from jobflow.operators.eligibility import compute_package_loads
from jobflow.operators.keyed import USER_KEYS
from jobflow.operators.state_log import keyed_by_job_id, first_sent

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def queued_jobs(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return the jobs that were ever AVAILABLE, with their first AVAILABLE and SUBMITTED timestamps."""
    timestamps = (
        job_state.filter(col("state").isin(states.AVAILABLE, states.SUBMITTED))
        .groupBy("job_id")
        .agg(
            first_sent(states.AVAILABLE).alias("available_at"),
            first_sent(states.SUBMITTED).alias("submitted_at"),
        )
    )
    return (
        keyed_by_job_id(jobs)
        .select("job_id", *USER_KEYS)
        .join(timestamps.filter(col("available_at").isNotNull()), "job_id")
    )


def find_fifo_violations(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Find jobs still waiting when the same user's later-queued job was submitted, and when that first happened."""
    queued_df = queued_jobs(jobs.filter(col("user_id").isNotNull()), job_state)
    # Break ties on available_at by submission order, so jobs queued at the same time are not flagged against each other.
    windowed_df = ordered.with_window_measures(
        queued_df.withColumn("unserved", col("submitted_at").isNull()),
        USER_KEYS,
        ["available_at", "unserved", "submitted_at", "job_id"],
        first_passed_at=ordered.min_after(col("submitted_at")),
    )
    first_passed_at = col("first_passed_at")
    is_violation = first_passed_at.isNotNull() & (
        col("unserved") | (first_passed_at < col("submitted_at"))
    )
    return windowed_df.filter(is_violation).drop("unserved")


def service_fairness(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Compute Jain's fairness index per organization over the fraction of each user's queued jobs that was submitted."""
    counts_by_user = (
        queued_jobs(jobs.filter(col("user_id").isNotNull()), job_state)
        .groupBy(USER_KEYS)
        .agg(count("*").alias("queued"), count("submitted_at").alias("served"))
    )
    served_ratio = col("served") / col("queued")
    return counts_by_user.groupBy("organization_id").agg(
        count("*").alias("user_count"),
        F.sum("queued").alias("queued_jobs"),
        F.sum("served").alias("served_jobs"),
        F.min(served_ratio).alias("least_share"),
        try_divide(
            F.sum(served_ratio) * F.sum(served_ratio),
            count("*") * F.sum(served_ratio * served_ratio),
        ).alias("fairness"),
    )


def wait_percentiles(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 wait times per organization, using sketches that merge across tasks."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    percentiles = percentile_approx(
        "wait", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        queued_jobs(jobs, job_state)
        .select(
            "organization_id",
            elapsed_seconds("available_at", "submitted_at").alias("wait"),
        )
        .dropna()
        .groupBy("organization_id")
        .agg(
            count("*").alias("job_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)]
        )
    )


def estimate_backlog_drain(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Estimate how long each organization's backlog will take to drain and whether a larger quota would help.

    Jobs run in batches (``waves``) capped by the quota, with at most one job per package. A batch takes the mean
    time that the organization's past jobs held a slot. Without slots or past jobs the estimate is null.
    """
    package_job_count = col("in_motion_jobs") + col("waiting_jobs")
    slots = col("slots_allowed")
    backlogs = (
        compute_package_loads(jobs, job_state, payloads, quotas)
        .groupBy("organization_id", "slots_allowed")
        .agg(
            F.sum("waiting_jobs").alias("waiting_jobs"),
            when(slots > 0, ceil(F.sum(package_job_count) / slots)).alias("by_quota"),
            F.max(when(col("waiting_jobs") > 0, package_job_count)).alias("by_package"),
        )
        .filter(col("waiting_jobs") > 0)
    )
    batch_count = when(slots > 0, greatest("by_quota", "by_package"))
    return backlogs.join(
        _mean_slot_times(jobs, job_state), "organization_id", "left"
    ).select(
        "organization_id",
        "waiting_jobs",
        first_match({"package": col("by_package") >= col("by_quota")}, "quota").alias(
            "limited_by"
        ),
        batch_count.alias("waves"),
        "mean_slot_seconds",
        (batch_count * col("mean_slot_seconds")).alias("drain_seconds"),
    )


def _mean_slot_times(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    return (
        job_state.filter(col("state").isin(states.SUBMITTED, *states.ENDED))
        .groupBy("job_id")
        .agg(
            micros_between(
                first_sent(states.SUBMITTED), first_sent(*states.ENDED)
            ).alias("micros")
        )
        .filter(col("micros") >= 0)
        .join(keyed_by_job_id(jobs), "job_id")
        .groupBy("organization_id")
        .agg((total_seconds(col("micros")) / count("*")).alias("mean_slot_seconds"))
    )
