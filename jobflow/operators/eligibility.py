"""Determine which waiting jobs are eligible to start, and their order given the current state.

The scheduler counts a job only if it is not completed and has a user, a payloads row, a quota row and
a current state. A counted AVAILABLE job is eligible while its organization has a free slot and no
counted job on the same package is in flight.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from jobflow import states
from jobflow.functions.columns import first_match
from jobflow.functions.times import timestamp_literal
from jobflow.operators import ordered
from jobflow.operators.keyed import (
    USER_KEYS,
    add_match_flag,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.payloads import stored_package_ids
from jobflow.operators.state_log import keyed_by_job_id, with_current_state
from jobflow.sources.scratch import materialize

# Sentinel last-submission time for users with no submissions.
NEVER_SUBMITTED = datetime(1900, 1, 1, tzinfo=UTC)

# Key of the lock held by an in-flight job. Jobs without a package share one lock per organization.
LOCK_KEYS = ["organization_id", "package_lock"]
FAIR_SHARE_ORDER = ["last_submitted", "used_share", "available_at", "job_id"]


def _is_in_motion() -> Column:
    return col("state").isin(states.IN_FLIGHT)


def _is_waiting() -> Column:
    return col("state") == states.AVAILABLE


def _is_counted() -> Column:
    return col("left_out").isNull()


def _build_scheduler_view(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Join jobs to their state, package and quota. ``left_out`` holds the exclusion reason for uncounted jobs."""
    packages = stored_package_ids(payloads).withColumn(
        "package_lock", coalesce(col("package_id").cast("string"), lit("none"))
    )
    enriched_jobs = lookup_join(
        with_current_state(jobs, job_state, how="left"), packages, "payload_id"
    )
    enriched_jobs = lookup_join(
        enriched_jobs,
        quotas.select("organization_id", "slots_allowed"),
        "organization_id",
    )
    exclusion_reason = first_match(
        {
            "completed": col("completed"),
            "no_user": col("user_id").isNull(),
            "no_payload": col("package_lock").isNull(),
            "no_quota": col("slots_allowed").isNull(),
            "no_state": col("state").isNull(),
        }
    )
    return enriched_jobs.withColumn("left_out", exclusion_reason)


def _filter_open_jobs(
    jobs: DataFrame, job_state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the jobs that are not completed and the state log prefiltered to them. Extra log rows may remain."""
    open_jobs = keyed_by_job_id(jobs).filter(~col("completed"))
    return open_jobs, prefilter_by_keys(job_state, open_jobs, "job_id")


def compute_package_loads(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Count in-flight and waiting jobs per package, with the organization's quota. Uncounted jobs are ignored."""
    return (
        _build_scheduler_view(*_filter_open_jobs(jobs, job_state), payloads, quotas)
        .filter(_is_counted() & (_is_in_motion() | _is_waiting()))
        .groupBy("organization_id", "package_id", "slots_allowed")
        .agg(
            count_if(_is_in_motion()).alias("in_motion_jobs"),
            count_if(_is_waiting()).alias("waiting_jobs"),
        )
    )


def get_locked_packages(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the packages locked by an in-flight job, with the number of jobs waiting for each."""
    return (
        compute_package_loads(jobs, job_state, payloads, quotas)
        .filter(col("in_motion_jobs") > 0)
        .drop("slots_allowed")
    )


def compute_quota_usage(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Compute used and free slots, the backlog and the number of uncounted open jobs for each quota row."""
    job_counts = (
        _build_scheduler_view(*_filter_open_jobs(jobs, job_state), payloads, quotas)
        .groupBy("organization_id")
        .agg(
            count_if(_is_counted() & _is_in_motion()).alias("in_motion_jobs"),
            count_if(_is_counted() & _is_waiting()).alias("waiting_jobs"),
            count_if(~_is_counted()).alias("unseen_jobs"),
        )
    )
    slots_allowed = col("slots_allowed")
    in_flight_count = col("in_motion_jobs")
    return (
        quotas.join(job_counts, "organization_id", "left")
        .fillna(0, ["in_motion_jobs", "waiting_jobs", "unseen_jobs"])
        .select(
            "organization_id",
            "slots_allowed",
            "in_motion_jobs",
            "waiting_jobs",
            greatest(slots_allowed - in_flight_count, lit(0)).alias("free_slots"),
            when(slots_allowed > 0, in_flight_count / slots_allowed).alias(
                "used_share"
            ),
            "unseen_jobs",
        )
    )


def waiting_jobs(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return every AVAILABLE job with its organization's load and the ``reason`` it is blocked, or 'eligible'."""
    active_jobs = materialize(
        _build_scheduler_view(jobs, job_state, payloads, quotas)
        .filter(_is_in_motion() | _is_waiting())
        .select(
            "job_id",
            *USER_KEYS,
            "payload_id",
            "package_id",
            "package_lock",
            "slots_allowed",
            "state",
            col("state_sent_at").alias("available_at"),
            "last_stored_at",
            "left_out",
        )
    )
    in_flight_jobs = active_jobs.filter(_is_in_motion() & _is_counted())
    in_flight_counts = in_flight_jobs.groupBy("organization_id").agg(
        count("*").alias("in_motion_jobs")
    )
    waiting_jobs = lookup_join(
        active_jobs.filter(_is_waiting()), in_flight_counts, "organization_id"
    ).fillna(0, ["in_motion_jobs"])
    waiting_jobs = add_match_flag(
        waiting_jobs, in_flight_jobs.select(LOCK_KEYS).distinct(), LOCK_KEYS, "locked"
    )
    blocked_reason = first_match(
        {
            "quota_full": col("in_motion_jobs") >= col("slots_allowed"),
            "package_busy": col("locked"),
        },
        "eligible",
    )
    return waiting_jobs.withColumn("reason", coalesce("left_out", blocked_reason)).drop(
        "left_out", "locked", "state"
    )


def get_eligible_jobs(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the jobs that can start now, with their organization's ``free_slots`` and ``used_share``."""
    eligible_jobs = waiting_jobs(
        *_filter_open_jobs(jobs, job_state), payloads, quotas
    ).filter(col("reason") == "eligible")
    return eligible_jobs.drop("reason").withColumns(
        {
            "free_slots": col("slots_allowed") - col("in_motion_jobs"),
            "used_share": try_divide("in_motion_jobs", "slots_allowed"),
        }
    )


def _filter_jobs_with_user(jobs: DataFrame) -> DataFrame:
    return keyed_by_job_id(jobs).filter(col("user_id").isNotNull())


def _last_stored_submission() -> Column:
    return F.max(coalesce("submitted_at", timestamp_literal(NEVER_SUBMITTED)))


def get_last_submissions(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return each user's latest submission time across all jobs.

    ``stored_at`` comes from the ``submitted_at`` column, and ``logged_at`` from the state log.
    """
    submissions = job_state.filter(col("state") == states.SUBMITTED)
    latest_submissions = submissions.groupBy("job_id").agg(
        F.max("sent_at").alias("logged_at")
    )
    return (
        _filter_jobs_with_user(jobs)
        .join(latest_submissions, "job_id", "left")
        .groupBy(USER_KEYS)
        .agg(
            _last_stored_submission().alias("stored_at"),
            F.max("logged_at").alias("logged_at"),
        )
    )


def get_candidate_jobs(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the eligible jobs with the ``FAIR_SHARE_ORDER`` columns, using the stored submission times."""
    eligible_jobs = get_eligible_jobs(jobs, job_state, payloads, quotas)
    user_jobs = prefilter_by_keys(
        _filter_jobs_with_user(jobs), eligible_jobs, USER_KEYS
    )
    last_submissions = user_jobs.groupBy(USER_KEYS).agg(
        _last_stored_submission().alias("last_submitted")
    )
    return lookup_join(eligible_jobs, last_submissions, USER_KEYS, "inner")


def ranked(candidate_jobs: DataFrame) -> DataFrame:
    """Add ``queue_rank``, ordering by least recently served user, then lowest quota usage, then oldest job."""
    return ordered.with_global_row_number(
        candidate_jobs, FAIR_SHARE_ORDER, "queue_rank"
    )


def select_next_job(candidate_jobs: DataFrame) -> DataFrame:
    """Return the next job to start, if any."""
    return candidate_jobs.orderBy(FAIR_SHARE_ORDER).limit(1)
