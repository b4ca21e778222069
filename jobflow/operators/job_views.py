"""Filtered and aggregated views of jobs joined to their current state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.tasks import valid_task_or_null
from jobflow.operators.keyed import lookup_join, prefilter_by_keys
from jobflow.operators.payloads import keyed_by_payload_id, with_payload
from jobflow.operators.state_log import (
    keyed_by_job_id,
    build_job_lookup,
    log_entry,
    subset_with_current_state,
    with_current_state,
)
from jobflow.sources.scratch import materialize


def get_current_jobs(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return every job that has state rows, with its current state and its task, if known."""
    task = valid_task_or_null(col("task_id"))
    return with_current_state(jobs, job_state).select(
        "job_id",
        "organization_id",
        "user_id",
        "payload_id",
        "completed",
        task["task_arn"].alias("task_arn"),
        task["cluster_arn"].alias("cluster_arn"),
        "state",
        "state_sent_at",
    )


def get_jobs_by_id(
    jobs: DataFrame, job_state: DataFrame, job_ids: DataFrame
) -> DataFrame:
    """Look up jobs and their current state by the ``job_id`` column of ``job_ids``. Unknown ids are dropped."""
    return build_job_lookup(job_ids, jobs, job_state).join(
        job_ids.select("job_id").distinct(), "job_id"
    )


def get_jobs_with_payload(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, job_ids: DataFrame
) -> DataFrame:
    """Look up jobs by id and add their payload text and main fields. Jobs without a payload are dropped."""
    return with_payload(get_jobs_by_id(jobs, job_state, job_ids), payloads).filter(
        col("payload").isNotNull()
    )


def get_jobs_in_states(
    jobs: DataFrame,
    job_state: DataFrame,
    target_states: list[str],
    organization_id: int | None = None,
) -> DataFrame:
    """Return jobs whose current state is in ``target_states``, optionally filtered to one organization."""
    if organization_id is None:
        jobs_with_state = with_current_state(jobs, job_state)
    else:
        jobs_with_state = subset_with_current_state(
            jobs.filter(col("organization_id") == organization_id), job_state
        )
    return jobs_with_state.filter(col("state").isin(target_states))


def get_organization_records(
    jobs: DataFrame,
    job_state: DataFrame,
    quotas: DataFrame,
    target_states: list[str],
    organization_id: int | None = None,
) -> DataFrame:
    """Return records of jobs in ``target_states`` for one organization or, by default, all that have a quota."""
    matching_jobs = get_jobs_in_states(jobs, job_state, target_states, organization_id)
    if organization_id is None:
        matching_jobs = lookup_join(
            matching_jobs, quotas, "organization_id", "left_semi"
        )
    timestamp_columns = ["submitted_at", "created_at", "updated_at"]
    return matching_jobs.select(
        "job_id",
        "organization_id",
        "state",
        "user_id",
        "payload_id",
        "completed",
        *timestamp_columns
    )


def get_open_jobs_with_payload(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return jobs not yet completed with any parseable payload fields, even if the payload is invalid."""
    open_jobs = jobs.filter(~col("completed"))
    parsed_payloads = json_fields.extract_fields(
        prefilter_by_keys(
            keyed_by_payload_id(payloads), open_jobs, "payload_id"
        ).select("payload_id", "payload", "package_id"),
        "payload",
        payload_type=json_fields.string("type"),
        dataset_id=json_fields.integer("datasetId"),
        file_count=json_fields.list_length("files"),
    )
    return lookup_join(
        subset_with_current_state(open_jobs, job_state),
        parsed_payloads,
        "payload_id",
        "inner",
    ).select(
        "job_id",
        "organization_id",
        "user_id",
        "state",
        "package_id",
        "payload_type",
        "dataset_id",
        "file_count",
    )


def get_jobs_in_motion(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return in-flight (launching or running) jobs with the start of their current continuous in-flight period."""
    is_in_flight = col("state").isin(states.IN_FLIGHT)
    last_inactive_entry = F.max(when(~is_in_flight, log_entry())).alias("last_break")
    in_flight_jobs = materialize(
        with_current_state(jobs, job_state, last_inactive_entry)
        .filter(is_in_flight)
        .select("job_id", "organization_id", "state", "last_break")
    )
    in_flight_entries = prefilter_by_keys(
        job_state.filter(is_in_flight), in_flight_jobs, "job_id"
    ).select("job_id", log_entry().alias("entry"))
    return (
        lookup_join(in_flight_entries, in_flight_jobs, "job_id", "inner")
        .filter(col("last_break").isNull() | (col("entry") > col("last_break")))
        .groupBy("job_id", "organization_id", "state")
        .agg(F.min("entry.sent_at").alias("in_motion_since"))
    )


def get_organization_activity(
    jobs: DataFrame, job_state: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return job counts and whether any job is available, for each organization with jobs or a quota."""
    activity = (
        with_current_state(jobs, job_state, how="left")
        .groupBy("organization_id")
        .agg(
            count("state").alias("job_count"),
            count_if(col("state") == states.RUNNING).alias("running_jobs"),
            bool_or(col("state") == states.AVAILABLE).alias("has_available"),
        )
    )
    return (
        quotas.select("organization_id", "slots_allowed")
        .join(activity, "organization_id", "full")
        .fillna({"job_count": 0, "running_jobs": 0, "has_available": False})
    )


def build_terminal_notifications(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Build one notification per reported success or failure, deduplicating redeliveries."""
    reports = job_state.filter(col("state").isin(states.NOTIFIED)).select(
        "job_id", "state", "sent_at"
    )
    owners = keyed_by_job_id(jobs).select("job_id", "organization_id", "user_id")
    notifications = lookup_join(reports.distinct(), owners, "job_id", "inner")
    return notifications.withColumn("success", col("state").isin(states.SUCCESSES))
