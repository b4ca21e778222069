"""Build responses to batches of read-only requests for jobs and package states."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobflow.functions.columns import first_match, null_unless
from jobflow.functions.documents import public_job_json
from jobflow.operators.keyed import add_match_flag, lookup_join
from jobflow.operators.packages import (
    DATASET_PACKAGE_KEY,
    infer_package_states,
    prefilter_by_packages,
)
from jobflow.operators.requests import (
    GET_ALL_JOBS,
    GET_JOB,
    GET_PACKAGE_STATE,
    filter_by_operation,
)
from jobflow.operators.state_log import (
    build_job_lookup,
    subset_with_current_state,
    with_current_state,
)

PUBLIC_JOB_COLUMNS = [
    "job_id",
    "organization_id",
    "user_id",
    "payload_id",
    "state",
    "created_at",
    "updated_at",
]


def get_public_jobs(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return the public record of every job that has state rows."""
    return with_current_state(jobs, job_state).select(PUBLIC_JOB_COLUMNS)


def resolve_job_requests(
    requests: DataFrame, jobs: DataFrame, job_state: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Return the public record for each job request, or a ``status`` explaining why the lookup failed."""
    job_requests = filter_by_operation(requests, GET_JOB).select(
        "request_id", "organization_id", "job_id"
    )
    job_lookup = build_job_lookup(job_requests, jobs, job_state).select(
        PUBLIC_JOB_COLUMNS
    )
    job_requests = add_match_flag(
        job_requests, quotas, "organization_id", "has_quota"
    ).drop("organization_id")
    status = first_match(
        {
            "bad_id": col("job_id").isNull(),
            "no_organization": ~col("has_quota"),
            "no_job": col("state").isNull(),
        },
        "ok",
    )
    return (
        lookup_join(job_requests, job_lookup, "job_id")
        .withColumn("status", status)
        .select(
            "request_id",
            "status",
            *null_unless(col("status") == "ok", *PUBLIC_JOB_COLUMNS)
        )
    )


def get_requested_organizations(requests: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the organizations whose jobs were requested, flagged as ``found`` if they have a quota row."""
    requested_orgs = (
        filter_by_operation(requests, GET_ALL_JOBS)
        .select("organization_id")
        .dropna()
        .distinct()
    )
    return add_match_flag(requested_orgs, quotas, "organization_id", "found", hot=False)


def organization_jobs(
    organizations: DataFrame, jobs: DataFrame, job_state: DataFrame
) -> DataFrame:
    """Return the public job records of the given organizations, each also serialized as ``job_json``."""
    org_jobs = lookup_join(jobs, organizations, "organization_id", "left_semi")
    return subset_with_current_state(org_jobs, job_state).select(
        *PUBLIC_JOB_COLUMNS, public_job_json().alias("job_json")
    )


def resolve_package_state_requests(
    requests: DataFrame,
    jobs: DataFrame,
    job_state: DataFrame,
    payloads: DataFrame,
    quotas: DataFrame,
) -> DataFrame:
    """For each package state request, return the state and the job it was inferred from."""
    package_requests = filter_by_operation(requests, GET_PACKAGE_STATE).select(
        "request_id", *DATASET_PACKAGE_KEY
    )
    package_states = infer_package_states(
        *prefilter_by_packages(package_requests, jobs, job_state, payloads), quotas
    )
    status = first_match(
        {"no_organization": ~col("has_quota"), "no_job": col("job_id").isNull()}, "ok"
    )
    responses = lookup_join(
        add_match_flag(package_requests, quotas, "organization_id", "has_quota"),
        package_states,
        DATASET_PACKAGE_KEY,
    )
    return responses.select(
        "request_id", status.alias("status"), "job_id", "package_state"
    )
