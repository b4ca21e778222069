"""Validate table constraints and reconcile derived columns with their source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import first_match
from jobflow.functions.identifiers import is_canonical_uuid
from jobflow.operators.keyed import add_match_flag
from jobflow.operators.payloads import has_valid_payload, payload_fields
from jobflow.operators.state_log import keyed_by_job_id, with_current_state

LOADED = "loaded"


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each payload and add the result as ``verdict``."""
    nested_rows = payloads.select(struct(payloads.columns).alias("row"), "payload")
    verdict = first_match({LOADED: has_valid_payload()}, "bad_payload")
    return json_fields.extract_fields(
        nested_rows, "payload", **payload_fields()
    ).select("row.*", verdict.alias("verdict"))


def validate_jobs(jobs: DataFrame, loaded_payloads: DataFrame) -> DataFrame:
    """Validate each job's id and payload foreign key, and add the result as ``verdict``."""
    flagged_jobs = add_match_flag(
        jobs,
        loaded_payloads.withColumnRenamed("id", "payload_id"),
        "payload_id",
        "has_payload",
    )
    verdict = first_match(
        {"bad_id": ~is_canonical_uuid(col("id")), "no_payload": ~col("has_payload")},
        LOADED,
    )
    return flagged_jobs.select(*jobs.columns, verdict.alias("verdict"))


def validate_state_rows(job_state: DataFrame, loaded_jobs: DataFrame) -> DataFrame:
    """Validate each state log row's id, state and job foreign key, and add the result as ``verdict``."""
    verdict = first_match(
        {
            "bad_id": ~is_canonical_uuid(col("id")),
            "bad_state": ~col("state").isin(states.ALL),
            "no_job": ~col("has_job"),
        },
        LOADED,
    )
    flagged_rows = add_match_flag(
        job_state, keyed_by_job_id(loaded_jobs), "job_id", "has_job"
    )
    return flagged_rows.select(*job_state.columns, verdict.alias("verdict"))


def derive_completed_flags(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Set ``completed`` for jobs whose current state is in ``states.ENDED``. The flag is never cleared."""
    needs_update = (
        ~col("completed") & col("state").isNotNull() & col("state").isin(states.ENDED)
    )
    return with_current_state(jobs, job_state, how="left").select(
        "job_id",
        "state",
        (col("completed") | needs_update).alias("completed"),
        needs_update.alias("changed"),
    )


def find_completed_flag_mismatches(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return jobs whose ``completed`` flag is inconsistent with the state log, with the reason in ``finding``."""
    completed = col("completed")
    state = col("state")
    was_terminal = col("was_terminal")
    finding = first_match(
        {
            "no_states": state.isNull(),
            "flag_missing": ~completed & was_terminal,
            "cancelled_open": ~completed & (state == states.CANCELLED),
            "flag_unfounded": completed & ~was_terminal & (state != states.CANCELLED),
            "reopened": completed & ~state.isin(states.ENDED),
        }
    )
    any_terminal = bool_or(state.isin(states.TERMINAL)).alias("was_terminal")
    return (
        with_current_state(jobs, job_state, any_terminal, how="left")
        .select("job_id", "completed", "state", finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def derive_package_ids(payloads: DataFrame) -> DataFrame:
    """Derive each payload's ``package_id`` from its JSON and report how it compares with the stored value."""
    parsed = json_fields.extract_fields(
        payloads,
        "payload",
        in_json=json_fields.integer("packageId"),
        given=json_fields.is_present("packageId"),
    )
    outcome = first_match(
        {
            "no_value": ~col("given"),
            "bad_value": col("in_json").isNull(),
            "filled": col("package_id").isNull(),
            "corrected": col("package_id") != col("in_json"),
        },
        "unchanged",
    )
    return parsed.select(
        col("id").alias("payload_id"),
        coalesce("in_json", "package_id").alias("package_id"),
        outcome.alias("outcome"),
    )


def derive_organization_submissions(
    quotas: DataFrame, jobs: DataFrame, job_state: DataFrame
) -> DataFrame:
    """Return the quota rows with ``submitted_at`` and ``recorded_at`` from the latest logged submissions."""
    max_timestamps = [
        F.max("sent_at").alias("sent_at"),
        F.max("created_at").alias("created_at"),
    ]
    last_submissions = (
        job_state.filter(col("state") == states.SUBMITTED)
        .groupBy("job_id")
        .agg(*max_timestamps)
        .join(keyed_by_job_id(jobs).select("job_id", "organization_id"), "job_id")
        .groupBy("organization_id")
        .agg(*max_timestamps)
    )
    return quotas.join(last_submissions, "organization_id", "left").select(
        "organization_id",
        "slots_allowed",
        coalesce("sent_at", "submitted_at").alias("submitted_at"),
        col("created_at").alias("recorded_at"),
    )
