"""Decode task status messages and determine the outcome of each delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lower,
    struct,
    try_url_decode,
    when,
)

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import (
    all_not_null,
    evaluate_once,
    first_match,
    map_value,
    null_unless,
)
from jobflow.functions.identifiers import as_uuid
from jobflow.functions.tasks import (
    JOB_ID_ENV_VAR,
    MANIFEST_ENV_VAR,
    is_valid_environment,
    get_last_env_value,
    valid_task_or_null,
)
from jobflow.functions.times import parse_iso_time, seconds_between, utc_day
from jobflow.operators.job_views import get_jobs_by_id
from jobflow.operators.keyed import (
    PACKAGE_KEYS,
    add_match_flag,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.payloads import APPEND, payload_texts, parse_payload
from jobflow.operators.state_log import keyed_by_job_id
from jobflow.sources.schemas import ENVIRONMENT
from jobflow.sources.scratch import materialize

DEAD_LETTER_OUTCOMES = ["unreadable", "unknown_job"]
# Input tables for ``look_up_reported_jobs``.
LOOKUP_TABLES = ("jobs", "job_state", "payloads", "packages")

_REPORT_COLUMNS = [
    "job_id",
    "task_arn",
    "cluster_arn",
    "state",
    "manifest_uri",
    "sent_at",
]
_INVALID_ESCAPE_PATTERN = "%(?![0-9a-fA-F]{2})"


def decode(messages: DataFrame) -> DataFrame:
    """Parse each ``body`` into status report columns, or set ``problem`` to the first validation error.

    A task that is neither pending nor running is treated as stopped, and as failed unless its exit code is 0.
    """
    parsed = json_fields.extract_fields(
        messages,
        "body",
        is_object=json_fields.is_object(),
        task_arn=json_fields.string("detail.taskArn"),
        cluster_arn=json_fields.string("detail.clusterArn"),
        environment=json_fields.typed_field(
            "detail.overrides.containerOverrides[0].environment", ENVIRONMENT
        ),
        last_status=json_fields.text("detail.containers[0].lastStatus"),
        exit_code=json_fields.integer("detail.containers[0].exitCode"),
        updated_at=json_fields.text("detail.updatedAt"),
    )
    environment = col("environment")
    last_status = col("last_status")
    extracted = parsed.select(
        "*",
        evaluate_once(
            import_id=get_last_env_value(environment, JOB_ID_ENV_VAR),
            params_file=get_last_env_value(environment, MANIFEST_ENV_VAR),
            sent_at=parse_iso_time(col("updated_at")),
        ),
    )
    validation_error = first_match(
        {
            "not_json": ~col("is_object"),
            "no_task": ~all_not_null("task_arn", "cluster_arn"),
            "bad_environment": ~(
                all_not_null("import_id", "params_file")
                & is_valid_environment(environment)
            ),
            "bad_id": as_uuid(col("import_id")).isNull(),
            "bad_uri": col("params_file").rlike(_INVALID_ESCAPE_PATTERN),
            "bad_time": col("sent_at").isNull(),
        }
    )
    terminal_state = first_match(
        {states.SUCCEEDED: col("exit_code") == 0}, states.FAILED
    )
    return (
        extracted.select("*", evaluate_once(problem=validation_error))
        .withColumns(
            {
                "job_id": lower("import_id"),
                "state": when(
                    last_status.isin(states.PENDING, states.RUNNING), last_status
                ).otherwise(terminal_state),
                "manifest_uri": try_url_decode("params_file"),
            }
        )
        .select(
            *messages.columns,
            "problem",
            *null_unless(col("problem").isNull(), *_REPORT_COLUMNS),
        )
    )


def get_valid_reports(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that pass validation."""
    return decode(messages).filter(col("problem").isNull())


def look_up_reported_jobs(
    reports: DataFrame,
    jobs: DataFrame,
    job_state: DataFrame,
    payloads: DataFrame,
    packages: DataFrame,
) -> DataFrame:
    """Return one narrow lookup row per reported job that has state rows, with the ``outcome`` for its deliveries."""
    job_payloads = prefilter_by_keys(
        payload_texts(payloads),
        prefilter_by_keys(keyed_by_job_id(jobs), reports, "job_id"),
        "payload_id",
    )
    known_jobs = parse_payload(
        lookup_join(
            get_jobs_by_id(jobs, job_state, reports), job_payloads, "payload_id"
        ),
        "payload",
    )
    outcome = first_match(
        {
            "no_payload": ~col("valid"),
            "append_skipped": col("payload_type") == APPEND,
            "package_gone": ~col("registered"),
        },
        "package_updated",
    )
    stored_task = valid_task_or_null(col("task_id")).alias("stored_task")
    return add_match_flag(known_jobs, packages, PACKAGE_KEYS, "registered").select(
        "job_id", outcome.alias("outcome"), *PACKAGE_KEYS, stored_task, "last_stored_at"
    )


def delivery_outcomes(reports: DataFrame, reported_jobs: DataFrame) -> DataFrame:
    """Return each decoded delivery's ``outcome`` with the resulting job task and package state."""
    job_is_known = col("outcome").isNotNull()
    outcome = first_match(
        {"unreadable": col("problem").isNotNull(), "unknown_job": ~job_is_known},
        col("outcome"),
    )
    package_state = map_value(col("state"), states.PUBLISHED_PACKAGE_STATE)
    return lookup_join(reports, reported_jobs, "job_id").select(
        "receipt",
        outcome.alias("outcome"),
        "job_id",
        "state",
        "sent_at",
        when(
            job_is_known, coalesce("stored_task", struct("task_arn", "cluster_arn"))
        ).alias("task"),
        when(col("outcome") == "package_updated", package_state).alias("package_state"),
        *PACKAGE_KEYS,
        (job_is_known & col("stored_task").isNull()).alias("brings_task"),
        "last_stored_at",
        "received_at",
        "problem",
    )


def find_unknown_job_receipts(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the ``receipt`` of each valid delivery whose job is not in ``jobs``."""
    return lookup_join(
        get_valid_reports(messages), keyed_by_job_id(jobs), "job_id", "left_anti"
    ).select("receipt")


def find_unlogged_reports(
    messages: DataFrame, jobs: DataFrame, job_state: DataFrame
) -> DataFrame:
    """Find unlogged state changes reported for known jobs, and flag those that would become the current state."""
    change_keys = ["job_id", "state", "sent_at"]
    reported_changes = materialize(
        get_valid_reports(messages)
        .groupBy(change_keys)
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    state_rows = prefilter_by_keys(job_state, reported_changes, "job_id")
    # Partial aggregation deduplicates redeliveries before the shuffle, which an anti join would not.
    logged_changes = state_rows.groupBy(change_keys).agg(count("*").alias("copies"))
    unlogged_changes = reported_changes.join(
        logged_changes, change_keys, "left"
    ).filter(col("copies").isNull())
    latest_log_times = state_rows.groupBy("job_id").agg(
        F.max("sent_at").alias("newest")
    )
    known_jobs = prefilter_by_keys(
        keyed_by_job_id(jobs).select("job_id"), reported_changes, "job_id"
    ).join(latest_log_times, "job_id", "left")
    would_be_current = col("newest").isNull() | (col("sent_at") > col("newest"))
    return lookup_join(unlogged_changes, known_jobs, "job_id", "inner").select(
        *change_keys,
        "deliveries",
        "first_received_at",
        would_be_current.alias("would_be_current"),
    )


def delivery_health(messages: DataFrame, late_after_seconds: float = 60) -> DataFrame:
    """Return total, duplicate, unreadable and late delivery counts and the maximum delay per UTC day received."""
    delay = seconds_between("sent_at", "received_at")
    return (
        decode(messages)
        .groupBy(utc_day("received_at").alias("report_day"))
        .agg(
            count("*").alias("deliveries"),
            (count("*") - count_distinct("message_id")).alias("repeats"),
            count("problem").alias("unreadable"),
            count_if(delay > late_after_seconds).alias("late"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
