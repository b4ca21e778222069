"""Process job events from the scheduler, monitor and watchdog into job and package updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from jobflow import states
from jobflow.functions.columns import first_match, map_value, null_unless, named_struct
from jobflow.functions.documents import json_object, public_task_struct
from jobflow.functions.tasks import valid_task_or_null
from jobflow.operators.keyed import (
    PACKAGE_KEYS,
    add_match_flag,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.manifests import parse_manifest
from jobflow.operators.payloads import (
    APPEND,
    keyed_by_payload_id,
    payload_texts,
    parse_payload,
)
from jobflow.operators.state_log import build_job_lookup, with_current_state
from jobflow.sources.scratch import materialize

# Supported event kinds.
SUCCESSFUL = "Successful"
LOST_TASK = "LostTask"
TASK_CREATION_FAILED = "TaskCreationFailed"
FAILED_LOST_TASK = "FailedLostTask"
PACKAGE_LOST = "PackageLost"
EVENT_KINDS = [
    SUCCESSFUL,
    LOST_TASK,
    TASK_CREATION_FAILED,
    FAILED_LOST_TASK,
    PACKAGE_LOST,
]


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns`` and deduplicate, assuming rows with the same event id are identical."""
    return events.select("event_id", *columns).distinct()


def _new_state() -> Column:
    """Return the job state set by an event, or null if its kind does not set one."""
    kind = col("kind")
    implied_state = first_match(
        {
            states.FAILED: kind == TASK_CREATION_FAILED,
            states.LOST: kind == FAILED_LOST_TASK,
        }
    )
    return when(kind.isin(SUCCESSFUL, LOST_TASK), col("state")).otherwise(implied_state)


def event_outcomes(
    events: DataFrame, jobs: DataFrame, job_state: DataFrame
) -> DataFrame:
    """Return each event's new job ``state``, ``task`` and ``outcome`` ('applied' or a rejection reason)."""
    known_jobs = build_job_lookup(events, jobs, job_state, "left").select(
        "job_id", "last_stored_at", lit(True).alias("known")
    )
    updates = _deduplicate_events(
        events, "kind", "job_id", "state", "task_id", "sent_at"
    ).withColumns(
        {
            "state": _new_state(),
            "task": when(col("kind") == SUCCESSFUL, valid_task_or_null(col("task_id"))),
        }
    )
    outcome = first_match(
        {
            "bad_kind": ~col("kind").isin(EVENT_KINDS) | (col("kind") == PACKAGE_LOST),
            "bad_state": col("state").isNull() | ~col("state").isin(states.ALL),
            "no_task": col("state").isin(states.REQUIRES_TASK) & col("task").isNull(),
            "unknown_job": col("known").isNull(),
        },
        "applied",
    )
    return lookup_join(updates, known_jobs, "job_id").select(
        "event_id",
        outcome.alias("outcome"),
        "job_id",
        "state",
        "task",
        "sent_at",
        "last_stored_at",
    )


def jobs_with_event_counts(
    jobs: DataFrame, job_state: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each job's current state with its applied and rejected counts from ``event_outcomes``."""
    is_applied = col("outcome") == "applied"
    counts = outcomes.groupBy("job_id").agg(
        count_if(is_applied).alias("applied_events"),
        count_if(~is_applied).alias("rejected_events"),
    )
    return (
        with_current_state(jobs, job_state, how="left")
        .join(counts, "job_id", "left")
        .select(
            "job_id",
            "state",
            "completed",
            "task_id.task_arn",
            "updated_at",
            *counts.columns[1:],
        )
        .fillna(0, ["applied_events", "rejected_events"])
    )


def with_event_payload(
    events: DataFrame, payloads: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Add each event's payload fields, their ``origin`` and a ``status``.

    Fall back to the manifest only when the event has no payload id. An unmatched id gets status 'missing'.
    """
    fields = ["payload_type", "package_id", "dataset_id"]
    has_payload_id = col("payload_id").isNotNull()
    events_with_id = events.filter(has_payload_id)
    events_without_id = events.filter(~has_payload_id)
    # Parse before joining so that a document shared by many events is parsed only once.
    raw_payloads = payload_texts(
        prefilter_by_keys(keyed_by_payload_id(payloads), events_with_id, "payload_id")
    )
    raw_manifests = prefilter_by_keys(
        manifests.withColumnRenamed("uri", "manifest_uri"),
        events_without_id,
        "manifest_uri",
    )
    parsed_payloads = parse_payload(raw_payloads, "payload").select(
        "payload_id", "valid", *fields
    )
    parsed_manifests = parse_manifest(raw_manifests).select(
        "manifest_uri", col("readable").alias("valid"), *fields
    )
    resolved = lookup_join(events_with_id, parsed_payloads, "payload_id").unionByName(
        lookup_join(events_without_id, parsed_manifests, "manifest_uri")
    )
    return resolved.select(
        *events.columns,
        first_match({"table": has_payload_id}, "manifest").alias("origin"),
        first_match(
            {"missing": col("valid").isNull(), "ok": col("valid")}, "invalid"
        ).alias("status"),
        *null_unless(col("valid"), *fields),
    )


def event_payloads(
    events: DataFrame, payloads: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Resolve the payload of each distinct event."""
    resolved = with_event_payload(
        _deduplicate_events(events, "payload_id", "manifest_uri"), payloads, manifests
    )
    return resolved.drop("payload_id", "manifest_uri")


def package_effects(
    events: DataFrame, payloads: DataFrame, manifests: DataFrame, packages: DataFrame
) -> DataFrame:
    """Compute each event's effect: set the package state, or cancel the job if the package is missing.

    ``is_last`` flags the event that determines a package's final state. Append payloads are skipped.
    """
    updates = (
        _deduplicate_events(
            events,
            "kind",
            "job_id",
            "organization_id",
            "payload_id",
            "manifest_uri",
            "state",
            "sent_at",
        )
        .withColumn("state", _new_state())
        .filter(col("state").isin(states.ALL))
    )
    non_append_updates = with_event_payload(updates, payloads, manifests).filter(
        col("payload_type") != APPEND
    )
    is_registered = col("registered")
    effects = materialize(
        add_match_flag(non_append_updates, packages, PACKAGE_KEYS, "registered").select(
            "event_id",
            "job_id",
            *PACKAGE_KEYS,
            first_match({"set_state": is_registered}, "cancel_job").alias("outcome"),
            when(
                is_registered, map_value(col("state"), states.PUBLISHED_PACKAGE_STATE)
            ).alias("package_state"),
            "sent_at",
        )
    )
    last_events = (
        effects.filter(col("outcome") == "set_state")
        .groupBy(PACKAGE_KEYS)
        .agg(F.max("event_id").alias("last"))
    )
    is_last = col("event_id").eqNullSafe(col("last")).alias("is_last")
    return lookup_join(effects, last_events, PACKAGE_KEYS).select(
        *effects.columns, is_last
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize distinct events of known kinds to ``event_json``: a common header plus kind-specific fields."""
    header = {
        "importId": col("job_id"),
        "organizationId": col("organization_id"),
        "userId": col("user_id"),
        "payloadId": col("payload_id"),
        "manifestUri": named_struct(value=col("manifest_uri")),
        "sentAt": col("sent_at"),
    }
    state = col("state")
    receipt = col("receipt")
    cause = col("cause")
    fields_by_kind = {
        SUCCESSFUL: {
            "taskId": public_task_struct(col("task_id")),
            "jobState": state,
            "receiptHandle": receipt,
        },
        LOST_TASK: {"jobState": state, "receiptHandle": receipt},
        TASK_CREATION_FAILED: {
            "cause": when(cause.isNotNull(), named_struct(throwable=cause))
        },
        FAILED_LOST_TASK: {},
        PACKAGE_LOST: {"receiptHandle": receipt},
    }
    json_exprs = [
        when(col("kind") == kind, json_object(**header, **fields))
        for kind, fields in fields_by_kind.items()
    ]
    supported_events = events.filter(col("kind").isin(EVENT_KINDS)).distinct()
    return supported_events.select(
        "event_id", "kind", "job_id", coalesce(*json_exprs).alias("event_json")
    )
