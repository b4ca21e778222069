"""Batch queries over job events, status messages and manifests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators import events, manifests, messages
from jobflow.operators.requests import (
    first_valid_create_requests,
    validate_create_requests,
)
from jobflow.plans import dead_letters, exports, loading
from jobflow.plans import events as event_plans
from jobflow.queries.common import (
    END_OF_FEEDS,
    MANIFEST_BUCKET,
    read,
    create_sandbox_store,
)


def apply_job_events(
    spark: SparkSession, data_dir: str, run_time: datetime = END_OF_FEEDS
) -> DataFrame:
    """Apply job events to the state log and the jobs table, and return all jobs after the update."""
    store = create_sandbox_store(spark, data_dir)
    outcomes = event_plans.apply_job_events(store, store.read("job_events"), run_time)
    return events.jobs_with_event_counts(
        *store.tables().read_all("jobs", "job_state"), outcomes
    )


def sync_package_states(
    spark: SparkSession, data_dir: str, run_time: datetime = END_OF_FEEDS
) -> DataFrame:
    """Propagate job events to the package registry, cancelling jobs whose package was deleted."""
    store = create_sandbox_store(spark, data_dir)
    return event_plans.sync_package_states(
        store, store.read("job_events"), run_time
    ).drop("sent_at")


def resolve_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each job event's payload in the payloads table, falling back to the event's manifest."""
    return events.event_payloads(
        *read(spark, data_dir, "job_events", "payloads", "manifests")
    )


def encode_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish job events as JSON Lines, with a separate schema for each event type."""
    return exports.publish_events(
        create_sandbox_store(spark, data_dir), *read(spark, data_dir, "job_events")
    )


def decode_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered message into a typed status report, or give the reason it is malformed."""
    return messages.decode(*read(spark, data_dir, "status_messages")).drop(
        "message_id", "received_at", "body"
    )


def status_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, malformed and late status deliveries per day, to detect a failing queue."""
    return messages.delivery_health(*read(spark, data_dir, "status_messages"))


def message_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state changes that tasks reported but that are missing from the state log."""
    return messages.find_unlogged_reports(
        *read(spark, data_dir, "status_messages", "jobs", "job_state")
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter the messages for unknown jobs, then replay those whose job has a valid create request."""
    store = create_sandbox_store(spark, data_dir)
    dead_letters.dead_letter_unknown_jobs(store, store.read("status_messages"))
    create_requests = first_valid_create_requests(
        validate_create_requests(store.read("api_requests"))
    )
    replayed = dead_letters.replay_dead_letters(store, create_requests)
    return replayed.select(
        "receipt",
        "job_id",
        "state",
        "sent_at",
        "outcome",
        "request_id",
        "organization_id",
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored manifests into a typed table, quarantining malformed ones."""
    store = create_sandbox_store(spark, data_dir)
    return loading.ingest_manifests(store, store.read("manifests")).drop(
        "body", "modified_at"
    )


def rebuild_manifests(
    spark: SparkSession, data_dir: str, bucket: str = MANIFEST_BUCKET
) -> DataFrame:
    """Rebuild every job's dispatch manifest from its stored payload."""
    return exports.rebuild_manifests(create_sandbox_store(spark, data_dir), bucket)


def manifest_audit(
    spark: SparkSession, data_dir: str, bucket: str = MANIFEST_BUCKET
) -> DataFrame:
    """Find manifests that are missing, orphaned, malformed or inconsistent with their job."""
    return manifests.find_manifest_discrepancies(
        *read(spark, data_dir, "manifests", "jobs", "job_state", "payloads"), bucket
    )
