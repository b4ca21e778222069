"""Queries that run a streaming job over a stored feed in micro-batches and return its final output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobflow.plans import cycle
from jobflow.queries.common import (
    END_OF_FEEDS,
    MANIFEST_BUCKET,
    SNAPSHOT,
    create_sandbox_stream,
)
from jobflow.streaming import aggregates, bursts, counts, monitor, timeouts


def status_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process task status messages into state rows, job and package updates, and dead-letter records."""
    run, status_messages = create_sandbox_stream(spark, data_dir, "status_messages")
    monitor.monitor_status(run, status_messages)
    deliveries = run.store.read(monitor.DELIVERIES)
    return deliveries.select(
        "receipt",
        "outcome",
        "job_id",
        "state",
        "sent_at",
        "task.task_arn",
        "package_state",
    )


def failure_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the service log and raise failure alarms per time window."""
    run, log_lines = create_sandbox_stream(spark, data_dir, "log_lines")
    aggregates.watch_alarms(run, log_lines)
    return run.store.read(aggregates.ALARMS)


def current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each job's current state from state rows that arrive out of order."""
    run, job_state = create_sandbox_stream(spark, data_dir, "job_state")
    aggregates.track_current_states(run, job_state)
    return run.store.read(aggregates.CURRENT_STATES)


def in_motion_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each organization's waiting and in-flight job counts, and whether it has reached its quota."""
    run, job_state = create_sandbox_stream(spark, data_dir, "job_state")
    counts.track_load(run, job_state)
    return run.store.read(counts.LOAD_COUNTS)


def job_timeout_stream(
    spark: SparkSession, data_dir: str, until: datetime = SNAPSHOT
) -> DataFrame:
    """Alert whenever an uploading or running job exceeds its inactivity timeout."""
    run, job_state = create_sandbox_stream(spark, data_dir, "job_state")
    timeouts.watch_timeouts(run, job_state, until)
    return timeouts.alerts(run.store)


def dedupe_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate status messages, regardless of the number of redeliveries or the time between them."""
    run, status_messages = create_sandbox_stream(spark, data_dir, "status_messages")
    aggregates.deduplicate_messages(run, status_messages)
    return run.store.read(aggregates.DISTINCT_MESSAGES)


def task_runtime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's runtime from its start and stop events, which may arrive in either order."""
    run, status_messages = create_sandbox_stream(spark, data_dir, "status_messages")
    aggregates.track_task_runtimes(run, status_messages)
    return run.store.read(aggregates.TASK_RUNTIMES)


def failure_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each organization's job failure rate over sliding one-hour windows."""
    run, job_state = create_sandbox_stream(spark, data_dir, "job_state")
    counts.track_failure_rates(run, job_state)
    return counts.failure_rates(run.store)


def submission_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's job requests into bursts to identify users who flood the queue."""
    run, api_requests = create_sandbox_stream(spark, data_dir, "api_requests")
    bursts.track_bursts(run, api_requests)
    return run.store.read(bursts.BURSTS)


def run_service_cycle(
    spark: SparkSession, data_dir: str, run_time: datetime = END_OF_FEEDS
) -> DataFrame:
    """Run the request, monitor, watchdog and scheduler steps on one store, and count each step's outcomes."""
    run, status_messages = create_sandbox_stream(
        spark, data_dir, "status_messages", batches=1
    )
    return cycle.run_cycle(
        run, run.store.read("api_requests"), status_messages, run_time, MANIFEST_BUCKET
    )
