"""Production job entry points. Inputs, the store and checkpoints are passed as paths.

Each command commits its changes to the store and returns its results.
"""

import os
from datetime import datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from jobflow.operators.paging import DEFAULT_PAGE_SIZE
from jobflow.operators.stuck import MAX_TRIES
from jobflow.operators.tasks import MAX_TASKS_PER_CLUSTER
from jobflow.plans import (
    current_states,
    cycle,
    dispatch,
    events,
    exports,
    loading,
    maintenance,
    predictions,
    replication,
    watchdogs,
)
from jobflow.plans import requests as request_plans
from jobflow.plans.watchdogs import MAX_RUNNING_AGE, MAX_UPLOADING_AGE
from jobflow.sources import listings
from jobflow.sources.database import Database
from jobflow.sources.feeds import (
    DEFAULT_FILES_PER_BATCH,
    FileFormat,
    read_feed,
    read_files,
)
from jobflow.sources.store import Store
from jobflow.streaming import aggregates, bursts, counts, monitor, timeouts
from jobflow.streaming.runner import StreamRun

# Maps each streaming job name to its function and input table.
STREAMS = {
    "status-monitor": (monitor.monitor_status, "status_messages"),
    "distinct-messages": (aggregates.deduplicate_messages, "status_messages"),
    "task-runtimes": (aggregates.track_task_runtimes, "status_messages"),
    "alarms": (aggregates.watch_alarms, "log_lines"),
    "current-states": (aggregates.track_current_states, "job_state"),
    "load-counts": (counts.track_load, "job_state"),
    "failure-rates": (counts.track_failure_rates, "job_state"),
    "timeouts": (timeouts.watch_timeouts, "job_state"),
    "bursts": (bursts.track_bursts, "api_requests"),
}


def create_store(spark: SparkSession, store: str, source: str) -> DataFrame:
    """Create a store that references a directory of Parquet tables without modifying it."""
    return Store(spark, store, source).tables().describe()


def describe_store(
    spark: SparkSession, store: str, version: int | None = None
) -> DataFrame:
    """List the tables in a store and the number of data directories for each."""
    return Store.existing(spark, store).tables(version).describe()


def load_tables(spark: SparkSession, store: str, source: str) -> DataFrame:
    """Load jobs, state log, payloads and quotas from a directory, quarantining rows that violate a constraint."""
    return loading.load_job_store(Store(spark, store), source)


def copy_database(
    spark: SparkSession,
    store: str,
    url: str,
    run_time: datetime,
    schema: str | None = None,
    connections: int = 8,
    compare: Literal["all-keys", "recent-rows"] = "all-keys",
) -> DataFrame:
    """Copy jobs, state log, payloads and quotas over JDBC; subsequent runs are incremental.

    Comparing all keys also detects deleted rows and very late commits, but requires a full key scan.
    Credentials are read from the environment variables JOBFLOW_DB_USER and JOBFLOW_DB_PASSWORD.
    """
    env_vars = {"user": "JOBFLOW_DB_USER", "password": "JOBFLOW_DB_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    database = Database(url, schema, connections, credentials)
    return replication.copy_from_database(
        Store(spark, store), database, run_time, reconcile=compare == "all-keys"
    )


def load_listing(
    spark: SparkSession,
    store: str,
    table: Literal["packages", "tasks", "upload_queue", "manifests"],
    source: str,
    file_format: Literal["parquet", "json", "documents"] = "parquet",
) -> DataFrame:
    """Overwrite the store's snapshot of a table owned by an external system.

    The "documents" format reads manifests from their bucket, or task descriptions in the container service's format.
    """
    if file_format == "documents":
        listing_df = listings.read_documents(spark, source, table)
    else:
        listing_df = read_files(spark, source, table, file_format)
    return loading.load_listing(Store(spark, store), table, listing_df)


def ingest_log(
    spark: SparkSession, store: str, source: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Parse the service log into a table that can be queried by job and organization."""
    return loading.ingest_service_log(
        Store(spark, store), read_files(spark, source, "log_lines", file_format)
    )


def ingest_manifests(spark: SparkSession, store: str) -> DataFrame:
    """Parse the store's manifests into a typed table, quarantining malformed records."""
    target = Store.existing(spark, store)
    return loading.ingest_manifests(target, target.read("manifests"))


def apply_requests(
    spark: SparkSession, store: str, source: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Apply a batch of quota, job creation, payload update and upload completion requests in arrival order."""
    target = Store.existing(spark, store)
    initial_snapshot = target.tables()
    cycle.apply_requests(target, read_files(spark, source, "api_requests", file_format))
    return cycle.decision_counts(target.tables(), since=initial_snapshot)


def replay_requests(
    spark: SparkSession, store: str, source: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Replay a batch of requests in arrival order and record the point-in-time response to each."""
    requests_df = read_files(spark, source, "api_requests", file_format)
    return request_plans.replay_requests(Store.existing(spark, store), requests_df)


def apply_events(
    spark: SparkSession,
    store: str,
    source: str,
    run_time: datetime,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Apply a batch of job events to the jobs, then sync package states."""
    target = Store.existing(spark, store)
    events_df = read_files(spark, source, "job_events", file_format)
    outcomes_df = events.apply_job_events(target, events_df, run_time)
    events.sync_package_states(target, events_df, run_time)
    return outcomes_df


def run_stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    store: str,
    source: str,
    checkpoint: str,
    run_time: datetime,
    interval: timedelta | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Run a streaming job, such as the status monitor or alarms, on a directory of incoming files.

    The job resumes from its checkpoint. Without an interval, it processes the available files and exits,
    evaluating timeouts as of the run time. Continuous runs fire timeouts by wall-clock time, even with no new data.
    """
    stream_fn, table = STREAMS[job]
    if job == "timeouts" and not interval:
        stream_fn = partial(stream_fn, until=run_time)
    run = StreamRun(Store(spark, store), checkpoint, interval)
    stream_fn(run, read_feed(spark, source, table, files_per_batch, file_format))
    return run.store.tables().describe()


def close_stale_jobs(
    spark: SparkSession,
    store: str,
    run_time: datetime,
    max_age: timedelta = MAX_RUNNING_AGE,
) -> DataFrame:
    """Mark jobs that have run too long as lost or failed, unless they still have a running task."""
    return watchdogs.close_stale_jobs(Store.existing(spark, store), run_time, max_age)


def resend_stuck_uploads(
    spark: SparkSession,
    store: str,
    run_time: datetime,
    max_age: timedelta = MAX_UPLOADING_AGE,
    max_tries: int = MAX_TRIES,
) -> DataFrame:
    """Requeue the manifests of stuck uploads, subject to the queue's backlog limit."""
    return watchdogs.resend_stuck_uploads(
        Store.existing(spark, store), run_time, max_age, max_tries
    )


def stop_orphan_tasks(
    spark: SparkSession,
    store: str,
    run_time: datetime,
    max_age: timedelta = MAX_RUNNING_AGE,
) -> DataFrame:
    """Issue stop requests for tasks that exceed the maximum age and have no associated job."""
    return watchdogs.stop_orphan_tasks(Store.existing(spark, store), run_time, max_age)


def schedule(
    spark: SparkSession,
    store: str,
    run_time: datetime,
    max_tasks: int = MAX_TASKS_PER_CLUSTER,
) -> DataFrame:
    """Submit waiting jobs in fair scheduling order, up to cluster capacity, and write their manifests."""
    return dispatch.schedule_and_dispatch(
        Store.existing(spark, store), run_time, max_tasks
    )


def request_launches(
    spark: SparkSession,
    store: str,
    bucket: str,
    run_time: datetime,
    max_tasks: int = MAX_TASKS_PER_CLUSTER,
) -> DataFrame:
    """Request a task launch for each submitted job on the cluster with the most free capacity."""
    return dispatch.request_launches(
        Store.existing(spark, store), run_time, bucket, max_tasks
    )


def run_cycle(
    spark: SparkSession,
    store: str,
    requests: str,
    messages: str,
    checkpoint: str,
    bucket: str,
    run_time: datetime,
    max_tasks: int = MAX_TASKS_PER_CLUSTER,
    file_format: FileFormat = "parquet",
    job_events: str | None = None,
) -> DataFrame:
    """Run request processing, the status monitor, the watchdogs and the scheduler in sequence.

    Each stage sees the previous stage's writes. Job events, if provided, report task launch results.
    """
    return cycle.run_cycle(
        StreamRun(Store.existing(spark, store), checkpoint),
        read_files(spark, requests, "api_requests", file_format),
        read_feed(spark, messages, "status_messages", file_format=file_format),
        run_time,
        bucket,
        max_tasks,
        (
            read_files(spark, job_events, "job_events", file_format)
            if job_events
            else None
        ),
    )


def export_jobs(
    spark: SparkSession, store: str, requests: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Export the public JSON records of all jobs for each requesting organization."""
    requests_df = read_files(spark, requests, "api_requests", file_format)
    return exports.export_organization_jobs(Store.existing(spark, store), requests_df)


def export_pages(
    spark: SparkSession, store: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Export each package's full job listing as paginated JSON."""
    return exports.export_package_pages(Store.existing(spark, store), page_size)


def export_manifests(spark: SparkSession, store: str, bucket: str) -> DataFrame:
    """Rebuild every job's dispatch manifest from its stored payload."""
    return exports.rebuild_manifests(Store.existing(spark, store), bucket)


def export_events(
    spark: SparkSession, store: str, source: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Export a batch of job events as JSON, with a separate schema per event type."""
    return exports.publish_events(
        Store(spark, store), read_files(spark, source, "job_events", file_format)
    )


def backfill(
    spark: SparkSession,
    store: str,
    column: Literal["completed", "package_id", "submitted_at"],
    run_time: datetime,
) -> DataFrame:
    """Backfill a derived column: the job completion flag, payload package ID or quota's last submission time."""
    target = Store.existing(spark, store)
    if column == "completed":
        return maintenance.backfill_completed(target, run_time)
    if column == "package_id":
        return maintenance.backfill_package_id(target, run_time)
    return maintenance.backfill_last_submission(target)


def refresh_current_state(spark: SparkSession, store: str) -> DataFrame:
    """Merge state log rows appended since the last refresh into the current-state table."""
    return current_states.refresh_current_state(Store.existing(spark, store))


def score_jobs(
    spark: SparkSession,
    store: str,
    model: Literal[*predictions.MODELS],
    held_out_from: datetime,
) -> DataFrame:
    """Train a model on earlier jobs, store predictions for held-out jobs, and return metrics for all training runs."""
    target = Store.existing(spark, store)
    predictions.score_jobs(target, model, held_out_from)
    return target.read(predictions.MODEL_METRICS)


def compact_log(spark: SparkSession, store: str) -> DataFrame:
    """Compact the state log by deduplicating redelivered rows."""
    return maintenance.compact_state_log(Store.existing(spark, store))


def purge(spark: SparkSession, store: str) -> DataFrame:
    """Remove the payloads, jobs and state rows of deleted packages from the latest store version."""
    return maintenance.purge_gone_packages(Store.existing(spark, store))


def consolidate(
    spark: SparkSession, store: str, max_folders: int = maintenance.MAX_FOLDERS
) -> DataFrame:
    """Compact tables that repeated writes have fragmented across too many directories."""
    target = Store.existing(spark, store)
    maintenance.consolidate_tables(target, max_folders)
    return target.tables().describe()


COMMANDS = (
    create_store,
    describe_store,
    load_tables,
    copy_database,
    load_listing,
    ingest_log,
    ingest_manifests,
    apply_requests,
    replay_requests,
    apply_events,
    run_stream,
    close_stale_jobs,
    resend_stuck_uploads,
    stop_orphan_tasks,
    schedule,
    request_launches,
    run_cycle,
    export_jobs,
    export_pages,
    export_manifests,
    export_events,
    backfill,
    refresh_current_state,
    score_jobs,
    compact_log,
    purge,
    consolidate,
)
