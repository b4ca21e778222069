"""Orchestrate one end-to-end service cycle against a store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from jobflow.operators.requests import (
    COMPLETE_UPLOAD,
    CREATE,
    SET_QUOTA,
    UPDATE_PAYLOAD,
)
from jobflow.operators.tasks import MAX_TASKS_PER_CLUSTER
from jobflow.plans import dead_letters, dispatch, events, requests, watchdogs
from jobflow.plans.writes import filter_unrecorded
from jobflow.sources.store import Store, Tables
from jobflow.streaming import monitor
from jobflow.streaming.runner import StreamRun

# The outcome table for each write operation.
_OUTCOME_TABLES = {
    SET_QUOTA: requests.QUOTA_OUTCOMES,
    CREATE: requests.CREATE_OUTCOMES,
    UPDATE_PAYLOAD: requests.PAYLOAD_UPDATE_OUTCOMES,
    COMPLETE_UPLOAD: requests.UPLOAD_OUTCOMES,
}

# The (table, column) where each step records its decisions.
_DECISION_SOURCES = {
    "set_quotas": (requests.QUOTA_OUTCOMES, "outcome"),
    "create_jobs": (requests.CREATE_OUTCOMES, "outcome"),
    "update_payloads": (requests.PAYLOAD_UPDATE_OUTCOMES, "outcome"),
    "complete_uploads": (requests.UPLOAD_OUTCOMES, "outcome"),
    "apply_job_events": (events.EVENT_OUTCOMES, "outcome"),
    "monitor_status": (monitor.DELIVERIES, "outcome"),
    "close_stale_jobs": (watchdogs.STALE_JOBS, "new_state"),
    "resend_stuck_uploads": (watchdogs.STUCK_UPLOADS, "outcome"),
    "stop_orphan_tasks": (watchdogs.ORPHAN_TASKS, "outcome"),
    "schedule_and_dispatch": (dispatch.PICKS, "new_state"),
    "request_launches": (dispatch.LAUNCH_PLANS, "outcome"),
}


def run_cycle(
    run: StreamRun,
    api_requests: DataFrame,
    status_messages: DataFrame,
    run_time: datetime,
    bucket: str,
    max_tasks: int = MAX_TASKS_PER_CLUSTER,
    job_events: DataFrame | None = None,
) -> DataFrame:
    """Apply a batch of requests and a stream of status messages, run the watchdogs, then dispatch.

    ``job_events`` reports the results of earlier launches, so a failed launch frees its slot.
    Each step is idempotent and commits its writes before the next one reads. To resume after an
    interruption, call this again with the same arguments. Returns this call's ``decision_counts``.
    """
    if run.interval:
        raise ValueError(
            "a cycle works off the messages that have arrived; it takes no interval"
        )
    store = run.store
    initial_tables = run.store.tables()
    apply_requests(store, api_requests)
    if job_events is not None:
        events.apply_job_events(store, job_events, run_time)
        events.sync_package_states(store, job_events, run_time)
    monitor.monitor_status(run, status_messages)
    watchdogs.close_stale_jobs(store, run_time)
    watchdogs.resend_stuck_uploads(store, run_time)
    watchdogs.stop_orphan_tasks(store, run_time)
    dispatch.schedule_and_dispatch(store, run_time, max_tasks)
    dispatch.request_launches(store, run_time, bucket, max_tasks)
    return decision_counts(store.tables(), since=initial_tables)


def apply_requests(store: Store, api_requests: DataFrame) -> None:
    """Apply new write requests in arrival order, then replay status messages received before their job existed."""
    tables = store.tables()
    new_requests = [
        filter_unrecorded(
            tables,
            api_requests.filter(col("operation") == operation),
            outcome_table,
            "request_id",
        )
        for operation, outcome_table in _OUTCOME_TABLES.items()
    ]
    if not reduce(DataFrame.unionByName, new_requests).isEmpty():
        requests.apply_in_order(store, api_requests)
    tables = store.tables()
    if tables.has(dead_letters.DEAD_LETTERS) and tables.has(requests.CREATE_OUTCOMES):
        created_jobs = tables.read(requests.CREATE_OUTCOMES).filter(
            col("outcome") == "created"
        )
        if dead_letters.has_recoverable_dead_letters(tables, created_jobs):
            dead_letters.replay_dead_letters(store, created_jobs)


def decision_counts(tables: Tables, since: Tables) -> DataFrame:
    """Count the decisions recorded after the ``since`` snapshot, by cycle step and outcome."""
    empty_df = tables.spark.range(0).select(
        lit("").alias("step"), lit("").alias("outcome")
    )
    decisions = [
        tables.added_since(table, since).select(
            lit(step), coalesce(column, lit("unchanged"))
        )
        for step, (table, column) in _DECISION_SOURCES.items()
        if tables.has(table)
    ]
    return (
        reduce(DataFrame.union, decisions, empty_df)
        .groupBy("step", "outcome")
        .agg(count("*").alias("row_count"))
    )
