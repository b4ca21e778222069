"""Periodic checks that close stale jobs, resend stuck uploads and stop orphaned tasks."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, unix_micros, xxhash64

from jobflow import states
from jobflow.functions.documents import json_object, public_task_struct
from jobflow.functions.times import timestamp_literal
from jobflow.operators import stuck, tasks
from jobflow.operators.job_views import get_jobs_in_states
from jobflow.operators.keyed import prefilter_by_keys
from jobflow.plans.current_states import LAST_ENTRIES, read_current_state_tables
from jobflow.plans.writes import (
    next_created_at,
    enqueue_package_updates,
    patch_table,
    enqueue_uploads,
    build_state_rows,
    run_periodic_job,
    filter_unrecorded,
)
from jobflow.sources.scratch import materialize_with_count
from jobflow.sources.store import Change, Store

STALE_JOBS = "stale_jobs"
STUCK_UPLOADS = "stuck_uploads"
RESEND_RUNS = "resend_runs"
ORPHAN_TASKS = "orphan_tasks"
STOP_REQUESTS = "stop_requests"
TASK_ANOMALIES = "task_anomalies"

MAX_RUNNING_AGE = timedelta(hours=12)
MAX_UPLOADING_AGE = timedelta(minutes=30)
TOO_MANY_QUEUED = "too many still queued"

_STOP_KEY = ["task_arn", "cluster_arn", "job_id"]

logger = logging.getLogger(__name__)


def close_stale_jobs(
    store: Store, run_time: datetime, max_age: timedelta = MAX_RUNNING_AGE
) -> DataFrame:
    """Mark jobs that have run for ``max_age`` as LOST or FAILED, unless they still have a running task."""

    def compute_decisions(change: Change) -> DataFrame:
        tables = read_current_state_tables(
            store, "jobs", "job_state", "tasks", "payloads", "packages"
        )
        return tasks.stale_jobs(*tables, run_time - max_age)

    def apply_decisions(change: Change, stale_jobs: DataFrame) -> None:
        jobs_to_close = stale_jobs.filter(col("new_state").isNotNull())
        now = col("run_at")
        if change.before.has(STALE_JOBS):
            # A future-dated state row stays current, so its job is closed once now and again when that time is reached.
            already_reported = change.before.read(STALE_JOBS).filter(
                col("state_sent_at") > timestamp_literal(run_time)
            )
            jobs_to_close = jobs_to_close.join(
                already_reported, ["job_id", "state_sent_at", "new_state"], "left_anti"
            )
        new_states = build_state_rows(
            jobs_to_close,
            "watchdog",
            [col("new_state")],
            sent_at=now,
            created_at=next_created_at(now),
            sequence=xxhash64("job_id", now),
        )
        job_patches = jobs_to_close.select(
            col("job_id").alias("id"),
            lit(True).alias("completed"),
            col("task").alias("task_id"),
            now.alias("updated_at"),
        )
        change.append("job_state", new_states)
        patch_table(change, "jobs", job_patches, ["id"])
        enqueue_package_updates(change, jobs_to_close, now)
        _request_stops(
            change, jobs_to_close.filter(col("new_state") == states.FAILED), "stale_job"
        )

    return run_periodic_job(
        store, STALE_JOBS, run_time, compute_decisions, apply_decisions
    )


def resend_stuck_uploads(
    store: Store,
    run_time: datetime,
    max_age: timedelta = MAX_UPLOADING_AGE,
    max_tries: int = stuck.MAX_TRIES,
) -> DataFrame:
    """Re-enqueue the manifests of stuck uploads, capped at the stuck job count minus the queued message count."""

    def compute_decisions(change: Change) -> DataFrame:
        jobs, job_state, payloads, queue = change.before.read_all(
            "jobs", "job_state", "payloads", "upload_queue"
        )
        if LAST_ENTRIES in change.progress:
            uploading_jobs = get_jobs_in_states(
                *read_current_state_tables(store, "jobs", "job_state"),
                [states.UPLOADING]
            )
            job_state = prefilter_by_keys(job_state, uploading_jobs, "job_id")
        stuck_jobs = stuck.stuck_jobs(
            jobs, job_state, [states.UPLOADING], run_time - max_age, max_tries
        )
        retryable_uploads, stuck_count = materialize_with_count(
            stuck_jobs.filter(~col("exhausted"))
        )
        queued_count = queue.count()
        _report_backlog(change, run_time, stuck_count, queued_count)
        return stuck.resend_decisions(
            retryable_uploads, payloads, space=stuck_count - queued_count
        )

    def apply_decisions(change: Change, decisions: DataFrame) -> None:
        message_id = concat_ws("-", lit("resent"), "job_id", unix_micros("run_at"))
        uploads_to_resend = decisions.filter(col("outcome") == "resent")
        enqueue_uploads(
            change, uploads_to_resend, message_id, col("run_at"), col("manifest")
        )

    return run_periodic_job(
        store, STUCK_UPLOADS, run_time, compute_decisions, apply_decisions
    )


def _report_backlog(
    change: Change, run_time: datetime, stuck_count: int, queued_count: int
) -> None:
    status = TOO_MANY_QUEUED if 0 < stuck_count <= queued_count else "ok"
    if status == TOO_MANY_QUEUED:
        logger.warning(
            "%s: %d messages for %d stuck uploads", status, queued_count, stuck_count
        )
    report = change.before.spark.range(1, numPartitions=1).select(
        timestamp_literal(run_time).alias("run_at"),
        lit(stuck_count).cast("bigint").alias("stuck_jobs"),
        lit(queued_count).cast("bigint").alias("queued_messages"),
        lit(status).alias("status"),
    )
    change.append(RESEND_RUNS, report)


def stop_orphan_tasks(
    store: Store, run_time: datetime, max_age: timedelta = MAX_RUNNING_AGE
) -> DataFrame:
    """Issue one stop request and one anomaly report for each task older than ``max_age`` that has no job."""

    def compute_decisions(change: Change) -> DataFrame:
        return tasks.orphan_tasks(
            *read_current_state_tables(store, "tasks", "jobs", "job_state"),
            run_time - max_age
        )

    def apply_decisions(change: Change, orphans: DataFrame) -> None:
        new_orphans = filter_unrecorded(
            change.before,
            orphans.filter(col("outcome") == "stop"),
            STOP_REQUESTS,
            _STOP_KEY,
        )
        tasks_to_stop = new_orphans.withColumn(
            "task", struct("task_arn", "cluster_arn")
        )
        anomaly = json_object(
            job_id=col("job_id"),
            payload_id=col("payload_id"),
            task_id=public_task_struct(col("task")),
            throwable=lit("no job is known for this stopped task"),
        )
        _request_stops(change, tasks_to_stop, "orphan_task")
        change.export(
            TASK_ANOMALIES, tasks_to_stop, anomaly, ("job_id", "job_id"), keep=True
        )

    return run_periodic_job(
        store, ORPHAN_TASKS, run_time, compute_decisions, apply_decisions
    )


def _request_stops(change: Change, df: DataFrame, reason: str) -> None:
    stop_requests = df.select("task.*", "job_id", lit(reason).alias("reason"), "run_at")
    change.append(
        STOP_REQUESTS,
        filter_unrecorded(change.before, stop_requests, STOP_REQUESTS, _STOP_KEY),
    )
