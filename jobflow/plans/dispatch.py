"""Submit queued jobs in fair-share order and request task launches for them."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64, zeroifnull

from jobflow import states
from jobflow.functions.columns import first_match
from jobflow.functions.documents import manifest_json, manifest_uri
from jobflow.functions.times import add_micros
from jobflow.operators import eligibility, fair_share, tasks
from jobflow.operators.payloads import DISPATCHED_TYPES, with_payload
from jobflow.operators.tasks import MAX_TASKS_PER_CLUSTER
from jobflow.plans.current_states import read_current_state_tables
from jobflow.plans.writes import (
    next_created_at,
    drop_superseded,
    patch_table,
    build_state_rows,
    run_periodic_job,
)
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Change, Store

PICKS = "picks"
SINGLE_PICKS = "single_picks"
DISPATCHED_MANIFESTS = "dispatched_manifests"
LAUNCH_PLANS = "launch_plans"
LAUNCH_REQUESTS = "launch_requests"

SCHEDULER_TABLES = ("jobs", "job_state", "payloads", "organization_quota")
_PICK_COLUMNS = [
    "job_id",
    "pick_number",
    "organization_id",
    "user_id",
    "available_at",
    "last_stored_at",
]


def schedule_and_dispatch(
    store: Store, run_time: datetime, max_tasks: int = MAX_TASKS_PER_CLUSTER
) -> DataFrame:
    """Submit jobs up to the clusters' spare capacity and return the picks. Unrunnable jobs fail immediately."""

    def plan_picks(change: Change) -> DataFrame:
        eligible = eligibility.get_eligible_jobs(
            *read_current_state_tables(store, *SCHEDULER_TABLES)
        )
        history = change.before.read_all("jobs", "job_state")
        picks = fair_share.pick_round_robin(
            eligible, *history, _capacity(store, max_tasks)
        )
        is_runnable = _is_runnable()
        return with_payload(picks, change.before.read("payloads")).select(
            *_PICK_COLUMNS,
            when(is_runnable, col("payload_type")).alias("manifest_type"),
            first_match({states.SUBMITTED: is_runnable}, states.FAILED).alias(
                "new_state"
            ),
            when(is_runnable, manifest_json()).alias("manifest"),
        )

    def apply_picks(change: Change, picks: DataFrame) -> None:
        fails = col("new_state") == states.FAILED
        _submit_picks(change, picks, "dispatch", fails)
        change.export(
            DISPATCHED_MANIFESTS,
            picks.filter(~fails),
            "manifest",
            ("job_id", "importId"),
            keep=True,
        )

    return run_periodic_job(store, PICKS, run_time, plan_picks, apply_picks)


def submit_next_job(store: Store, run_time: datetime) -> DataFrame:
    """Mark the next queued job as SUBMITTED and return it. The result is empty if no job is eligible."""

    def plan_pick(change: Change) -> DataFrame:
        next_job = eligibility.select_next_job(
            eligibility.get_candidate_jobs(
                *read_current_state_tables(store, *SCHEDULER_TABLES)
            )
        )
        return next_job.withColumn("pick_number", lit(1)).select(
            *_PICK_COLUMNS,
            "payload_id",
            lit(states.SUBMITTED).alias("state"),
            "last_submitted",
        )

    def apply_pick(change: Change, pick: DataFrame) -> None:
        _submit_picks(change, pick, "next job", fails=lit(False))

    return run_periodic_job(store, SINGLE_PICKS, run_time, plan_pick, apply_pick)


def request_launches(
    store: Store,
    run_time: datetime,
    bucket: str,
    max_tasks: int = MAX_TASKS_PER_CLUSTER,
) -> DataFrame:
    """Request one launch per submission on a cluster with spare capacity. Unassigned jobs wait for the next run.

    Each request includes the manifest and the URI to write it to before the task starts. A job fails if no manifest
    can be built from its payload. Earlier requests reserve capacity until their task appears in the listing.
    """

    def plan_launches(change: Change) -> DataFrame:
        tables = change.before
        job_state, task_listing, payloads = tables.read_all(
            "job_state", "tasks", "payloads"
        )
        in_flight_jobs = materialize(
            tasks.open_in_flight_jobs(
                *read_current_state_tables(store, "jobs", "job_state")
            )
        )
        pending_jobs = tasks.jobs_awaiting_launch(
            in_flight_jobs, job_state, task_listing
        )
        candidates = drop_superseded(
            tables, pending_jobs, LAUNCH_REQUESTS, lit(True), ["job_id"], ["submission"]
        )
        candidates = with_payload(candidates, payloads).select(
            *pending_jobs.columns,
            when(_is_runnable(), manifest_json()).alias("manifest"),
        )
        clusters = tasks.cluster_capacity(task_listing, max_tasks)
        if tables.has(LAUNCH_REQUESTS):
            prior_requests = tables.read(LAUNCH_REQUESTS).select(
                "job_id", "run_at", "cluster_arn"
            )
            starting_tasks = tasks.find_unlisted_reservations(
                prior_requests,
                in_flight_jobs.join(candidates, "job_id", "left_anti"),
                task_listing,
            )
            clusters = tasks.with_starting_tasks(clusters, starting_tasks)
        lacks_manifest = col("manifest").isNull()
        outcome = first_match(
            {"no_manifest": lacks_manifest, "no_room": col("cluster_arn").isNull()},
            "requested",
        )
        return (
            tasks.assign_clusters(candidates.filter(~lacks_manifest), clusters)
            .withColumn("manifest_uri", manifest_uri(bucket, col("job_id")))
            .unionByName(candidates.filter(lacks_manifest), allowMissingColumns=True)
            .withColumn("outcome", outcome)
        )

    def apply_launch_plan(change: Change, launch_plan: DataFrame) -> None:
        requested = launch_plan.filter(col("outcome") == "requested")
        change.append(
            LAUNCH_REQUESTS,
            requested.drop("outcome", "state_sent_at", "last_stored_at"),
        )
        _mark_failed(change, launch_plan.filter(col("outcome") == "no_manifest"))

    return run_periodic_job(
        store, LAUNCH_PLANS, run_time, plan_launches, apply_launch_plan
    )


def _is_runnable() -> Column:
    return col("valid") & col("payload_type").isin(DISPATCHED_TYPES)


def _capacity(store: Store, max_tasks: int) -> int:
    """Return the number of spare cluster slots, minus earlier runs' reservations not yet in the task listing."""
    tables = store.tables()
    task_listing = tables.read("tasks")
    spare_slots = (
        tasks.cluster_capacity(task_listing, max_tasks)
        .agg(zeroifnull(F.sum("spare_tasks")))
        .first()[0]
    )
    reservation_tables = [
        name for name in (PICKS, SINGLE_PICKS, LAUNCH_REQUESTS) if tables.has(name)
    ]
    if not reservation_tables:
        return spare_slots
    reservations = reduce(
        DataFrame.union,
        [tables.read(name).select("job_id", "run_at") for name in reservation_tables],
    )
    in_flight_jobs = tasks.open_in_flight_jobs(
        *read_current_state_tables(store, "jobs", "job_state")
    )
    return max(
        spare_slots
        - tasks.find_unlisted_reservations(
            reservations, in_flight_jobs, task_listing
        ).count(),
        0,
    )


def _mark_failed(change: Change, jobs: DataFrame) -> None:
    run_at = col("run_at")
    failed_states = build_state_rows(
        jobs,
        "launch",
        [lit(states.FAILED)],
        sent_at=greatest(run_at, "state_sent_at"),
        created_at=next_created_at(run_at),
        sequence=xxhash64("job_id", run_at),
    )
    job_updates = jobs.select(
        col("job_id").alias("id"),
        lit(True).alias("completed"),
        run_at.alias("updated_at"),
    )
    change.append("job_state", failed_states)
    patch_table(change, "jobs", job_updates, ["id"])


def _submit_picks(change: Change, picks: DataFrame, origin: str, fails: Column) -> None:
    # Space picks one microsecond apart so the next run can recover their order from the log.
    picked_at = greatest(add_micros("run_at", col("pick_number") - 1), "available_at")
    new_states = build_state_rows(
        picks,
        origin,
        [lit(states.SUBMITTED), when(fails, states.FAILED)],
        sent_at=picked_at,
        created_at=next_created_at(picked_at),
        sequence=xxhash64("job_id", "run_at"),
    )
    job_updates = picks.select(
        col("job_id").alias("id"),
        when(fails, True).alias("completed"),
        picked_at.alias("submitted_at"),
        col("run_at").alias("updated_at"),
    )
    quota_updates = picks.groupBy("organization_id").agg(
        F.max(picked_at).alias("submitted_at")
    )
    change.append("job_state", new_states)
    patch_table(change, "jobs", job_updates, ["id"])
    patch_table(change, "organization_quota", quota_updates, ["organization_id"])
