"""Apply batches of job events to the jobs table and the package registry.

Both batch jobs skip previously recorded events and return the outcomes of the new ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from jobflow import states
from jobflow.functions.times import timestamp_literal
from jobflow.operators import events as decide
from jobflow.operators.keyed import PACKAGE_KEYS, prefilter_by_keys
from jobflow.plans.current_states import read_current_state_tables
from jobflow.plans.writes import (
    next_created_at,
    completed_patch,
    drop_superseded,
    patch_table,
    quarantine,
    build_state_rows,
    filter_unrecorded,
)
from jobflow.sources.store import Change, Store

EVENT_OUTCOMES = "event_outcomes"
REJECTED_EVENTS = "rejected_events"
PACKAGE_EFFECTS = "package_effects"


def apply_job_events(store: Store, events: DataFrame, run_time: datetime) -> DataFrame:
    """Append a state row for each accepted event and update the job's completion flag and task."""
    with store.change() as change:
        new_events = filter_unrecorded(
            change.before, events, EVENT_OUTCOMES, "event_id"
        )
        new_outcomes = decide.event_outcomes(
            new_events, *read_current_state_tables(store, "jobs", "job_state")
        )
        outcomes = change.append(EVENT_OUTCOMES, new_outcomes).result()

        is_applied = col("outcome") == "applied"
        new_states = build_state_rows(
            outcomes.filter(is_applied),
            "event",
            [col("state")],
            sent_at=col("sent_at"),
            created_at=next_created_at(timestamp_literal(run_time)),
            sequence=col("event_id"),
        )
        quarantine(
            change,
            REJECTED_EVENTS,
            events.distinct(),
            outcomes.filter(~is_applied),
            "event_id",
        )
        change.append("job_state", new_states)
        patch_table(change, "jobs", _job_patches(change, outcomes, run_time), ["id"])
    return outcomes


def _job_patches(change: Change, outcomes: DataFrame, run_time: datetime) -> DataFrame:
    is_applied = col("outcome") == "applied"
    has_task = col("task").isNotNull()
    terminal_events = outcomes.filter(
        is_applied & col("state").isin(states.TERMINAL)
    ).drop("task")
    return (
        drop_superseded(
            change.before,
            outcomes,
            EVENT_OUTCOMES,
            is_applied & has_task,
            ["job_id"],
            ["event_id"],
        )
        .unionByName(terminal_events, allowMissingColumns=True)
        .groupBy(col("job_id").alias("id"))
        .agg(
            completed_patch(),
            max_by("task", when(has_task, col("event_id"))).alias("task_id"),
        )
        .withColumn("updated_at", timestamp_literal(run_time))
    )


def sync_package_states(
    store: Store, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Update each package's state from its latest event, and cancel jobs whose package no longer exists."""
    with store.change() as change:
        new_events = filter_unrecorded(
            change.before, events, PACKAGE_EFFECTS, "event_id"
        )
        new_effects = decide.package_effects(
            new_events, *change.before.read_all("payloads", "manifests", "packages")
        )
        effects = change.append(PACKAGE_EFFECTS, new_effects).result()

        latest_events = drop_superseded(
            change.before,
            effects,
            PACKAGE_EFFECTS,
            col("is_last"),
            PACKAGE_KEYS,
            ["event_id"],
        )
        package_updates = latest_events.select(
            *PACKAGE_KEYS, col("package_state").alias("state")
        )
        change.append(
            "job_state",
            _cancellation_rows(
                change, effects.filter(col("outcome") == "cancel_job"), run_time
            ),
        )
        patch_table(change, "packages", package_updates, PACKAGE_KEYS)
    return effects


def _cancellation_rows(
    change: Change, cancellations: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one CANCELLED row per event, sorting immediately after the event's own state row."""
    stored_at = timestamp_literal(run_time)
    if change.before.has(EVENT_OUTCOMES):
        event_outcomes = prefilter_by_keys(
            change.before.read(EVENT_OUTCOMES), cancellations, "event_id"
        )
        cancellations = cancellations.join(
            event_outcomes.select("event_id", "last_stored_at"), "event_id", "left"
        )
        stored_at = next_created_at(stored_at)
    state_exprs = [lit(None), lit(states.CANCELLED)]
    return build_state_rows(
        cancellations,
        "event",
        state_exprs,
        sent_at=col("sent_at"),
        created_at=stored_at,
        sequence=col("event_id"),
    )
