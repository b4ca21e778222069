"""Status monitor that converts task status messages into state rows, job updates and package updates."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, when, xxhash64

from jobflow.operators import messages
from jobflow.operators.keyed import first_per_key, is_large, prefilter_by_keys
from jobflow.operators.state_log import keyed_by_job_id
from jobflow.plans.current_states import stage_refresh, read_current_state_tables
from jobflow.plans.dead_letters import DEAD_LETTERS
from jobflow.plans.writes import (
    next_created_at,
    enqueue_package_updates,
    cancelled_if,
    completed_patch,
    patch_table,
    quarantine,
    build_state_rows,
)
from jobflow.sources.scratch import materialize, materialize_as_table
from jobflow.sources.store import Change, Store, Tables
from jobflow.streaming.runner import StreamRun

DELIVERIES = "deliveries"

_RUN_START_VERSION_KEY = "version at which the open monitor run began"


def monitor_status(run: StreamRun, status_messages: DataFrame) -> None:
    """Process a stream of message deliveries and record each outcome in the ``deliveries`` table.

    A run without an interval reads jobs from the snapshot at its start, even after a restart, so outcomes
    do not depend on arrival order or batch size. A continuous run reads the latest snapshot for each batch.
    In both modes, jobs are looked up in the last-entries table rather than the full state log.
    """
    store = run.store

    def process_with_latest_snapshot(change: Change, batch: DataFrame) -> None:
        stage_refresh(store, change)
        _process_batch(
            change.before,
            _build_job_lookup(store, change.before.version),
            change,
            batch,
        )

    with store.change() as change:
        stage_refresh(store, change)
        # Persist the start version so that an interrupted run resumes from the same snapshot.
        if not run.interval:
            start_version = change.progress.setdefault(
                _RUN_START_VERSION_KEY, change.before.version + 1
            )
    if run.interval:
        run.each_batch(status_messages, process_with_latest_snapshot)
        return
    snapshot = store.tables(start_version)
    look_up_jobs = _build_job_lookup(store, start_version)
    run.each_batch(
        status_messages,
        lambda change, batch: _process_batch(snapshot, look_up_jobs, change, batch),
    )
    with store.change() as change:
        del change.progress[_RUN_START_VERSION_KEY]


def _build_job_lookup(store: Store, version: int) -> Callable[[DataFrame], DataFrame]:
    """Wrap ``look_up_reported_jobs`` for per-batch use. If all tables are small, materialize it once to avoid rescans."""
    tables = read_current_state_tables(store, *messages.LOOKUP_TABLES, version=version)
    if any(map(is_large, tables)):
        return lambda reports: messages.look_up_reported_jobs(reports, *tables)
    get_all_jobs = cache(
        lambda: materialize_as_table(
            messages.look_up_reported_jobs(keyed_by_job_id(tables[0]), *tables)
        )
    )
    return lambda _: get_all_jobs()


def _process_batch(
    snapshot: Tables,
    look_up_jobs: Callable[[DataFrame], DataFrame],
    change: Change,
    batch: DataFrame,
) -> None:
    reports = materialize(
        messages.decode(batch).drop("message_id", "body", "manifest_uri")
    )
    deliveries = change.append(
        DELIVERIES, messages.delivery_outcomes(reports, look_up_jobs(reports))
    ).result()

    is_dead_letter = col("outcome").isin(messages.DEAD_LETTER_OUTCOMES)
    valid_deliveries = deliveries.filter(~is_dead_letter)
    prior_deliveries = valid_deliveries.limit(0)
    if change.before.has(DELIVERIES):
        prior_deliveries = prefilter_by_keys(
            change.before.added_since(DELIVERIES, snapshot), valid_deliveries, "job_id"
        )
    new_states = build_state_rows(
        valid_deliveries,
        "monitor",
        [col("state"), cancelled_if(col("outcome") == "package_gone")],
        sent_at=col("sent_at"),
        created_at=next_created_at(col("received_at")),
        sequence=xxhash64("receipt"),
    )
    patch_table(
        change,
        "jobs",
        _build_job_updates(valid_deliveries, prior_deliveries),
        ["id"],
        updated_at=greatest,
    )
    change.append("job_state", new_states)
    enqueue_package_updates(change, valid_deliveries, col("sent_at"))
    quarantine(
        change,
        DEAD_LETTERS,
        batch,
        deliveries.filter(is_dead_letter),
        "receipt",
        coalesce("problem", "outcome"),
    )


def _build_job_updates(
    valid_deliveries: DataFrame, prior_deliveries: DataFrame
) -> DataFrame:
    """Build one update per job. A job without a task is assigned the first one delivered in any batch of the run."""
    arrival_order = ["received_at", "receipt"]
    task_candidates = (
        valid_deliveries.unionByName(prior_deliveries)
        .filter("brings_task")
        .select("job_id", *arrival_order, "task")
    )
    assigned_task = when(col("lacks_task"), col("task"))
    return (
        valid_deliveries.groupBy("job_id")
        .agg(
            completed_patch(),
            bool_or("brings_task").alias("lacks_task"),
            F.max("received_at").alias("updated_at"),
        )
        .join(
            first_per_key(task_candidates, ["job_id"], arrival_order), "job_id", "left"
        )
        .select(
            col("job_id").alias("id"),
            "completed",
            assigned_task.alias("task_id"),
            "updated_at",
        )
    )
