"""Dead-letter status messages that cannot be applied, and replay them once their job exists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, struct, xxhash64

from jobflow.functions.columns import first_match
from jobflow.functions.tasks import valid_task_or_null
from jobflow.operators import messages
from jobflow.operators.keyed import lookup_join
from jobflow.plans.current_states import read_current_state_tables
from jobflow.plans.writes import (
    enqueue_package_updates,
    cancelled_if,
    completed_patch,
    patch_table,
    quarantine,
    build_state_rows,
    filter_unrecorded,
)
from jobflow.sources.scratch import materialize, materialize_as_table
from jobflow.sources.store import Store, Tables

DEAD_LETTERS = "dead_letters"


def dead_letter_unknown_jobs(store: Store, status_messages: DataFrame) -> None:
    """Dead-letter archived deliveries whose job is not in the store, skipping those already recorded."""
    with store.change() as change:
        new_messages = filter_unrecorded(
            change.before, status_messages, DEAD_LETTERS, "receipt"
        )
        unknown_job_receipts = materialize_as_table(
            messages.find_unknown_job_receipts(new_messages, change.before.read("jobs"))
        )
        quarantine(
            change,
            DEAD_LETTERS,
            status_messages,
            unknown_job_receipts,
            "receipt",
            reason=lit("unknown_job"),
        )


def has_recoverable_dead_letters(tables: Tables, created_jobs: DataFrame) -> bool:
    """Return whether ``replay_dead_letters`` would change anything."""
    return not lookup_join(
        messages.decode(_read_unknown_job_dead_letters(tables)),
        created_jobs,
        "job_id",
        "left_semi",
    ).isEmpty()


def replay_dead_letters(store: Store, created_jobs: DataFrame) -> DataFrame:
    """Replay dead letters whose job now exists, using the monitor's rules, and leave the rest in place.

    ``created_jobs`` has one row per job, with the ID, organization and time of its create request. Returns
    every ``unknown_job`` dead letter with its ``outcome``.
    """
    job_lookup = created_jobs.select(
        "job_id",
        "request_id",
        "organization_id",
        col("received_at").alias("job_created_at"),
    )
    is_recovered = col("request_id").isNotNull()
    with store.change() as change:
        dead_letters = _read_unknown_job_dead_letters(change.before)
        joined = lookup_join(
            messages.decode(dead_letters).drop("body"), job_lookup, "job_id"
        )
        replay_results = materialize(
            joined.withColumn(
                "outcome", first_match({"recovered": is_recovered}, "still_unknown")
            )
        )
        recovered = replay_results.filter(is_recovered)
        replayed_at = greatest("received_at", "job_created_at")
        reports = recovered.withColumn("received_at", replayed_at).drop(
            "outcome", "organization_id"
        )
        reported_jobs = messages.look_up_reported_jobs(
            reports, *read_current_state_tables(store, *messages.LOOKUP_TABLES)
        )
        outcomes = materialize(messages.delivery_outcomes(reports, reported_jobs))
        new_states = build_state_rows(
            outcomes,
            "monitor",
            [col("state"), cancelled_if(col("outcome") == "package_gone")],
            sent_at=col("sent_at"),
            created_at=col("received_at"),
            sequence=xxhash64("receipt"),
        )
        job_updates = recovered.groupBy(col("job_id").alias("id")).agg(
            completed_patch(),
            min_by(
                struct("task_arn", "cluster_arn"), struct("received_at", "receipt")
            ).alias("task_id"),
            F.max(replayed_at).alias("updated_at"),
        )
        change.append("job_state", new_states)
        patch_table(
            change,
            "jobs",
            job_updates,
            ["id"],
            updated_at=greatest,
            task_id=_prefer_stored_task,
        )
        enqueue_package_updates(change, outcomes, col("sent_at"))
        change.upsert(
            DEAD_LETTERS,
            dead_letters.filter(lit(False)),
            ["receipt"],
            removed=recovered,
        )
    return replay_results


def _read_unknown_job_dead_letters(tables: Tables) -> DataFrame:
    return tables.read(DEAD_LETTERS).filter(col("reason") == "unknown_job")


def _prefer_stored_task(reported_task: Column, stored_task: Column) -> Column:
    return coalesce(valid_task_or_null(stored_task), reported_task)
