"""Queries that load, repair, compact and purge the stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobflow.functions.times import timestamp_literal
from jobflow.operators import integrity, state_log
from jobflow.plans import current_states, loading, maintenance
from jobflow.queries.common import SNAPSHOT, read, create_sandbox_store


def load_job_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four stored tables into a new store, and count the rows loaded and quarantined."""
    return loading.load_job_store(create_sandbox_store(spark, None), data_dir)


def backfill_completed(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT
) -> DataFrame:
    """Set the completed flag of every job whose current state is terminal."""
    return maintenance.backfill_completed(
        create_sandbox_store(spark, data_dir), run_time
    )


def backfill_package_id(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT
) -> DataFrame:
    """Backfill and correct the ``package_id`` column from each payload's JSON."""
    return maintenance.backfill_package_id(
        create_sandbox_store(spark, data_dir), run_time
    )


def backfill_last_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each organization's last submission time from the state log."""
    return maintenance.backfill_last_submission(create_sandbox_store(spark, data_dir))


def completed_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose completed flag is inconsistent with the state log."""
    return integrity.find_completed_flag_mismatches(
        *read(spark, data_dir, "jobs", "job_state")
    )


def compact_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the state log without changing any job's current state."""
    return maintenance.compact_state_log(create_sandbox_store(spark, data_dir)).select(
        col("id").alias("state_id"),
        "job_id",
        "state",
        "sent_at",
        "created_at",
        "copies",
        "first_created_at",
    )


def purge_gone_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the payloads, jobs and state rows of deleted packages."""
    return maintenance.purge_gone_packages(create_sandbox_store(spark, data_dir))


def refresh_current_state(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = SNAPSHOT - timedelta(days=1),
) -> DataFrame:
    """Build the current-state table up to ``new_since``, merge the rows ingested since, and summarize the changes."""
    store = create_sandbox_store(spark, data_dir)
    job_state = store.read("job_state")
    stored_at = col("created_at")
    current_states.refresh_current_state(
        store,
        job_state.filter(
            stored_at.isNull() | (stored_at < timestamp_literal(new_since))
        ),
    )
    baseline = store.read(current_states.LAST_ENTRIES)
    merged = current_states.refresh_current_state(
        store, job_state.filter(stored_at >= timestamp_literal(new_since))
    )
    return state_log.summarize_merge(baseline, merged)
