"""Backfill, compaction and purge jobs. Each commits a new version and leaves the previous one readable."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobflow.functions.times import timestamp_literal
from jobflow.operators import integrity, packages, state_log
from jobflow.operators.keyed import lookup_join
from jobflow.plans.current_states import LAST_ENTRIES
from jobflow.plans.writes import patch_table
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Store

BAD_PACKAGE_IDS = "bad_package_ids"
PURGED_JOBS = "purged_jobs"

MAX_FOLDERS = 10


def backfill_completed(store: Store, run_time: datetime) -> DataFrame:
    """Set the completed flag of every job whose current state is terminal. Returns the flags of all jobs."""
    with store.change() as change:
        flags = materialize(
            integrity.derive_completed_flags(
                *change.before.read_all("jobs", "job_state")
            )
        )
        changed = flags.filter("changed").select(col("job_id").alias("id"), "completed")
        patch_table(
            change,
            "jobs",
            changed.withColumn("updated_at", timestamp_literal(run_time)),
            ["id"],
        )
    return flags


def backfill_package_id(store: Store, run_time: datetime) -> DataFrame:
    """Backfill the ``package_id`` column from each payload's JSON. Returns the outcome for every payload."""
    with store.change() as change:
        package_ids = materialize(
            integrity.derive_package_ids(change.before.read("payloads"))
        )
        changed = package_ids.filter(col("outcome").isin("filled", "corrected")).select(
            col("payload_id").alias("id"),
            "package_id",
            timestamp_literal(run_time).alias("updated_at"),
        )
        patch_table(change, "payloads", changed, ["id"])
        change.replace(
            BAD_PACKAGE_IDS,
            package_ids.filter(col("outcome") == "bad_value").drop("outcome"),
        )
    return package_ids


def backfill_last_submission(store: Store) -> DataFrame:
    """Backfill each quota row's last submission time from the state log. Returns the rewritten rows."""
    with store.change() as change:
        quotas = integrity.derive_organization_submissions(
            *change.before.read_all("organization_quota", "jobs", "job_state")
        )
        return change.replace("organization_quota", quotas).result()


def compact_state_log(store: Store) -> DataFrame:
    """Deduplicate redelivered rows in the state log. Returns the retained rows with their copy counts."""
    with store.change() as change:
        return change.replace(
            "job_state",
            state_log.deduplicate_redeliveries(change.before.read("job_state")),
        ).result()


def purge_gone_packages(store: Store) -> DataFrame:
    """Purge the payloads, jobs and state rows of deleted packages. Returns a summary of what was purged."""
    with store.change() as change:
        payloads, jobs, job_state, registry = change.before.read_all(
            "payloads", "jobs", "job_state", "packages"
        )
        purged = change.append(
            PURGED_JOBS, packages.find_jobs_to_purge(payloads, jobs, registry)
        ).result()
        purged_payloads = purged.select(col("payload_id").alias("id")).distinct()
        change.replace("payloads", payloads.join(purged_payloads, "id", "left_anti"))
        change.replace(
            "jobs",
            jobs.join(purged.select(col("job_id").alias("id")), "id", "left_anti"),
        )
        change.replace(
            "job_state", lookup_join(job_state, purged, "job_id", "left_anti")
        )
        if change.before.has(LAST_ENTRIES):
            change.replace(
                LAST_ENTRIES,
                change.before.read(LAST_ENTRIES).join(purged, "job_id", "left_anti"),
            )
    return packages.purge_summary(purged, job_state)


def consolidate_tables(store: Store, max_folders: int = MAX_FOLDERS) -> list[str]:
    """Compact the Parquet tables that span more than ``max_folders`` folders. Returns their names."""
    with store.change() as change:
        layouts = change.before.layouts.items()
        fragmented_tables = [
            name
            for name, layout in layouts
            if layout.folder_count > max_folders and not layout.shards
        ]
        for name in fragmented_tables:
            change.consolidate(name)
    return fragmented_tables
