"""Per-organization counts, updated incrementally from each batch of state rows.

Each batch is aggregated per job before it is joined to the jobs table, so a job with many log rows does not skew
the join. Incrementing stored counts is safe because each batch is applied exactly once.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window, zeroifnull

from jobflow import states
from jobflow.functions.times import window_start
from jobflow.operators.keyed import prefilter_by_keys
from jobflow.operators.state_log import (
    keyed_by_job_id,
    last_entries,
    merge_last_entries,
)
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Change, Store
from jobflow.streaming.runner import StreamRun

LOAD_COUNTS = "load_counts"
COUNTED_ENTRIES = "counted_entries"
WINDOW_ENDINGS = "window_endings"


def track_load(run: StreamRun, job_state: DataFrame) -> None:
    """Maintain ``load_counts``: each organization's waiting and in-flight job counts, and whether it is at quota."""
    run.each_batch(job_state, _update_load_counts)


def _update_load_counts(change: Change, batch: DataFrame) -> None:
    batch_entries = last_entries(batch)
    stored_entries = change.before.read_or_empty(COUNTED_ENTRIES, like=batch_entries)
    changed_entries = merge_last_entries(stored_entries, batch_entries).filter(
        col("change_kind") != "kept"
    )
    transitions = materialize(
        _lookup_job_organizations(change, batch).join(changed_entries, "job_id")
    )
    change.upsert(
        COUNTED_ENTRIES, transitions.select(stored_entries.columns), ["job_id"]
    )

    key_columns = ["organization_id"]
    count_deltas = [
        _net_job_count_delta(states.IN_FLIGHT).alias("in_motion_jobs"),
        _net_job_count_delta([states.AVAILABLE]).alias("waiting_jobs"),
    ]
    counts = _add_stored_counts(
        change,
        LOAD_COUNTS,
        transitions.groupBy(key_columns).agg(*count_deltas),
        key_columns,
    )
    at_quota = (col("in_motion_jobs") >= col("slots_allowed")).alias("at_quota")
    quotas = change.before.read("organization_quota")
    change.upsert(
        LOAD_COUNTS,
        counts.join(quotas, key_columns, "left").select(*counts.columns, at_quota),
        key_columns,
    )


def _net_job_count_delta(target_states: list[str]) -> Column:
    """Return an aggregate expression for the net change in the number of jobs in ``target_states``."""
    return count_if(col("last_entry.state").isin(target_states)) - count_if(
        col("old_state").isin(target_states)
    )


def track_failure_rates(
    run: StreamRun,
    job_state: DataFrame,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> None:
    """Maintain ``window_endings``: terminal event and failure counts per organization and sliding window."""
    terminal_events = job_state.filter(col("state").isin(states.TERMINAL)).select(
        "job_id", "state", "sent_at"
    )
    window_seconds = int(length.total_seconds()), int(slide.total_seconds())
    run.each_batch(
        terminal_events.dropDuplicates(),
        lambda change, batch: _update_window_endings(change, batch, *window_seconds),
    )


def failure_rates(store: Store) -> DataFrame:
    """Return the windows with at least one job failure."""
    return store.read(WINDOW_ENDINGS).filter(col("failures") > 0)


def _update_window_endings(
    change: Change, terminal_events: DataFrame, length: int, slide: int
) -> None:
    counts_by_job = materialize(
        terminal_events.groupBy(
            "job_id", window_start("sent_at", math.gcd(length, slide)).alias("ended_at")
        ).agg(
            count("*").alias("endings"),
            count_if(col("state").isin(states.FAILURES)).alias("failures"),
        )
    )
    increments = (
        _lookup_job_organizations(change, counts_by_job)
        .join(counts_by_job, "job_id")
        .groupBy(
            "organization_id",
            window("ended_at", f"{length} seconds", f"{slide} seconds"),
        )
        .agg(F.sum("endings").alias("endings"), F.sum("failures").alias("failures"))
        .select(
            "organization_id",
            col("window.start").alias("window_start"),
            "endings",
            "failures",
        )
    )
    key_columns = ["organization_id", "window_start"]
    counts = _add_stored_counts(change, WINDOW_ENDINGS, increments, key_columns)
    change.upsert(
        WINDOW_ENDINGS,
        counts.withColumn("failure_rate", col("failures") / col("endings")),
        key_columns,
    )


def _lookup_job_organizations(change: Change, job_keys: DataFrame) -> DataFrame:
    return prefilter_by_keys(
        keyed_by_job_id(change.before.read("jobs")), job_keys, "job_id"
    ).select("job_id", "organization_id")


def _add_stored_counts(
    change: Change, table: str, increments: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return ``increments`` plus the counts stored in ``table`` for the same keys."""
    count_columns = [name for name in increments.columns if name not in key_columns]
    prefiltered = prefilter_by_keys(
        change.before.read_or_empty(table, like=increments), increments, key_columns
    )
    stored_counts = prefiltered.select(
        *key_columns, struct(count_columns).alias("stored")
    )
    totals = {name: col(name) + zeroifnull(f"stored.{name}") for name in count_columns}
    return (
        increments.join(stored_counts, key_columns, "left")
        .withColumns(totals)
        .drop("stored")
    )
