"""The append-only state log: current state, history, point-in-time state and compaction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from jobflow.functions.columns import first_match
from jobflow.functions.times import timestamp_literal
from jobflow.operators import ordered
from jobflow.operators.keyed import last_per_key, prefilter_by_keys

# Sort order of a job's rows: event time, ingestion time (nulls first), then row id.
LOG_ORDER = ["sent_at", "created_at", "id"]


def log_entry() -> Column:
    """Return a state row as a struct that sorts in log order."""
    return struct(*LOG_ORDER, "state")


def first_sent(*states: str) -> Column:
    """Return an aggregate expression for the earliest time any of the given states was entered."""
    return F.min(when(col("state").isin(*states), col("sent_at")))


def keyed_by_job_id(jobs: DataFrame) -> DataFrame:
    """Rename the jobs table's ``id`` to ``job_id``, the join key used by all other tables."""
    return jobs.withColumnRenamed("id", "job_id")


def current_state(job_state: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per job with the ``state`` and ``state_sent_at`` of its ``last_entry`` in log order.

    ``last_stored_at`` is the job's latest ingestion time. Any additional per-job ``aggregates``
    are computed in the same pass over the log.
    """
    per_job = job_state.groupBy("job_id").agg(
        F.max(log_entry()).alias("last_entry"),
        F.max("created_at").alias("last_stored_at"),
        *aggregates,
    )
    return per_job.withColumns(
        {"state": col("last_entry.state"), "state_sent_at": col("last_entry.sent_at")}
    )


def with_current_state(
    jobs: DataFrame, job_state: DataFrame, *aggregates: Column, how: str = "inner"
) -> DataFrame:
    """Join jobs to ``current_state``. Jobs without state rows are dropped unless ``how`` is "left"."""
    return keyed_by_job_id(jobs).join(
        current_state(job_state, *aggregates), "job_id", how
    )


def subset_with_current_state(
    job_subset: DataFrame, job_state: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply ``with_current_state`` to a small subset of jobs, prefiltering the log to avoid sorting all of it."""
    return with_current_state(
        job_subset,
        prefilter_by_keys(job_state, keyed_by_job_id(job_subset), "job_id"),
        how=how,
    )


def build_job_lookup(
    job_keys: DataFrame, jobs: DataFrame, job_state: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return ``with_current_state`` prefiltered to the ``job_id`` values in ``job_keys``. A few other jobs may remain."""
    return with_current_state(
        prefilter_by_keys(keyed_by_job_id(jobs), job_keys, "job_id"),
        prefilter_by_keys(job_state, job_keys, "job_id"),
        how=how,
    )


def state_history(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return every state row of the given jobs as a numbered step, valid until the next step."""
    # The jobs row has no timestamp, so it sorts before the job's state rows and its columns can be forward-filled.
    # A join would shuffle the whole log a second time.
    job_attributes = keyed_by_job_id(jobs).select(
        "job_id", "organization_id", "completed", lit(0).alias("is_step")
    )
    timeline = job_state.withColumn("is_step", lit(1)).unionByName(
        job_attributes, allowMissingColumns=True
    )
    steps = ordered.with_window_measures_from_table(
        timeline,
        ["job_id"],
        LOG_ORDER,
        owner=ordered.max_before(col("organization_id")),
        flag=ordered.max_before(col("completed")),
        step_number=ordered.running_total(col("is_step")),
        next=ordered.next_row("sent_at"),
    )
    return steps.filter(col("owner").isNotNull()).select(
        col("id").alias("state_id"),
        "job_id",
        col("owner").alias("organization_id"),
        col("flag").alias("completed"),
        "step_number",
        "state",
        col("sent_at").alias("valid_from"),
        col("next.sent_at").alias("valid_to"),
    )


def open_history(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Return the ``state_history`` of jobs that are not completed."""
    open_jobs = keyed_by_job_id(jobs).filter(~col("completed"))
    return state_history(open_jobs, prefilter_by_keys(job_state, open_jobs, "job_id"))


def state_as_of(jobs: DataFrame, job_state: DataFrame, as_of: datetime) -> DataFrame:
    """Return each job's state at ``as_of``, both by event time and as known from the rows ingested by then."""
    was_ingested = col("created_at").isNull() | (
        col("created_at") <= timestamp_literal(as_of)
    )
    snapshot = (
        job_state.filter(col("sent_at") <= timestamp_literal(as_of))
        .groupBy("job_id")
        .agg(
            F.max(log_entry())["state"].alias("true_state"),
            F.max(when(was_ingested, log_entry()))["state"].alias("known_state"),
        )
    )
    differs = ~col("true_state").eqNullSafe(col("known_state"))
    return snapshot.join(keyed_by_job_id(jobs), "job_id", "left_semi").withColumn(
        "differs", differs
    )


def retry_counts(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Count how often each job entered each state, with and without redeliveries."""
    counts = job_state.groupBy("job_id", "state").agg(
        count("*").alias("entries"),
        count_distinct("sent_at").alias("distinct_entries"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return counts.join(keyed_by_job_id(jobs), "job_id", "left_semi")


def deduplicate_redeliveries(job_state: DataFrame) -> DataFrame:
    """Deduplicate state events, keeping the last copy in log order so that current states are unchanged."""
    return last_per_key(
        job_state,
        ["job_id", "state", "sent_at"],
        ["created_at", "id"],
        count("*").alias("copies"),
        F.min("created_at").alias("first_created_at"),
    )


def last_entries(job_state: DataFrame) -> DataFrame:
    """Return a snapshot with one row per job, from which ``current_state`` can be updated incrementally."""
    return current_state(job_state).select("job_id", "last_entry", "last_stored_at")


def as_log_rows(entries: DataFrame) -> DataFrame:
    """Return the minimal set of log rows that reproduces the given ``last_entries``.

    If another row was ingested after the last entry, a placeholder represents it; its null ``sent_at`` sorts first.
    """
    placeholder = (
        col("last_entry")
        .withField("sent_at", lit(None))
        .withField("created_at", col("last_stored_at"))
    )
    needs_placeholder = ~col("last_stored_at").eqNullSafe(col("last_entry.created_at"))
    rows = when(needs_placeholder, array("last_entry", placeholder)).otherwise(
        array("last_entry")
    )
    return entries.select("job_id", inline(rows))


def merge_last_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming ``last_entries`` into the existing ones, returning results only for the jobs in ``incoming``."""
    previous = prefilter_by_keys(existing, incoming, "job_id").select(
        "job_id", struct("last_entry", "last_stored_at").alias("old")
    )
    merged_columns = [
        greatest(name, f"old.{name}").alias(name)
        for name in ("last_entry", "last_stored_at")
    ]
    change_kind = first_match(
        {
            "inserted": col("old").isNull(),
            "replaced": col("last_entry") > col("old.last_entry"),
        },
        "kept",
    )
    return incoming.join(previous, "job_id", "left").select(
        "job_id",
        *merged_columns,
        col("old.last_entry.state").alias("old_state"),
        change_kind.alias("change_kind"),
        (~struct(merged_columns).eqNullSafe(col("old"))).alias("differs"),
    )


def summarize_merge(existing: DataFrame, merged: DataFrame) -> DataFrame:
    """Return every job's state before and after ``merge_last_entries``, including untouched jobs."""
    untouched = existing.join(merged, "job_id", "left_anti").withColumns(
        {"old_state": col("last_entry.state"), "change_kind": lit("untouched")}
    )
    return (
        merged.drop("differs")
        .unionByName(untouched)
        .select(
            "job_id",
            "old_state",
            "last_entry.state",
            "last_entry.sent_at",
            "change_kind",
        )
    )
