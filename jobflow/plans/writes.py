"""Shared write helpers for state rows, partial updates, outboxes, quarantine tables and run reports."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from jobflow import states
from jobflow.functions.identifiers import state_row_id
from jobflow.functions.times import epoch_micros, timestamp_literal, add_micros
from jobflow.operators.keyed import lookup_join, prefilter_by_keys
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Change, Store, Tables

# Outbox tables for the package registry and the upload consumer. Any job may append to them.
PACKAGE_UPDATES = "package_updates"
UPLOAD_MESSAGES = "upload_messages"


def filter_unrecorded(
    tables: Tables, df: DataFrame, table: str, key: str | list[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not yet in ``table``, so a replayed batch skips processed rows."""
    return (
        df.join(prefilter_by_keys(tables.read(table), df, key), key, "left_anti")
        if tables.has(table)
        else df
    )


def drop_superseded(
    tables: Tables,
    df: DataFrame,
    table: str,
    condition: Column,
    key: list[str],
    order_by: list[str],
) -> DataFrame:
    """Keep the rows of ``df`` that are later, by ``order_by``, than every row with the same key in ``table``.

    Both sides are filtered by ``condition`` first. This stops a late-arriving write from overwriting a newer one.
    """
    df = df.filter(condition)
    if not tables.has(table):
        return df
    existing = prefilter_by_keys(tables.read(table).filter(condition), df, key)
    latest = existing.groupBy(key).agg(F.max(struct(order_by)).alias("_latest"))
    return (
        lookup_join(df, latest, key)
        .filter(coalesce(struct(order_by) > col("_latest"), lit(True)))
        .drop("_latest")
    )


def quarantine(
    change: Change,
    table: str,
    df: DataFrame,
    rejected: DataFrame,
    key: str,
    reason: Column | str = "outcome",
) -> None:
    """Append the raw rows of ``df`` whose key is in ``rejected`` to ``table``, with the ``reason`` from ``rejected``."""
    reasons = rejected.select(key, reason).toDF(key, "reason")
    change.append(table, prefilter_by_keys(df, reasons, key).join(reasons, key))


def build_state_rows(
    df: DataFrame,
    origin: str,
    new_states: list[Column],
    *,
    sent_at: Column,
    created_at: Column,
    sequence: Column,
) -> DataFrame:
    """Explode each input row into one state log row per non-null state in ``new_states``.

    Rows that tie on both timestamps sort by ``sequence``, then by position in ``new_states``.
    """
    steps = df.select(
        "job_id",
        sent_at.alias("sent_at"),
        created_at.alias("created_at"),
        sequence.alias("sequence"),
        posexplode(array(new_states)).alias("step", "state"),
    )
    row_id = state_row_id(origin, col("job_id"), col("sequence"), col("step"))
    return steps.filter(col("state").isNotNull()).select(
        row_id.alias("id"), "job_id", "state", "sent_at", "created_at"
    )


def cancelled_if(condition: Column) -> Column:
    """Return a state column that is CANCELLED where ``condition`` is true and null otherwise."""
    return when(condition, states.CANCELLED)


def completed_patch() -> Column:
    """Aggregate ``completed`` for ``patch_table``: true if any state is terminal, else null to keep the stored value."""
    return F.max(when(col("state").isin(states.TERMINAL), True)).alias("completed")


def next_created_at(now: Column) -> Column:
    """Return a ``created_at`` that sorts after all of the job's existing rows, even under clock skew."""
    return greatest(now, add_micros("last_stored_at", 1))


def patch_table(
    change: Change,
    table: str,
    patches: DataFrame,
    key: list[str],
    inserts: DataFrame | None = None,
    **merge_functions: Callable[[Column, Column], Column],
) -> None:
    """Update columns of existing rows from ``patches`` (one row per key). A null keeps the stored value.

    ``inserts`` holds complete new rows, which are patched too. ``merge_functions`` overrides, per column,
    how the new and stored values are combined.
    """
    columns = [name for name in patches.columns if name not in key]
    new_values = patches.select(*key, struct(columns).alias("new"))
    joined = prefilter_by_keys(change.before.read(table), patches, key).join(
        new_values, key
    )
    if inserts is not None:
        joined = joined.unionByName(inserts.join(new_values, key, "left"))
    merged_columns = {
        name: merge_functions.get(name, coalesce)(col("new")[name], col(name))
        for name in columns
    }
    change.upsert(table, joined.withColumns(merged_columns).drop("new"), key)


def upsert_changed_rows(
    change: Change, table: str, old_df: DataFrame, new_df: DataFrame, key: list[str]
) -> None:
    """Replace the stored rows ``old_df`` with ``new_df``, upserting new or changed rows and deleting missing ones."""
    struct_dfs = [
        df.select(*key, struct(new_df.columns).alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    ]
    changed = materialize(
        struct_dfs[0]
        .join(struct_dfs[1], key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
    )
    is_deleted = col("new").isNull()
    change.upsert(
        table,
        changed.filter(~is_deleted).select("new.*"),
        key,
        removed=changed.filter(is_deleted),
    )


def enqueue_package_updates(change: Change, df: DataFrame, sent_at: Column) -> None:
    """Enqueue a package registry update for each row with a non-null ``package_state``."""
    updates = df.filter(col("package_state").isNotNull()).select(
        "organization_id",
        "package_id",
        "package_state",
        "job_id",
        sent_at.alias("sent_at"),
    )
    change.append(PACKAGE_UPDATES, updates)


def enqueue_uploads(
    change: Change, df: DataFrame, message_id: Column, sent_at: Column, body: Column
) -> None:
    """Enqueue one manifest per row for the upload consumer. Each counts as queued until the next queue snapshot."""
    messages = df.select(
        message_id.alias("message_id"), sent_at.alias("sent_at"), body.alias("body")
    )
    change.append(UPLOAD_MESSAGES, messages, also_to=["upload_queue"])


def run_periodic_job(
    store: Store,
    report_table: str,
    run_time: datetime,
    compute_decisions: Callable[[Change], DataFrame],
    apply_decisions: Callable[[Change, DataFrame], None],
) -> DataFrame:
    """Run a periodic job once per ``run_time`` and return its decisions.

    The decisions are appended to ``report_table`` and applied in the same transaction. A run at or before
    the latest processed ``run_time`` is a no-op and returns the decisions recorded for the requested time.
    """
    with store.change() as change:
        if change.advance(report_table, epoch_micros(run_time)):
            apply_decisions(
                change,
                change.append(
                    report_table,
                    compute_decisions(change).withColumn(
                        "run_at", timestamp_literal(run_time)
                    ),
                ).result(),
            )
    return store.read(report_table).filter(col("run_at") == timestamp_literal(run_time))
