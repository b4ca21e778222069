"""Maintain a table of each job's latest log entry so periodic jobs can avoid a full log scan."""

from pyspark.sql import DataFrame

from jobflow.operators import state_log
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Change, Store

LAST_ENTRIES = "last_entries"


def refresh_current_state(store: Store, new_rows: DataFrame | None = None) -> DataFrame:
    """Incrementally merge new log rows into ``last_entries`` without reading the rest of the log.

    ``new_rows`` defaults to the rows appended to the store's log since the last checkpointed refresh.
    Returns the jobs that have new rows, each with its ``change_kind``.
    """
    with store.change() as change:
        return (
            stage_refresh(store, change)
            if new_rows is None
            else _merge_new_rows(change, new_rows)
        )


def stage_refresh(store: Store, change: Change) -> DataFrame:
    """Stage ``refresh_current_state`` within an existing change, up to that change's base version."""
    checkpoint_version = change.progress.get(LAST_ENTRIES)
    if checkpoint_version is None:
        change.progress[LAST_ENTRIES] = change.before.version
        entries = change.replace(
            LAST_ENTRIES, state_log.last_entries(change.before.read("job_state"))
        ).result()
        return state_log.merge_last_entries(entries.limit(0), entries)
    checkpoint_tables = store.tables(checkpoint_version)
    if checkpoint_tables.layouts["job_state"] == change.before.layouts["job_state"]:
        empty_df = change.before.read(LAST_ENTRIES).limit(0)
        return state_log.merge_last_entries(empty_df, empty_df)
    change.progress[LAST_ENTRIES] = change.before.version
    return _merge_new_rows(
        change, change.before.added_since("job_state", checkpoint_tables)
    )


def invalidate_last_entries(change: Change) -> None:
    """Clear the ``last_entries`` checkpoint. Required when a change removes rows from the log."""
    change.progress.pop(LAST_ENTRIES, None)


def read_current_state_tables(
    store: Store, *names: str, version: int | None = None
) -> list[DataFrame]:
    """Read the named tables for callers that only need each job's ``current_state`` from the log.

    If ``last_entries`` has a checkpoint, that table plus the rows appended since replace the full ``job_state``.
    """
    tables = store.tables(version)

    def read_table(name: str) -> DataFrame:
        if name != "job_state" or LAST_ENTRIES not in tables.progress:
            return tables.read(name)
        appended = tables.added_since(name, store.tables(tables.progress[LAST_ENTRIES]))
        return appended.unionByName(state_log.as_log_rows(tables.read(LAST_ENTRIES)))

    return [read_table(name) for name in names]


def _merge_new_rows(change: Change, new_rows: DataFrame) -> DataFrame:
    entries = state_log.last_entries(new_rows)
    merged = materialize(
        state_log.merge_last_entries(
            change.before.read_or_empty(LAST_ENTRIES, like=entries), entries
        )
    )
    change.upsert(
        LAST_ENTRIES, merged.filter("differs").select(entries.columns), ["job_id"]
    )
    return merged
