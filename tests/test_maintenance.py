"""Tests for loading, backfills, compaction and purging. The malformed rows are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobflow import Store
from jobflow.operators.state_log import current_state, last_entries
from jobflow.plans import current_states, loading, maintenance
from jobflow.sources.schemas import SchemaError
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, get_state_histories, stopped
from tests.world import NOW, later, payload


def test_loading_quarantines_invalid_rows_and_their_dependents(world):
    valid_job = world.job("AVAILABLE", "Running")
    bad_payload_job = world.job("AVAILABLE", text="{}")
    world.job(id="NOT-A-UUID")
    store = Store(world.spark, str(world.root / "store"))
    source_dir = world.folder()
    for _ in range(2):
        loading.load_job_store(store, source_dir)

    assert get_state_histories(store) == {valid_job: ["AVAILABLE"]}
    assert collect_sorted_rows(store.read("jobs"), "id") == [(valid_job,)]
    assert collect_sorted_rows(
        store.read("payloads_quarantine"), "payload", "verdict"
    ) == [("{}", "bad_payload")]
    assert index_by_key(store.read("jobs_quarantine"), "id", "verdict") == {
        bad_payload_job: "no_payload",
        "NOT-A-UUID": "bad_id",
    }
    assert index_by_key(store.read("job_state_quarantine"), "job_id", "verdict") == {
        valid_job: "bad_state",
        bad_payload_job: "no_job",
    }


@pytest.mark.parametrize(
    ("columns", "fault"),
    [
        ({}, "slots_allowed is missing"),
        ({"slots_allowed": ["3"]}, "slots_allowed is string, expected int"),
    ],
)
def test_loading_fails_on_a_missing_or_mistyped_column(world, columns, fault):
    source_dir = world.folder()
    quotas = pa.table({"organization_id": [1], "submitted_at": [NOW], **columns})
    pq.write_table(quotas, Path(source_dir) / "organization_quota.parquet")
    with pytest.raises(SchemaError, match=fault):
        loading.load_job_store(
            Store(world.spark, str(world.root / "store")), source_dir
        )


def test_backfills_update_and_timestamp_only_stale_rows(world):
    world.quota()
    finished_job = world.job(("SUBMITTED", NOW), ("CANCELLED", later(hours=1)))
    open_job = world.job("FAILED", "RUNNING")
    world.job(package=None, text=payload(package="7"), completed=True)
    world.job(package=3, text=payload(package=1.5), completed=True)
    store = world.store()
    for run_time in (NOW, later(days=1)):
        maintenance.backfill_completed(store, run_time)
        maintenance.backfill_package_id(store, run_time)
    maintenance.backfill_last_submission(store)

    completion_by_job = index_by_key(
        store.read("jobs"), "id", "completed", "updated_at"
    )
    assert (completion_by_job[finished_job], completion_by_job[open_job]) == (
        (True, NOW),
        (False, None),
    )
    assert collect_sorted_rows(store.read("payloads"), "package_id", "updated_at") == [
        (1, None),
        (1, None),
        (3, None),
        (7, NOW),
    ]
    assert collect_sorted_rows(
        store.read(maintenance.BAD_PACKAGE_IDS), "package_id"
    ) == [(3,)]
    assert collect_sorted_rows(store.read("organization_quota")) == [(1, 10, NOW)]


def test_compaction_deduplicates_and_preserves_current_states(world, odd_folder):
    store = Store(world.spark, str(world.root / "store"), odd_folder)
    before_df = store.read("job_state")
    maintenance.compact_state_log(store)
    after_df = store.read("job_state")
    assert (
        after_df.count()
        == before_df.select("job_id", "state", "sent_at").distinct().count()
        < before_df.count()
    )
    assert collect_sorted_rows(
        current_state(after_df), "job_id", "state"
    ) == collect_sorted_rows(current_state(before_df), "job_id", "state")


def test_purge_deletes_payloads_jobs_and_states_atomically(world):
    world.package(1)
    world.package(2, org=2)
    retained_job, purged_job = [
        world.job("SUCCEEDED", package=package, completed=True) for package in (1, 2)
    ]
    unfinished_job = world.job("RUNNING", package=2)
    store = world.store()
    with stopped(store):
        maintenance.purge_gone_packages(store)
    assert [
        table.count()
        for table in store.tables().read_all("payloads", "jobs", "job_state")
    ] == [3, 3, 3]

    maintenance.purge_gone_packages(store)
    assert [
        table.count()
        for table in store.tables().read_all("payloads", "jobs", "job_state")
    ] == [2, 2, 2]
    assert set(get_state_histories(store)) == {retained_job, unfinished_job}
    assert collect_sorted_rows(store.read(maintenance.PURGED_JOBS), "job_id") == [
        (purged_job,)
    ]


def test_refresh_is_incremental_and_matches_full_recomputation(world, odd_folder):
    state_log = Store(world.spark, str(world.root / "source"), odd_folder).read(
        "job_state"
    )
    store = Store(world.spark, str(world.root / "store"))
    for batch in (state_log.filter("id < 'e'"), state_log.filter("id >= 'e'")):
        with store.change() as transaction:
            transaction.append("job_state", batch)
        assert (
            current_states.refresh_current_state(store).count()
            == batch.select("job_id").distinct().count()
        )
    assert set(
        collect_sorted_rows(
            current_states.refresh_current_state(store, state_log), "change_kind"
        )
    ) == {("kept",)}
    assert collect_sorted_rows(
        store.read(current_states.LAST_ENTRIES)
    ) == collect_sorted_rows(last_entries(state_log))


def test_current_state_from_last_entries_and_new_rows_matches_full_log(
    world, odd_folder
):
    state_log = Store(world.spark, str(world.root / "source"), odd_folder).read(
        "job_state"
    )
    store = Store(world.spark, str(world.root / "store"))
    for predicate in ("id < '8'", "id between '8' and 'e'", "id > 'e'"):
        if store.tables().has("job_state"):
            current_states.refresh_current_state(store)
        with store.change() as transaction:
            transaction.append("job_state", state_log.filter(predicate))
    maintenance.consolidate_tables(store, max_folders=1)
    (reduced_log,) = current_states.read_current_state_tables(store, "job_state")
    assert reduced_log.count() < state_log.count() and collect_sorted_rows(
        current_state(reduced_log)
    ) == collect_sorted_rows(current_state(state_log))


def test_unparseable_log_lines_and_manifests_are_quarantined_unchanged(world):
    world.log("sound")
    world.add("log_lines", ts=NOW, line='{"message": "cut')
    world.add("manifests", uri="s3://bucket/key", body="{\n}", modified_at=NOW)
    store = world.store()
    loading.ingest_service_log(store, store.read("log_lines"))
    loading.ingest_manifests(store, store.read("manifests"))
    assert collect_sorted_rows(store.read("service_log"), "message") == [("sound",)]
    assert collect_sorted_rows(store.read("service_log_quarantine"), "ts", "line") == [
        (NOW, '{"message": "cut')
    ]
    assert collect_sorted_rows(store.read("typed_manifests")) == []
    assert collect_sorted_rows(
        store.read("typed_manifests_quarantine"), "uri", "body"
    ) == [("s3://bucket/key", "{\n}")]
