"""Tests for applying job events to the store."""

from jobflow.plans import events
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, get_state_histories
from tests.world import NOW, ago, later, task_id, uid


def test_applies_events_once_in_issue_order_and_rejects_invalid_events(world):
    job_id = world.job(("SUBMITTED", NOW))
    late_event_job_id = world.job("RUNNING")
    world.event(job_id, state="RUNNING", task_id=task_id("first"))
    world.event(job_id, state="PENDING", task_id=task_id("second"))
    world.event(late_event_job_id, "FailedLostTask", sent_at=ago(days=1))
    expected_rejections = {
        world.event(job_id, state="RUNNING", task_id=task_id(cluster=None)): "no_task",
        world.event(job_id, "PackageLost"): "bad_kind",
        world.event(job_id, state="Running"): "bad_state",
        world.event(uid("unknown"), "TaskCreationFailed"): "unknown_job",
    }
    world.rows["job_events"] *= 2
    store = world.store()
    for _ in range(2):
        events.apply_job_events(store, store.read("job_events"), NOW)

    assert get_state_histories(store) == {
        job_id: ["SUBMITTED", "RUNNING", "PENDING"],
        late_event_job_id: ["LOST", "RUNNING"],
    }
    assert index_by_key(
        store.read("jobs"), "id", "completed", "task_id", "updated_at"
    ) == {
        job_id: (False, task_id("second"), NOW),
        late_event_job_id: (True, None, NOW),
    }
    assert (
        index_by_key(store.read(events.REJECTED_EVENTS), "event_id", "reason")
        == expected_rejections
    )


def test_latest_event_sets_package_state_and_missing_package_cancels_job(world):
    world.package(1, state="UNAVAILABLE")
    world.package(2, state="READY")
    job_ids = [
        world.job("RUNNING", package=1),
        world.job("RUNNING", package=2, kind="Append"),
        world.job(package=3),
    ]
    # Simulate clock skew: this row's created_at is later than the run time.
    world.state(job_ids[2], "RUNNING", ago(hours=1), created_at=later(hours=1))
    payload_ids = {row["id"]: row["payload_id"] for row in world.rows["jobs"]}
    for job_id, state in [
        (job_ids[0], "FAILED"),
        (job_ids[0], "SUCCEEDED"),
        (job_ids[1], "FAILED"),
        (job_ids[2], "SUCCEEDED"),
    ]:
        world.event(job_id, state=state, payload_id=payload_ids[job_id])
    store = world.store()
    events.apply_job_events(store, store.read("job_events"), NOW)
    for _ in range(2):
        events.sync_package_states(store, store.read("job_events"), NOW)

    assert collect_sorted_rows(store.read("packages"), "package_id", "state") == [
        (1, "READY"),
        (2, "READY"),
    ]
    assert get_state_histories(store)[job_ids[2]] == [
        "RUNNING",
        "SUCCEEDED",
        "CANCELLED",
    ]


def test_late_arriving_event_does_not_overwrite_newer_state(world):
    world.package(1)
    job_id = world.job("SUBMITTED")
    older_event_id = world.event(
        job_id,
        state="RUNNING",
        task_id=task_id("old"),
        payload_id=1,
        sent_at=ago(minutes=1),
    )
    world.event(job_id, state="FAILED", task_id=task_id("new"), payload_id=1)
    store = world.store()
    events_df = store.read("job_events")
    for batch_df in (events_df.filter(events_df.event_id != older_event_id), events_df):
        events.apply_job_events(store, batch_df, NOW)
        events.sync_package_states(store, batch_df, NOW)
    assert collect_sorted_rows(store.read("jobs"), "task_id.task_arn") == [("new",)]
    assert collect_sorted_rows(store.read("packages"), "state") == [
        ("PROCESSING_FAILED",)
    ]
