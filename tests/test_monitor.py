"""Tests for the writes triggered by status messages. All bodies, including malformed ones, are synthetic."""

import pytest

from jobflow import Store
from jobflow.plans import cycle, events
from jobflow.plans.dead_letters import DEAD_LETTERS
from jobflow.plans.writes import PACKAGE_UPDATES
from jobflow.sources.feeds import read_feed
from jobflow.streaming.monitor import monitor_status
from jobflow.streaming.runner import StreamRun
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, get_state_histories, stopped
from tests.world import NOW, ago, later, payload, status_body, task_id, uid


def run_monitor(store: Store, feed_dir: str) -> None:
    run = StreamRun(store, f"{store.root}/checkpoint")
    monitor_status(
        run, read_feed(store.spark, feed_dir, "status_messages", files_per_batch=1)
    )


@pytest.mark.parametrize("published", [False, True])
def test_messages_are_applied_exactly_once_across_a_restart(world, published):
    world.package(1)
    job = world.job("SUBMITTED")
    append_job = world.job("SUBMITTED", kind="Append", task_id=task_id("stored"))
    orphaned_job = world.job("SUBMITTED", package=2)
    wrapped_body = f'{{"Message": {status_body(job, "RUNNING", NOW)}}}'
    unmatched_body = status_body(uid("x"), "RUNNING", NOW)
    world.message(
        status_body(job, "FAILED", later(hours=2), "second"), received_at=later(hours=3)
    )
    world.message(status_body(orphaned_job, "SUCCEEDED", NOW))
    world.message(
        status_body(job, "SUCCEEDED", later(hours=1), "first"),
        received_at=later(hours=1),
    )
    world.message(status_body(append_job, "RUNNING", NOW))
    expected_dead_letters = {
        world.message(wrapped_body): (wrapped_body, "no_task"),
        world.message(unmatched_body): (unmatched_body, "unknown_job"),
    }
    messages = world.rows["status_messages"]
    store = world.store()
    feed_dir = world.feed("status_messages", messages[:2], messages[2:])

    with stopped(store, at_change=3, published=published):
        run_monitor(store, feed_dir)
    run_monitor(store, feed_dir)

    assert get_state_histories(store) == {
        job: ["SUBMITTED", "SUCCEEDED", "FAILED"],
        append_job: ["SUBMITTED", "RUNNING"],
        orphaned_job: ["SUBMITTED", "SUCCEEDED", "CANCELLED"],
    }
    assert index_by_key(store.read("jobs"), "id", "completed", "task_id.task_arn") == {
        job: (True, "first"),
        append_job: (False, "stored"),
        orphaned_job: (True, "task-1"),
    }
    assert index_by_key(store.read("jobs"), "id", "updated_at")[job] == later(hours=3)
    assert collect_sorted_rows(
        store.read(PACKAGE_UPDATES), "sent_at", "package_state"
    ) == [
        (later(hours=1), "READY"),
        (later(hours=2), "PROCESSING_FAILED"),
    ]
    assert (
        index_by_key(store.read(DEAD_LETTERS), "receipt", "body", "reason")
        == expected_dead_letters
    )


def test_relaunched_job_keeps_its_new_task_id(world):
    job = world.job("SUBMITTED")
    world.message(status_body(job, "RUNNING", ago(minutes=2), "old"))
    world.event(job, state="SENT", task_id=task_id("new"), sent_at=ago(minutes=1))
    world.message(status_body(job, "RUNNING", NOW, "new"))
    old_task_message, new_task_message = world.rows["status_messages"]
    store = world.store()
    run_monitor(store, world.feed("status_messages", [old_task_message]))
    events.apply_job_events(store, store.read("job_events"), NOW)
    run_monitor(store, world.feed("status_messages", [new_task_message]))
    assert index_by_key(store.read("jobs"), "id", "task_id") == {job: task_id("new")}


def test_message_received_before_job_creation_is_replayed_once(world):
    late_job = uid("early")
    orphaned_job = uid("orphaned")
    world.message(status_body(late_job, "SUCCEEDED", later(hours=1)))
    unmatched_receipt = world.message(status_body(uid("stray"), "RUNNING", NOW))
    malformed_receipt = world.message("{")
    world.message(status_body(orphaned_job, "RUNNING", later(hours=1)))
    world.package(1)
    world.request("create", late_job, payload())
    world.request("create", orphaned_job, payload(package=2))
    store = world.store()
    run_monitor(store, world.feed("status_messages", world.rows["status_messages"]))
    for _ in range(2):
        cycle.apply_requests(store, store.read("api_requests"))

    assert get_state_histories(store) == {
        late_job: ["AVAILABLE", "SUCCEEDED"],
        orphaned_job: ["AVAILABLE", "RUNNING", "CANCELLED"],
    }
    assert collect_sorted_rows(
        store.read(PACKAGE_UPDATES), "job_id", "package_state"
    ) == [(late_job, "READY")]
    assert index_by_key(store.read("jobs"), "id", "completed", "task_id")[late_job] == (
        True,
        task_id(),
    )
    assert index_by_key(store.read(DEAD_LETTERS), "receipt", "reason") == {
        unmatched_receipt: "unknown_job",
        malformed_receipt: "not_json",
    }
