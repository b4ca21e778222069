"""Tests for the output of the stale job, stuck upload and orphan task watchdogs."""

from datetime import timedelta

from jobflow.plans import watchdogs
from jobflow.plans.writes import PACKAGE_UPDATES, UPLOAD_MESSAGES
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, parse_json_rows, get_state_histories
from tests.world import NOW, ago, later, task_id, uid


def test_stale_jobs_are_marked_failed_if_task_stopped_and_lost_if_task_missing(world):
    world.package(1)
    failed_job, lost_job, running_job = [
        world.job("RUNNING", package=package, submitted_at=ago(hours=2))
        for package in (1, 2, 1)
    ]
    recent_job = world.job("RUNNING", submitted_at=ago(minutes=119))
    world.task(failed_job.upper())
    world.task(running_job, "RUNNING", task_arn="task-2")
    store = world.store()
    for run_time in (NOW, NOW, later(seconds=10)):
        watchdogs.close_stale_jobs(store, run_time, max_age=timedelta(hours=2))

    assert get_state_histories(store) == {
        failed_job: ["RUNNING", "FAILED"],
        lost_job: ["RUNNING", "LOST"],
        running_job: ["RUNNING"],
        recent_job: ["RUNNING"],
    }
    completed_jobs = index_by_key(
        store.read("jobs").filter("completed"), "id", "task_id", "updated_at"
    )
    assert completed_jobs == {failed_job: (task_id(), NOW), lost_job: (None, NOW)}
    assert collect_sorted_rows(
        store.read(watchdogs.STOP_REQUESTS), "task_arn", "job_id"
    ) == [("task-1", failed_job)]
    assert collect_sorted_rows(store.read(PACKAGE_UPDATES)) == [
        (1, 1, "PROCESSING_FAILED", failed_job, NOW)
    ]


def test_job_is_marked_lost_at_run_time_even_if_latest_state_is_future_dated(world):
    world.job(("RUNNING", later(minutes=30)), submitted_at=ago(days=1))
    store = world.store()
    for minutes in (0, 1, 31):
        watchdogs.close_stale_jobs(store, later(minutes=minutes))
    expected_history = [
        (NOW, "LOST"),
        (later(minutes=30), "RUNNING"),
        (later(minutes=31), "LOST"),
    ]
    assert (
        collect_sorted_rows(store.read("job_state"), "sent_at", "state")
        == expected_history
    )


def test_stuck_upload_is_resent_unless_queue_is_backlogged(world, caplog):
    upload_attempt = ("UPLOADING", ago(minutes=15))
    stuck_job = world.job(upload_attempt, upload_attempt, kind="Upload")
    world.job(upload_attempt, upload_attempt, upload_attempt, kind="Upload")
    world.job(upload_attempt, "NOT_PROCESSING", kind="Upload")
    world.job(("UPLOADING", ago(minutes=5)), kind="Upload")
    store = world.store()
    initial_histories = get_state_histories(store)
    for run_time in (NOW, later(seconds=10)):
        watchdogs.resend_stuck_uploads(
            store, run_time, max_age=timedelta(minutes=10), max_tries=2
        )

    sent_manifests = parse_json_rows(store.read(UPLOAD_MESSAGES).select("body"))
    assert [
        (manifest["type"], manifest["importId"]) for manifest in sent_manifests
    ] == [("Upload", stuck_job)]
    status_by_run_time = index_by_key(
        store.read(watchdogs.RESEND_RUNS), "run_at", "status"
    )
    assert status_by_run_time == {NOW: "ok", later(seconds=10): "too many still queued"}
    assert "too many still queued" in caplog.text
    assert get_state_histories(store) == initial_histories


def test_stop_requests_target_only_old_stopped_orphan_tasks_owned_by_service(world):
    unknown_job = uid("unknown")
    world.task(unknown_job)
    world.task(unknown_job, "RUNNING", task_arn="running")
    world.task(unknown_job, task_arn="new", created_at=ago(hours=12))
    world.task(unknown_job, task_arn="foreign", started_by="someone")
    world.task(world.job("FAILED"), task_arn="known")
    store = world.store()
    for _ in range(2):
        watchdogs.stop_orphan_tasks(store, NOW)

    assert collect_sorted_rows(
        store.read(watchdogs.STOP_REQUESTS), "task_arn", "reason"
    ) == [("task-1", "orphan_task")]
    (report,) = parse_json_rows(store.read(watchdogs.TASK_ANOMALIES))
    assert report.pop("throwable")
    assert report == {
        "job_id": unknown_job,
        "payload_id": 7,
        "task_id": {"taskArn": "task-1", "clusterArn": "cluster-1"},
    }

    # A later run on the same task listing adds only the task that has since exceeded the age threshold.
    watchdogs.stop_orphan_tasks(store, later(seconds=10))
    assert collect_sorted_rows(store.read(watchdogs.STOP_REQUESTS), "task_arn") == [
        ("new",),
        ("task-1",),
    ]
    assert store.read(watchdogs.TASK_ANOMALIES).count() == 2
