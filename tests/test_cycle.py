"""End-to-end test of the job lifecycle."""

from jobflow.plans import cycle, dispatch
from jobflow.sources.feeds import read_feed
from jobflow.streaming.runner import StreamRun
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, get_state_histories, stopped
from tests.world import ago, later, payload, status_body, uid


def test_steps_use_upstream_results_and_interrupted_cycle_resumes(world):
    world.quota(slots=1)
    world.package(1)
    world.task(uid("unknown"))
    finishing_job = world.job("RUNNING", package=1)
    stale_job = world.job("RUNNING", package=2, submitted_at=ago(days=1))
    first_job, second_job, third_job, upload_job = map(
        uid, ["first", "second", "third", "upload"]
    )
    world.request("setQuota", body='{"slotsAllowed": 2}')
    world.request("create", first_job, payload(package=1))
    world.request("create", second_job, payload(package=2))
    world.request("create", third_job, payload(package=3))
    world.request("create", upload_job, payload("Upload"))
    world.request("completeUpload", upload_job, '{"isSuccess": true}')
    world.message(status_body(finishing_job, "SUCCEEDED", later(minutes=1)))
    world.event(first_job, "TaskCreationFailed", sent_at=later(minutes=61))
    store = world.store()
    feed_dir = world.feed("status_messages", world.rows["status_messages"])

    def run_cycle(hours: int = 1, **kwargs):
        stream_run = StreamRun(store, f"{store.root}/checkpoint")
        messages_df = read_feed(store.spark, feed_dir, "status_messages")
        return cycle.run_cycle(
            stream_run,
            store.read("api_requests"),
            messages_df,
            later(hours=hours),
            "bucket",
            **kwargs,
        )

    with stopped(store, at_change=4, published=True):
        run_cycle()
    resumed_df = run_cycle()

    # New jobs can start only after the quota is raised and the monitor and watchdog have released their packages.
    assert get_state_histories(store) == {
        finishing_job: ["RUNNING", "SUCCEEDED"],
        stale_job: ["RUNNING", "LOST"],
        upload_job: ["UPLOADING", "NOT_PROCESSING"],
        first_job: ["AVAILABLE", "SUBMITTED"],
        second_job: ["AVAILABLE", "SUBMITTED"],
        third_job: ["AVAILABLE"],
    }
    assert collect_sorted_rows(
        store.read(dispatch.LAUNCH_REQUESTS), "launch_number", "job_id"
    ) == [(1, first_job), (2, second_job)]
    assert ("create_jobs",) not in collect_sorted_rows(resumed_df, "step")
    assert collect_sorted_rows(
        cycle.decision_counts(store.tables(), since=store.tables(0))
    ) == [
        ("close_stale_jobs", "LOST", 1),
        ("complete_uploads", "completed", 1),
        ("create_jobs", "created", 4),
        ("monitor_status", "package_updated", 1),
        ("request_launches", "requested", 2),
        ("schedule_and_dispatch", "SUBMITTED", 2),
        ("set_quotas", "applied", 1),
        ("stop_orphan_tasks", "stop", 1),
    ]

    # The first launch has failed, which frees its slot for the queued job.
    run_cycle(hours=2, job_events=store.read("job_events"))
    assert [
        get_state_histories(store)[job_id][-1] for job_id in (first_job, third_job)
    ] == ["FAILED", "SUBMITTED"]
    assert sorted(
        index_by_key(store.read(dispatch.LAUNCH_REQUESTS), "job_id", "run_at")
    ) == sorted([first_job, second_job, third_job])
