"""Tests for job queries, state histories and lookup responses."""

from jobflow.queries import jobs, maintenance, requests
from tests.comparison import sort_rows, collect_sorted_rows
from tests.stores import index_by_key
from tests.world import NOW, ago, later, payload, uid


def test_open_jobs_include_all_parseable_payload_fields(world):
    valid_job = world.job(
        "FAILED", text=payload("Upload", 9, "4", files=["a", "a"]), package=2
    )
    partially_valid_job = world.job(
        "RUNNING",
        text='{"type": 3, "datasetId": 1.5, "files": []}',
        package=None,
        user=None,
    )
    truncated_payload_job = world.job("RUNNING", text='{"type": "Upload"')
    world.job("RUNNING", completed=True)
    world.job("RUNNING", payload_id=-1)
    world.job()
    assert collect_sorted_rows(world.ask(jobs.open_jobs_with_payload)) == sort_rows(
        [
            (valid_job, 1, 1, "FAILED", 2, "Upload", 4, 2),
            (partially_valid_job, 1, None, "RUNNING", None, None, None, 0),
            (truncated_payload_job, 1, 1, "RUNNING", 1, None, None, None),
        ]
    )


def test_history_intervals_are_contiguous_and_zero_length_on_ties(world):
    job = world.job(("RUNNING", NOW))
    _ = world.job(("LOST", later(hours=1)), completed=True)
    world.state(job, "runing", NOW, created_at=None)
    world.state(job, "AVAILABLE", ago(hours=1), created_at=later(days=1))
    world.state(uid("unknown"), "RUNNING", NOW)
    columns = ["completed", "step_number", "state", "valid_from", "valid_to"]
    expected_steps = [
        (False, 1, "AVAILABLE", ago(hours=1), NOW),
        (False, 2, "runing", NOW, NOW),
        (False, 3, "RUNNING", NOW, None),
    ]
    assert (
        collect_sorted_rows(world.ask(jobs.open_job_history), *columns)
        == expected_steps
    )
    assert collect_sorted_rows(world.ask(jobs.job_state_history), *columns) == [
        *expected_steps,
        (True, 1, "LOST", later(hours=1), None),
    ]


def test_in_motion_since_resets_after_any_other_state(world):
    uninterrupted_job = world.job(
        ("SUBMITTED", ago(hours=3)), ("RUNNING", ago(hours=2)), completed=True
    )
    interrupted_job = world.job(
        ("SENT", ago(hours=3)), ("Running", ago(hours=2)), ("PENDING", ago(hours=1))
    )
    world.job("RUNNING", "CANCELLED")
    actual = index_by_key(
        world.ask(jobs.jobs_in_motion), "job_id", "state", "in_motion_since"
    )
    assert actual == {
        uninterrupted_job: ("RUNNING", ago(hours=3)),
        interrupted_job: ("PENDING", ago(hours=1)),
    }


def test_organization_activity_and_job_lookup_by_state(world):
    world.quota(1, 0)
    world.quota(3, 5)
    running_job = world.job("RUNNING", completed=True, user=None)
    waiting_job = world.job("AVAILABLE", payload_id=-1)
    job_without_quota = world.job("RUNNING", org=2)
    world.job("RUNNING", "RUNNING ")
    world.job()
    expected_activity = [
        (1, 0, 3, 1, True),
        (2, None, 1, 1, False),
        (3, 5, 0, 0, False),
    ]
    assert (
        collect_sorted_rows(world.ask(jobs.organization_activity)) == expected_activity
    )
    actual = index_by_key(
        world.ask(jobs.organization_jobs_in_state),
        "job_id",
        "state",
        "user_id",
        "completed",
    )
    assert actual == {
        running_job: ("RUNNING", None, True),
        waiting_job: ("AVAILABLE", 1, False),
    }
    filtered_df = world.ask(
        jobs.organization_jobs_in_state, organization_id=2, state="RUNNING"
    )
    assert collect_sorted_rows(filtered_df, "job_id") == [(job_without_quota,)]


def test_redeliveries_count_as_retries_but_not_as_notifications(world):
    first_failure = ("FAILED", ago(hours=2))
    second_failure = ("FAILED", ago(hours=1))
    job = world.job(
        first_failure,
        first_failure,
        second_failure,
        ("NOT_PROCESSING", NOW),
        ("LOST", later(hours=1)),
        user=None,
    )
    world.state(uid("unknown"), "FAILED", NOW)
    assert collect_sorted_rows(world.ask(jobs.state_retry_counts)) == [
        (job, "FAILED", 3, 2, ago(hours=2), ago(hours=1)),
        (job, "LOST", 1, 1, later(hours=1), later(hours=1)),
        (job, "NOT_PROCESSING", 1, 1, NOW, NOW),
    ]
    expected_notifications = [
        (job, *first_failure, 1, None, False),
        (job, *second_failure, 1, None, False),
        (job, "NOT_PROCESSING", NOW, 1, None, True),
    ]
    assert (
        collect_sorted_rows(world.ask(jobs.terminal_notifications))
        == expected_notifications
    )


def test_state_as_of_distinguishes_event_time_from_ingestion_time(world):
    stale_state_job = world.job(
        ("AVAILABLE", ago(hours=2)), ("FAILED", later(seconds=1))
    )
    unknown_state_job = world.job()
    null_created_at_job = world.job()
    for job, created_at in [
        (stale_state_job, later(seconds=1)),
        (unknown_state_job, later(seconds=1)),
        (null_created_at_job, None),
    ]:
        world.state(job, "RUNNING", NOW, created_at=created_at)
    world.job(("AVAILABLE", later(microseconds=1)))
    assert index_by_key(
        world.ask(jobs.job_state_as_of, moment=NOW),
        "job_id",
        "true_state",
        "known_state",
        "differs",
    ) == {
        stale_state_job: ("RUNNING", "AVAILABLE", True),
        unknown_state_job: ("RUNNING", None, True),
        null_created_at_job: ("RUNNING", "RUNNING", False),
    }


def test_completed_flag_audit_reports_each_finding_type(world):
    expected_findings = {
        world.job(completed=True): "no_states",
        world.job("LOST", "CANCELLED"): "flag_missing",
        world.job("CANCELLED"): "cancelled_open",
        world.job("RUNNING", completed=True): "flag_unfounded",
        world.job("FAILED", "AVAILABLE", completed=True): "reopened",
    }
    for state, completed in [
        ("CANCELLED", True),
        ("SUCCEEDED", True),
        ("RUNNING", False),
    ]:
        world.job(state, completed=completed)
    assert (
        index_by_key(world.ask(maintenance.completed_flag_audit), "job_id", "finding")
        == expected_findings
    )


def test_job_lookup_returns_each_response_status(world):
    world.quota(1)
    other_org_job = world.job("AVAILABLE", "RUNNING", org=2)
    expected_responses = {
        world.request("getJob", other_org_job.upper()): (
            "ok",
            other_org_job,
            2,
            "RUNNING",
        ),
        world.request("getJob", f" {other_org_job}", organization_id=None): (
            "bad_id",
            None,
            None,
            None,
        ),
        world.request("getJob", other_org_job, organization_id=2): (
            "no_organization",
            None,
            None,
            None,
        ),
        world.request("getJob", world.job()): ("no_job", None, None, None),
        world.request("getJob", uid("unknown")): ("no_job", None, None, None),
    }
    columns = ["status", "job_id", "organization_id", "state"]
    assert (
        index_by_key(world.ask(requests.answer_job_requests), "request_id", *columns)
        == expected_responses
    )
