"""Tests for package states and metrics derived from jobs."""

from jobflow.queries import packages, reports, requests
from tests.comparison import sort_rows, collect_sorted_rows
from tests.stores import index_by_key
from tests.world import NOW, ago, later, payload


def test_latest_recorded_job_determines_package_state(world):
    world.quota(1)
    state_mapping = {
        "NOT_PROCESSING": "UPLOADED",
        "SUCCEEDED": "READY",
        "FAILED": "PROCESSING_FAILED",
    }
    state_mapping |= {
        "LOST": "PROCESSING_FAILED",
        "CANCELLED": "UNAVAILABLE",
        "RUNNING": "UNAVAILABLE",
    }
    expected_states = {
        package: (world.job(state, package=package), state_mapping[state])
        for package, state in enumerate(state_mapping)
    }
    # An old state row with the latest or a null created_at makes its job the latest without changing the job's state.
    for package, created_at in [(0, later(hours=1)), (1, None)]:
        world.job(("RUNNING", NOW), package=package)
        world.state(
            expected_states[package][0], "AVAILABLE", ago(days=1), created_at=created_at
        )
    world.job(("SUCCEEDED", NOW), package=2, text=payload("Workflow", 2, channels=[]))
    world.job("SUCCEEDED", package=6, kind="Append")
    expected_states[7] = (
        world.job("SUCCEEDED", package=7, text='{"datasetId": "1", "channels": null}'),
        "READY",
    )
    world.job("SUCCEEDED", org=2)
    assert (
        index_by_key(
            world.ask(packages.package_status_rollup),
            "package_id",
            "job_id",
            "package_state",
        )
        == expected_states
    )

    def add_request(package: int | None, dataset: int = 1, org: int = 1) -> int:
        return world.request(
            "getPackageState",
            package_id=package,
            dataset_id=dataset,
            organization_id=org,
        )

    expected_responses = {
        add_request(package): ("ok", *response)
        for package, response in expected_states.items()
    }
    expected_responses |= dict.fromkeys(
        [add_request(6), add_request(None), add_request(1, dataset=2)],
        ("no_job", None, None),
    )
    expected_responses[add_request(1, org=2)] = ("no_organization", None, None)
    responses_df = world.ask(requests.answer_package_state_requests)
    assert (
        index_by_key(responses_df, "request_id", "status", "job_id", "package_state")
        == expected_responses
    )


def test_detects_drift_between_stored_and_derived_package_states(world):
    for package, state in enumerate(
        ["PROCESSING_FAILED", None, "READY", "READY", "READY"]
    ):
        world.package(package, state=state)
    upload_job = world.job("FAILED", kind="Upload", package=0)
    cancelled_job = world.job("CANCELLED", package=1)
    world.job("SUCCEEDED", package=2)
    world.job("FAILED", kind="Append", package=2)
    world.job("RUNNING", "Failed", package=3)
    expected_drift = [
        (1, 0, "PROCESSING_FAILED", "UPLOAD_FAILED", upload_job),
        (1, 1, None, "DELETING", cancelled_job),
    ]
    assert (
        collect_sorted_rows(world.ask(packages.package_state_drift)) == expected_drift
    )


def test_failure_streak_ends_only_on_success(world):
    final_states = [
        "FAILED",
        "CANCELLED",
        "LOST",
        "SUCCEEDED",
        "FAILED",
        "NOT_PROCESSING",
        "FAILED",
        "FAILED",
        "LOST",
    ]
    jobs = [
        world.job((state, later(hours=hour))) for hour, state in enumerate(final_states)
    ]
    for _ in range(2):
        world.job("FAILED", package=None)
    expected_streaks = [
        (jobs[0], 1, 1, 2, NOW, later(hours=2), True),
        (jobs[6], 1, 1, 3, later(hours=6), later(hours=8), False),
    ]
    assert collect_sorted_rows(
        world.ask(packages.package_failure_streaks)
    ) == sort_rows(expected_streaks)


def test_upload_volume_counts_a_shared_payload_once(world):
    world.job("NOT_PROCESSING", text=payload("Upload", 1, files=["a", "b"], size="100"))
    world.job("SUCCEEDED", payload_id=world.rows["payloads"][0]["id"])
    world.job("SUCCEEDED", text=payload("Upload", 1, files="c", size=-5))
    world.job("FAILED", text=payload("Upload", 2, files=["d"], size=7))
    assert collect_sorted_rows(world.ask(reports.dataset_upload_volume)) == [
        (1, 1, 2, 1, 2, 100)
    ]


def test_ready_latency_uses_first_workflow_success_at_or_after_upload(world):
    earlier_upload, same_time_upload, later_upload = [
        world.job(("UPLOADING", later(hours=hour)), kind="Upload")
        for hour in (-1, 0, 1)
    ]
    workflow_job = min(
        world.job(("SUCCEEDED", NOW), ("LOST", later(hours=2))) for _ in range(2)
    )
    world.job(("SUCCEEDED", ago(hours=2)))
    world.job(("SUCCEEDED", later(hours=3)), kind="Export")
    world.job(("SUCCEEDED", later(hours=3)), org=2)
    actual = index_by_key(
        world.ask(reports.upload_to_ready_latency),
        "job_id",
        "workflow_job_id",
        "ready_at",
        "latency_seconds",
    )
    assert actual == {
        earlier_upload: (workflow_job, NOW, 3600),
        same_time_upload: (workflow_job, NOW, 0),
        later_upload: (None, None, None),
    }
