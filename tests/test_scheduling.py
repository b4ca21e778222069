"""Tests for job scheduling order and the writes made on dispatch."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from jobflow.operators import contests, eligibility, fair_share
from jobflow.plans import dispatch, events
from jobflow.queries.common import read
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, parse_json_rows, get_state_histories, stopped
from tests.world import (
    NOW,
    InputTablesBuilder,
    ago,
    later,
    make_manifest,
    payload,
    task_id,
    uid,
)


def collect_picks(
    world: InputTablesBuilder, *columns: str, capacity: int = 1000, session=None
) -> list[tuple]:
    tables = read(session or world.spark, world.folder(), *dispatch.SCHEDULER_TABLES)
    picks = fair_share.pick_round_robin(
        eligibility.get_eligible_jobs(*tables), *tables[:2], capacity
    )
    return [row[1:] for row in collect_sorted_rows(picks, "pick_number", *columns)]


def test_organizations_and_users_are_scheduled_round_robin(world):
    for org in (1, 2, 3):
        world.quota(org)
        for package, user in enumerate((1, 1, 2, 2)):
            world.job("AVAILABLE", org=org, user=user, package=package)
    expected_round = [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (3, 2)]
    assert collect_picks(world, "organization_id", "user_id") == expected_round * 2


def test_remaining_capacity_goes_to_organizations_under_quota(world):
    for org, slots in {1: 2, 2: 2, 3: 5}.items():
        world.quota(org, slots)
        for package in range(7):
            world.job("AVAILABLE", org=org, package=package)
    assert [org for (org,) in collect_picks(world, "organization_id")] == [
        1,
        2,
        3,
        1,
        2,
        3,
        3,
        3,
        3,
    ]


def test_package_locks_are_scoped_to_the_organization(world):
    world.quota(1)
    world.quota(2)
    first_job, _, other_org_job = [world.job("AVAILABLE", org=org) for org in (1, 1, 2)]
    world.job("RUNNING", package=None)
    world.job("AVAILABLE", package=None)
    # The second organization has zero quota usage, so it is scheduled first.
    assert collect_picks(world, "job_id") == [(other_org_job,), (first_job,)]


def generate_contended_workload(
    world: InputTablesBuilder, seed: int
) -> tuple[list[tuple], dict, dict]:
    """Generate organizations with high package contention; return queued jobs, quotas and last submission times."""
    choice = random.Random(seed).choice
    queued_jobs, quotas, last_submitted = [], {}, {}
    for org in range(30):
        quotas[org] = choice([1, 3, 6, 12, 40])
        world.quota(org, quotas[org])
        for user in range(choice([2, 3, 5])):
            last_submitted[org, user] = choice(
                [datetime.min, ago(hours=1), ago(hours=2)]
            )
            if last_submitted[org, user] > datetime.min:
                overrides = {
                    "completed": True,
                    "submitted_at": last_submitted[org, user],
                }
                world.job(
                    ("SUBMITTED", last_submitted[org, user]),
                    org=org,
                    user=user,
                    **overrides,
                )
            for _ in range(choice([1, 4, 9])):
                available_at = ago(minutes=choice(range(6)))
                package = choice([None, *range(11)])
                job = world.job(
                    ("AVAILABLE", available_at), org=org, user=user, package=package
                )
                queued_jobs.append((org, user, package, available_at, job))
    return queued_jobs, quotas, last_submitted


def reference_picks(
    queued_jobs: list[tuple], quotas: dict, last_submitted: dict, takes_turns: bool
) -> list[tuple]:
    picks, used_slots = [], Counter()
    while queued_jobs:
        org, user, package, _, job = min(
            queued_jobs,
            key=lambda row: (
                last_submitted[row[:2]],
                used_slots[row[0]] / quotas[row[0]],
                *row[3:],
            ),
        )
        picks.append((job,))
        used_slots[org] += 1
        if takes_turns:
            last_submitted[org, user] = later(seconds=len(picks))
        queued_jobs = [
            row
            for row in queued_jobs
            if used_slots[row[0]] < quotas[row[0]]
            and (row[0], row[2]) != (org, package)
        ]
    return picks


@pytest.mark.parametrize(
    ("seed", "capacity", "strained"),
    [(1, 1000, False), (2, 70, False), (3, 1000, True)],
)
def test_round_robin_matches_sequential_reference(
    world, strained_spark, seed, capacity, strained
):
    expected = reference_picks(
        *generate_contended_workload(world, seed), takes_turns=True
    )[:capacity]
    assert (
        collect_picks(
            world,
            "job_id",
            capacity=capacity,
            session=strained_spark if strained else None,
        )
        == expected
    )


def test_two_users_contending_for_the_same_packages_alternate(world):
    world.quota(1, 5000)
    user_queues = [
        [world.job("AVAILABLE", user=user, package=package) for package in range(2000)]
        for user in (0, 1)
    ]
    assert collect_picks(world, "job_id", capacity=5000) == [
        (user_queues[package % 2][package],) for package in range(2000)
    ]


def test_resolves_lock_contention_among_250k_claims(spark):
    claims = spark.range(250_000).selectExpr(
        "cast(id as string) as job_id",
        "1 as organization_id",
        "id % 5 as user_id",
        "cast(id div 5 as string) as package_lock",
        "timestamp_seconds(id) as available_at",
        "cast(null as timestamp) as last_submitted",
        "100000L as free_slots",
    )
    winning_claims = contests.select_winning_claims(claims, 250_000).selectExpr(
        "cast(package_lock as int)", "user_id", "turn"
    )
    assert collect_sorted_rows(winning_claims) == [
        (package, package % 5, package // 5 + 1) for package in range(50_000)
    ]


def test_contended_package_does_not_block_later_jobs_under_a_small_quota(world):
    world.quota(1, 2)
    first_job, *_ = [world.job("AVAILABLE", user=user, package=1) for user in range(50)]
    uncontended_job, *_ = [
        world.job("AVAILABLE", user=user, package=user) for user in range(49, 100)
    ]
    assert collect_picks(world, "job_id") == [(first_job,), (uncontended_job,)]


def test_fixed_order_admission_matches_sequential_reference(world):
    expected = reference_picks(
        *generate_contended_workload(world, seed=4), takes_turns=False
    )
    candidates = eligibility.get_candidate_jobs(
        *read(world.spark, world.folder(), *dispatch.SCHEDULER_TABLES)
    )
    picks = collect_sorted_rows(
        fair_share.pick_in_fixed_order(candidates), "pick_number", "job_id"
    )
    assert [(job,) for _, job in picks] == expected


def test_dispatch_writes_exactly_once_across_a_restart(world):
    world.quota(1)
    world.quota(2)
    world.task(uid("finished"))
    export_payload = payload("Export", 1, files=["é"])
    runnable_job = world.job("AVAILABLE", text=export_payload)
    unsupported_job = world.job("AVAILABLE", kind="Upload", package=2)
    over_capacity_job = world.job("AVAILABLE", package=3)
    store = world.store()
    with stopped(store, published=True):
        dispatch.schedule_and_dispatch(store, NOW, max_tasks=2)
    picks = dispatch.schedule_and_dispatch(store, NOW, max_tasks=2)

    assert index_by_key(picks, "job_id", "new_state") == {
        runnable_job: "SUBMITTED",
        unsupported_job: "FAILED",
    }
    assert get_state_histories(store) == {
        runnable_job: ["AVAILABLE", "SUBMITTED"],
        unsupported_job: ["AVAILABLE", "SUBMITTED", "FAILED"],
        over_capacity_job: ["AVAILABLE"],
    }
    assert collect_sorted_rows(store.read("jobs").filter("completed"), "id") == [
        (unsupported_job,)
    ]
    submitted_at_by_org = index_by_key(
        store.read("organization_quota"), "organization_id", "submitted_at"
    )
    assert submitted_at_by_org == {1: later(microseconds=1), 2: None}
    expected_manifest = {
        "type": "Export",
        "importId": runnable_job,
        "organizationId": 1,
        "content": json.loads(export_payload),
    }
    assert parse_json_rows(store.read(dispatch.DISPATCHED_MANIFESTS)) == [
        expected_manifest
    ]
    assert parse_json_rows(
        store.tables().find_documents(dispatch.DISPATCHED_MANIFESTS, runnable_job)
    ) == [expected_manifest]
    # The first submitted job is not in the task listing yet, but it still occupies a slot.
    assert dispatch.schedule_and_dispatch(
        store, later(seconds=10), max_tasks=1
    ).isEmpty()


def test_submit_next_job_preserves_round_robin_order_across_calls(world):
    world.quota()
    first_job, second_job, other_user_job = [
        world.job("AVAILABLE", user=user, package=n) for n, user in enumerate((1, 1, 2))
    ]
    store = world.store()
    picks = [
        collect_sorted_rows(dispatch.submit_next_job(store, later(seconds=n)), "job_id")
        for n in range(2)
    ]
    assert picks == [[(first_job,)], [(other_user_job,)]]
    assert get_state_histories(store)[first_job] == ["AVAILABLE", "SUBMITTED"]
    assert get_state_histories(store)[second_job] == ["AVAILABLE"]


def test_each_submission_is_launched_once_on_the_least_loaded_cluster(world):
    world.task(uid("other"), "RUNNING", cluster_arn="busy")
    world.task(uid("finished"), cluster_arn="idle")
    jobs = [world.job("AVAILABLE", "SUBMITTED") for _ in range(4)]
    # The first launch is confirmed, the second fails, and the third job is requeued and resubmitted.
    world.event(jobs[0], state="SUBMITTED", sent_at=later(seconds=1), task_id=task_id())
    world.event(jobs[1], "TaskCreationFailed", sent_at=later(seconds=1))
    world.event(jobs[2], state="AVAILABLE", sent_at=later(seconds=1))
    for _ in range(2):
        world.event(jobs[2], state="SUBMITTED", sent_at=later(seconds=2))
    store = world.store()

    def launch_jobs(run_time: datetime) -> dict:
        return index_by_key(
            dispatch.request_launches(store, run_time, "bucket", max_tasks=2),
            "job_id",
            "cluster_arn",
        )

    assert launch_jobs(NOW) == dict(zip(jobs, ["idle", "busy", "idle", None]))
    assert launch_jobs(later(seconds=10)) == {jobs[3]: None}
    events.apply_job_events(store, store.read("job_events"), later(seconds=15))
    assert launch_jobs(later(seconds=20)) == {jobs[3]: "busy", jobs[2]: "idle"}
    assert store.read(dispatch.LAUNCH_REQUESTS).count() == 5


def test_launch_request_includes_manifest_and_jobs_without_one_fail(world):
    world.task(uid("finished"))
    runnable_job = world.job("SUBMITTED")
    no_manifest_jobs = [
        world.job("SUBMITTED", kind="Upload"),
        world.job("SUBMITTED", payload_id=-1),
    ]
    already_launched_job = world.job("SUBMITTED", "SUBMITTED", task_id=task_id())
    store = world.store()
    launches_df = dispatch.request_launches(store, NOW, "bucket")
    assert index_by_key(launches_df, "job_id", "outcome") == {
        runnable_job: "requested"
    } | dict.fromkeys(no_manifest_jobs, "no_manifest")
    ((uri, manifest_json),) = collect_sorted_rows(
        store.read(dispatch.LAUNCH_REQUESTS), "manifest_uri", "manifest"
    )
    assert (uri, json.loads(manifest_json)) == (
        f"s3://bucket/jobs/{runnable_job}/manifest.json",
        json.loads(make_manifest(runnable_job)),
    )
    latest_states = {
        job: history[-1] for job, history in get_state_histories(store).items()
    }
    assert latest_states == {
        runnable_job: "SUBMITTED",
        already_launched_job: "SUBMITTED",
    } | dict.fromkeys(no_manifest_jobs, "FAILED")
