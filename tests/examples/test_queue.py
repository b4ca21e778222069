"""Tests for the scheduling and watchdog queries."""

from datetime import datetime

from jobflow.queries import scheduling, watchdogs
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key
from tests.world import NOW, ago, make_name_value_entries, make_manifest, task_id, uid

NEVER = datetime(1900, 1, 1)


def test_reports_waiting_reasons_quota_usage_and_locked_packages(world):
    for org, slots in {1: 4, 2: 1, 3: 0}.items():
        world.quota(org, slots)
    for org, package in [(1, None), (2, 1), (2, 1)]:
        world.job("RUNNING", org=org, package=package)
    world.job("RUNNING", user=None)
    expected_reasons = {
        world.job("AVAILABLE", completed=True, user=None): "completed",
        world.job("AVAILABLE", user=None, payload_id=-1): "no_user",
        world.job("AVAILABLE", payload_id=-1): "no_payload",
        world.job("AVAILABLE", org=9): "no_quota",
        world.job("AVAILABLE", org=2): "quota_full",
        world.job("AVAILABLE", package=None): "package_busy",
        world.job("AVAILABLE"): "eligible",
    }
    assert (
        index_by_key(world.ask(scheduling.waiting_job_reasons), "job_id", "reason")
        == expected_reasons
    )
    expected_usage = [
        (1, 4, 1, 2, 3, 0.25, 3),
        (2, 1, 2, 1, 0, 2.0, 0),
        (3, 0, 0, 0, 0, None, 0),
    ]
    assert collect_sorted_rows(world.ask(scheduling.quota_usage)) == expected_usage
    assert collect_sorted_rows(world.ask(scheduling.busy_packages)) == [
        (1, None, 1, 1),
        (2, 1, 2, 1),
    ]


def test_ranks_jobs_by_last_submission_then_quota_utilization_then_age(world):
    world.quota(1, 2)
    world.quota(2, 2)
    world.job(
        ("SUBMITTED", ago(hours=1)),
        ("RUNNING", NOW),
        package=9,
        submitted_at=ago(hours=5),
    )
    recent_user_job = world.job(("AVAILABLE", ago(days=3)))
    busy_org_job = world.job(("AVAILABLE", ago(days=2)), user=2)
    newer_job, older_job = [
        world.job(("AVAILABLE", ago(hours=hours)), org=2) for hours in (1, 2)
    ]
    assert collect_sorted_rows(
        world.ask(scheduling.ranked_eligible_jobs),
        "queue_rank",
        "job_id",
        "last_submitted",
        "used_share",
    ) == [
        (1, older_job, NEVER, 0),
        (2, newer_job, NEVER, 0),
        (3, busy_org_job, NEVER, 0.5),
        (4, recent_user_job, ago(hours=5), 0.5),
    ]
    expected_submissions = [
        (1, 1, ago(hours=5), ago(hours=1)),
        (1, 2, NEVER, None),
        (2, 1, NEVER, None),
    ]
    assert (
        collect_sorted_rows(world.ask(scheduling.user_last_submission))
        == expected_submissions
    )


def test_backlog_estimates_identify_quota_or_package_bottleneck(world):
    for org, slots, package_ids in [(1, 2, range(5)), (2, 9, [1, 1, 1]), (3, 0, [1])]:
        world.quota(org, slots)
        for package in package_ids:
            world.job("AVAILABLE", org=org, package=package)
    world.job(("SUBMITTED", ago(minutes=1)), ("FAILED", NOW), completed=True)
    expected_estimates = [
        (1, 5, "quota", 3, 60, 180),
        (2, 3, "package", 3, None, None),
        (3, 1, "quota", None, None, None),
    ]
    assert (
        collect_sorted_rows(world.ask(scheduling.backlog_drain_estimates))
        == expected_estimates
    )


def test_cluster_capacity_counts_duplicate_tasks_once(world):
    for status in ("RUNNING", "RUNNING", "STOPPED"):
        world.task(uid(1), status)
    for arn in ("foreign-1", "foreign-2", None):
        world.task(uid(1), "RUNNING", task_arn=arn, started_by="someone")
    world.task(uid(1), "running", cluster_arn="idle")
    world.task(uid(1), "RUNNING", cluster_arn=None)
    assert collect_sorted_rows(world.ask(scheduling.cluster_capacity, max_tasks=2)) == [
        ("cluster-1", 3, 1, 0),
        ("idle", 0, 0, 2),
    ]


def test_stuck_job_report_counts_attempts_up_to_cutoff(world):
    upload_attempt = ("UPLOADING", ago(hours=1))
    state_at_cutoff = ("AVAILABLE", ago(minutes=30))
    expected_stuck_jobs = {
        world.job(*[upload_attempt] * 10, ("UPLOADING", NOW)): (
            10,
            ago(hours=1),
            False,
        ),
        world.job(*[upload_attempt] * 11, completed=True): (11, ago(hours=1), True),
        world.job(
            ("AVAILABLE", ago(days=1)), ("LOST", ago(hours=2)), state_at_cutoff
        ): (2, ago(days=1), False),
    }
    world.job(state_at_cutoff, ("RUNNING", ago(minutes=29)))
    world.job(("CANCELLED", ago(days=1)))
    assert (
        index_by_key(
            world.ask(watchdogs.stuck_job_report),
            "job_id",
            "tries",
            "first_sent_at",
            "exhausted",
        )
        == expected_stuck_jobs
    )


def test_job_task_reconciliation_reports_each_finding_type(world):
    expected_findings = {
        uid("unknown"): (1, "unknown_job"),
        world.job(): (1, "unknown_job"),
        world.job("FAILED"): (1, "not_in_motion"),
        world.job("SENT"): (0, "no_task"),
        world.job("RUNNING", task_id=task_id("0")): (2, "several_tasks"),
        world.job("RUNNING"): (1, "other_task"),
        world.job("PENDING", task_id=task_id("0")): (1, "matched"),
    }
    for job, (n_live_tasks, _) in expected_findings.items():
        world.task(job, "STOPPED")
        for task_index in [*range(n_live_tasks)] * 2:
            world.task(job.upper(), "RUNNING", task_arn=str(task_index))
    assert (
        index_by_key(
            world.ask(watchdogs.job_task_reconciliation),
            "job_id",
            "live_tasks",
            "finding",
        )
        == expected_findings
    )


def test_unidentified_tasks_reports_each_problem_type(world):
    ambiguous_overrides = {
        "container_overrides": [
            {
                "environment": make_name_value_entries(
                    ("IMPORT_ID", uid(1)), ("IMPORT_ID", uid(2))
                )
            }
        ]
    }
    world.task(uid(1), task_arn="a", cluster_arn=None)
    world.task(uid(1), task_arn="b", created_at=None)
    world.task("nonsense", task_arn="c")
    world.task("nonsense", task_arn="c")
    world.task(uid(1), task_arn="d", overrides=ambiguous_overrides)
    world.task("nonsense", task_arn="foreign", started_by=None)
    world.task(uid(1), task_arn="sound")
    expected_problems = [
        ("a", "no_arn", 1),
        ("b", "no_creation_time", 1),
        ("c", "no_job_id", 2),
        ("d", "ambiguous_ids", 1),
    ]
    assert (
        collect_sorted_rows(
            world.ask(watchdogs.unidentified_tasks), "task_arn", "problem", "listings"
        )
        == expected_problems
    )


def test_upload_queue_audit_classifies_messages(world):
    uploading_job = world.job("UPLOADING")
    failed_job = world.job("UPLOADING", "FAILED")
    stateless_job = world.job()
    # The first body is deliberately truncated.
    bodies = [
        make_manifest(uploading_job)[:-1],
        make_manifest(stateless_job),
        make_manifest(failed_job),
        make_manifest(uploading_job.upper()),
        make_manifest(uploading_job),
    ]
    for index, body in enumerate(bodies):
        world.add("upload_queue", message_id=str(index), sent_at=NOW, body=body)
    assert collect_sorted_rows(world.ask(watchdogs.upload_queue_audit)) == [
        ("0", None, "unreadable"),
        ("1", stateless_job, "unknown_job"),
        ("2", failed_job, "obsolete"),
        ("3", uploading_job, "needed"),
        ("4", uploading_job, "repeat"),
    ]
