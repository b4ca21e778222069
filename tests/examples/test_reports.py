"""Tests for the duration, utilization and fairness reports."""

import pytest

from jobflow.queries import reports
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key
from tests.world import NOW, ago, later, payload, uid

YESTERDAY = ago(days=1).date()
DAY_BEFORE = ago(days=2).date()


def build_state_history(**offsets_by_state: int) -> list[tuple]:
    return [
        (state, later(seconds=seconds)) for state, seconds in offsets_by_state.items()
    ]


def test_phase_durations_use_first_attempt_and_are_non_negative(world):
    first_attempt = build_state_history(
        AVAILABLE=0, SUBMITTED=1, RUNNING=3, CANCELLED=7
    )
    requeued_job = world.job(
        *first_attempt, *build_state_history(AVAILABLE=8, SUCCEEDED=9)
    )
    out_of_order_job = world.job(*build_state_history(RUNNING=0, SUBMITTED=1, LOST=2))
    duration_columns = [
        "wait_seconds",
        "startup_seconds",
        "run_seconds",
        "total_seconds",
    ]
    actual = index_by_key(
        world.ask(reports.job_phase_durations), "job_id", *duration_columns
    )
    assert actual == {requeued_job: (1, 2, 4, 7), out_of_order_job: (None, None, 2, 2)}


def test_transition_matrix_includes_self_transitions_and_unknown_jobs(world):
    world.job(
        *build_state_history(SENT=0, RUNNING=1),
        *build_state_history(RUNNING=1, SENT=2),
        *build_state_history(RUNNING=4)
    )
    for step in build_state_history(SENT=0, RUNNING=6):
        world.state(uid("unknown"), *step)
    expected_matrix = [
        ("RUNNING", "RUNNING", 1, 1, 0, 0),
        ("RUNNING", "SENT", 1, 1, 1, 1),
        ("SENT", "RUNNING", 3, 2, 3, 6),
    ]
    assert (
        collect_sorted_rows(world.ask(reports.state_transition_matrix))
        == expected_matrix
    )


def test_daily_state_snapshot_counts_jobs_at_midnight(world):
    world.job(("AVAILABLE", ago(days=2)))
    world.job(("RUNNING", ago(hours=25)), ("FAILED", ago(days=1)))
    world.job(("UPLOADING", ago(hours=2)), ("AVAILABLE", ago(hours=1)), completed=True)
    expected_counts = [
        (DAY_BEFORE, 1, "AVAILABLE", 1),
        (DAY_BEFORE, 1, "RUNNING", 1),
        (YESTERDAY, 1, "AVAILABLE", 2),
    ]
    assert collect_sorted_rows(world.ask(reports.daily_state_census)) == expected_counts


def test_reports_late_null_timestamp_and_out_of_order_rows(world):
    job = world.job()
    for created_at in (None, later(seconds=60), later(seconds=61)):
        world.state(job, "SENT", NOW, created_at=created_at)
    world.state(job, "RUNNING", later(seconds=70), created_at=later(seconds=60))
    expected_report = [
        (NOW.date(), "RUNNING", 1, 0, 0, 0, -10),
        (NOW.date(), "SENT", 3, 1, 1, 1, 61),
    ]
    assert collect_sorted_rows(world.ask(reports.late_state_report)) == expected_report


def test_reports_peak_concurrency_exclusivity_violations_and_slot_usage(world):
    world.quota(1, 1)
    world.job(
        ("SUBMITTED", ago(hours=25)),
        ("RUNNING", ago(hours=23)),
        ("FAILED", ago(hours=21)),
    )
    world.job(("SENT", ago(hours=22)), ("SENT", ago(hours=22)), ("LOST", ago(hours=20)))
    world.job(("RUNNING", ago(hours=20)), ("SUCCEEDED", ago(hours=19)))
    for _ in range(2):
        world.job(
            ("PENDING", ago(hours=1)), ("FAILED", later(hours=1)), org=2, package=None
        )
    world.job(("RUNNING", NOW), org=3)
    expected_peaks = [(1, 2, ago(hours=22), 1, 3600), (2, 2, ago(hours=1), None, None)]
    assert (
        collect_sorted_rows(world.ask(reports.organization_peak_concurrency))
        == expected_peaks
    )
    assert collect_sorted_rows(world.ask(reports.package_exclusivity_violations)) == [
        (1, 1, ago(hours=22), 2, 3600)
    ]
    expected_usage = [
        (1, DAY_BEFORE, 3600, 1),
        (1, YESTERDAY, 6 * 3600, 3),
        (2, YESTERDAY, 2 * 3600, 2),
    ]
    assert collect_sorted_rows(world.ask(reports.daily_slot_usage)) == expected_usage


def test_reports_queue_order_violations_and_user_fairness(world):
    unsubmitted_job = world.job(*build_state_history(AVAILABLE=0))
    delayed_job = world.job(*build_state_history(AVAILABLE=1, SUBMITTED=9))
    world.job(*build_state_history(AVAILABLE=1, SUBMITTED=3))
    world.job(*build_state_history(AVAILABLE=2, SUBMITTED=5))
    world.job(*build_state_history(AVAILABLE=1, SUBMITTED=1), user=2)
    world.job(*build_state_history(AVAILABLE=0), user=None)
    world.job(*build_state_history(AVAILABLE=0), org=2)
    expected_violations = {
        unsubmitted_job: later(seconds=3),
        delayed_job: later(seconds=5),
    }
    assert (
        index_by_key(
            world.ask(reports.queue_order_violations), "job_id", "first_passed_at"
        )
        == expected_violations
    )
    expected_fairness = [(1, 2, 5, 4, 0.75, pytest.approx(0.98)), (2, 1, 1, 0, 0, None)]
    assert (
        collect_sorted_rows(world.ask(reports.user_service_fairness))
        == expected_fairness
    )


def test_outcome_rollup_aggregates_each_grouping_level(world):
    for state, file_type in [("SUCCEEDED", "CSV"), ("LOST", "CSV"), ("CANCELLED", 7)]:
        world.job(state, text=payload("Export", fileType=file_type))
    world.job("RUNNING", kind="Upload")
    world.job("FAILED", text="{}")
    assert collect_sorted_rows(world.ask(reports.job_outcome_rollup)) == [
        (0, None, None, 4, 1, 1, 1, 0.5),
        (1, "Export", None, 3, 1, 1, 1, 0.5),
        (1, "Upload", None, 1, 0, 0, 0, None),
        (2, "Export", "(none)", 1, 0, 0, 1, None),
        (2, "Export", "CSV", 2, 1, 1, 0, 0.5),
        (2, "Upload", "(none)", 1, 0, 0, 0, None),
    ]
