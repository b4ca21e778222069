"""Tests that compare estimates and probabilities with exact values computed row by row."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from jobflow import states
from jobflow.queries import reports
from tests.comparison import collect_sorted_rows
from tests.world import NOW, InputTablesBuilder, ago, later


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory) -> InputTablesBuilder:
    """Build enough jobs to force the sketches to approximate, with null users, missing states and negative waits."""
    builder = InputTablesBuilder(spark, tmp_path_factory.mktemp("crowd"))
    rng = random.Random(3)
    for _ in range(30_000):
        queued_at = ago(
            days=rng.choice([1, 1, 2, 3, 8, 9, 20]), seconds=rng.randrange(80_000)
        )
        wait = timedelta(seconds=rng.lognormvariate(4, 1.5) - 5)
        history = [("AVAILABLE", queued_at), ("SUBMITTED", queued_at + wait)][
            : rng.choice([1, 2, 2, 2])
        ]
        user_id = rng.choice([None, rng.randrange(9000)])
        builder.job(*history, org=rng.choice([1, 1, rng.randrange(3000)]), user=user_id)
    return builder


def test_wait_percentile_rank_error_is_within_half_a_percent(crowd):
    sent_times = {
        (row["job_id"], row["state"]): row["sent_at"] for row in crowd.rows["job_state"]
    }
    waits_by_org = defaultdict(list)
    for job in crowd.rows["jobs"]:
        wait = (
            sent_times.get((job["id"], "SUBMITTED"), datetime.min)
            - sent_times[job["id"], "AVAILABLE"]
        )
        if wait >= timedelta(0):
            waits_by_org[job["organization_id"]].append(wait.total_seconds())
    estimates = collect_sorted_rows(crowd.ask(reports.queue_wait_percentiles))
    assert {row[:2] for row in estimates} == {
        (org_id, len(waits)) for org_id, waits in waits_by_org.items()
    }
    for org_id, count, *values in estimates:
        waits = sorted(waits_by_org[org_id])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count + 1)
            assert (
                waits[max(min_rank, 1) - 1] <= value <= waits[min(max_rank, count) - 1]
            )


def test_distinct_counts_are_within_five_percent(crowd):
    user_by_job = {job["id"]: job["user_id"] for job in crowd.rows["jobs"]}
    jobs_by_day = defaultdict(list)
    for row in crowd.rows["job_state"]:
        jobs_by_day[row["sent_at"].date()].append(row["job_id"])
    estimates = collect_sorted_rows(crowd.ask(reports.distinct_activity_estimates))
    assert {row[:2] for row in estimates} == {
        (day, len(jobs)) for day, jobs in jobs_by_day.items()
    }
    for day, _, *approx_counts in estimates:
        exact_counts = []
        for window_days in (1, 7):
            jobs = {
                job
                for offset in range(window_days)
                for job in jobs_by_day.get(day - timedelta(offset), [])
            }
            exact_counts += [
                len(jobs),
                len({user_by_job[job] for job in jobs} - {None}),
            ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_noisy_jobs_have_at_least_two_percent_of_daily_rows(
    spark, odd_world, odd_folder
):
    job_counts = Counter(
        (row["sent_at"].date(), row["job_id"]) for row in odd_world.rows["job_state"]
    )
    daily_counts = Counter(day for day, _ in job_counts.elements())
    expected = [
        (day, job_id, daily_counts[day], count)
        for (day, job_id), count in job_counts.items()
        if count * 50 >= daily_counts[day]
    ]
    assert collect_sorted_rows(reports.noisy_jobs(spark, odd_folder)) == sorted(
        expected
    )


def test_outcome_probabilities_match_iterated_markov_chain(
    strained_spark, odd_world, odd_folder
):
    histories = defaultdict(list)
    transition_counts = defaultdict(Counter)
    log = sorted(
        odd_world.rows["job_state"],
        key=lambda r: (r["sent_at"], r["created_at"] or datetime.min, r["id"]),
    )
    for row in log:
        if row["state"] in states.ALL and not set(histories[row["job_id"]]) & set(
            states.ENDED
        ):
            histories[row["job_id"]].append(row["state"])
    for source, target in (
        pair
        for history in histories.values()
        for pair in pairwise(history)
        if pair[0] != pair[1]
    ):
        transition_counts[source][target] += 1

    expected = {}
    for start_state in list(transition_counts):
        distribution = Counter({start_state: 1.0})
        for _ in range(500):
            for state, targets in transition_counts.items():
                probability = distribution.pop(state, 0)
                distribution.update(
                    {
                        target: probability * count / targets.total()
                        for target, count in targets.items()
                    }
                )
        expected |= {
            (start_state, end_state): distribution[end_state]
            for end_state in states.ENDED
        }
    actual = collect_sorted_rows(
        reports.state_outcome_probabilities(strained_spark, odd_folder)
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_state_cycle_without_exit_has_no_outcome(world):
    world.job("AVAILABLE", "PENDING", "RUNNING", "PENDING")
    world.job(
        "AVAILABLE",
        ("FAILED", NOW),
        ("RUNNING", later(hours=1)),
        ("SUCCEEDED", later(hours=2)),
    )
    probabilities = [
        row
        for row in collect_sorted_rows(world.ask(reports.state_outcome_probabilities))
        if row[2]
    ]
    assert probabilities == [("AVAILABLE", "FAILED", 0.5)]
