"""Tests that streaming jobs produce the same final result regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from operator import methodcaller

import pytest

from jobflow import Store, commands
from jobflow.queries.catalog import get_reference_sql
from jobflow.sources.feeds import read_feed, replay_table
from jobflow.streaming import aggregates, bursts, counts, timeouts
from jobflow.streaming.runner import StreamRun
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.stores import stopped
from tests.world import NOW, ago, later, payload, uid

table_reader = partial(methodcaller, "read")

# Maps the reference query for each expected result to (input feed, streaming job, output reader).
JOBS = {
    "failure_alarm_stream": (
        "log_lines",
        aggregates.watch_alarms,
        table_reader(aggregates.ALARMS),
    ),
    "current_state_stream": (
        "job_state",
        aggregates.track_current_states,
        table_reader(aggregates.CURRENT_STATES),
    ),
    "dedupe_status_stream": (
        "status_messages",
        aggregates.deduplicate_messages,
        table_reader(aggregates.DISTINCT_MESSAGES),
    ),
    "task_runtime_stream": (
        "status_messages",
        aggregates.track_task_runtimes,
        table_reader(aggregates.TASK_RUNTIMES),
    ),
    "in_motion_counts_stream": (
        "job_state",
        counts.track_load,
        table_reader(counts.LOAD_COUNTS),
    ),
    "failure_rate_stream": (
        "job_state",
        counts.track_failure_rates,
        counts.failure_rates,
    ),
    "job_timeout_stream": (
        "job_state",
        partial(timeouts.watch_timeouts, until=NOW),
        timeouts.alerts,
    ),
    "submission_bursts_stream": (
        "api_requests",
        bursts.track_bursts,
        table_reader(bursts.BURSTS),
    ),
}


def follow(
    job, store: Store, feed: str, folder: str, interval: timedelta | None = None
) -> None:
    job(
        StreamRun(store, f"{store.root}/checkpoint", interval),
        read_feed(store.spark, folder, feed, files_per_batch=1),
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_with_out_of_order_input_and_restarts(
    world, odd_world, odd_folder, name
):
    feed, job, read_output = JOBS[name]
    rows = random.Random(0).sample(odd_world.rows[feed], len(odd_world.rows[feed]))
    feed_dir = world.feed(feed, rows[0::3], rows[1::3], rows[2::3])
    store = Store(world.spark, str(world.root / "store"), odd_folder)
    with stopped(store, at_change=2):
        follow(job, store, feed, feed_dir)
    with stopped(store, published=True):
        follow(job, store, feed, feed_dir)
    follow(job, store, feed, feed_dir)
    assert_matches_sql(read_output(store), get_reference_sql(name), odd_folder)


def test_timeout_alert_fires_as_event_time_advances_and_late_row_retracts_it(world):
    inactive_job = world.job(("UPLOADING", ago(hours=2)))
    world.job(("AVAILABLE", ago(hours=1)))
    world.state(inactive_job, "NOT_PROCESSING", ago(minutes=90))
    store, alerts_per_run = world.store(), []
    for row in world.rows["job_state"]:
        follow(
            timeouts.watch_timeouts, store, "job_state", world.feed("job_state", [row])
        )
        alerts_per_run.append(
            collect_sorted_rows(timeouts.alerts(store), "job_id", "deadline")
        )
    assert alerts_per_run == [[], [(inactive_job, ago(minutes=90))], []]


def test_idle_feed_raises_alerts_based_on_run_time(world):
    inactive_job = world.job(("UPLOADING", ago(minutes=10)))
    store = world.store()
    feed_dir = world.feed("job_state", world.rows["job_state"])
    alerts_per_run = []
    for run_time in (NOW, later(minutes=20)):
        commands.run_stream(
            world.spark,
            "timeouts",
            store.root,
            feed_dir,
            f"{store.root}/checkpoint",
            run_time,
        )
        alerts_per_run.append(collect_sorted_rows(timeouts.alerts(store), "job_id"))
    assert alerts_per_run == [[], [(inactive_job,)]]


@pytest.mark.alone
def test_continuous_run_raises_alerts_while_feed_is_idle(world):
    inactive_job = world.job(("UPLOADING", NOW))
    store = world.store()
    feed_dir = world.feed("job_state", world.rows["job_state"])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            follow,
            timeouts.watch_timeouts,
            store,
            "job_state",
            feed_dir,
            timedelta(seconds=0.2),
        )
        deadline = time.monotonic() + 60
        while (
            store.tables().version < 2
            and time.monotonic() < deadline
            and not future.done()
        ):
            time.sleep(0.1)
        for query in world.spark.streams.active:
            query.stop()
        future.result()
    assert collect_sorted_rows(timeouts.alerts(store), "job_id") == [(inactive_job,)]


def test_single_row_batch_writes_only_changed_alerts_and_bursts(world):
    job_id = world.job()
    for hours in range(10):
        world.state(job_id, "UPLOADING", later(hours=hours))
        world.request("create", uid(hours), payload(), received_at=later(hours=hours))
    for streaming_job, feed, output_table, changed_count in [
        (timeouts.watch_timeouts, "job_state", timeouts.SILENCES, 2),
        (bursts.track_bursts, "api_requests", bursts.BURSTS, 1),
    ]:
        store = world.store()
        follow(
            streaming_job,
            store,
            feed,
            world.feed(feed, world.rows[feed][:-1], world.rows[feed][-1:]),
        )
        version_counts_df = (
            store.tables()
            .read(output_table, with_version=True)
            .groupBy("_version")
            .count()
        )
        assert collect_sorted_rows(version_counts_df) == [
            (1, 10 - changed_count),
            (2, changed_count),
        ]


def test_far_future_timestamp_does_not_time_out_other_jobs(world):
    world.job(("RUNNING", datetime(3000, 1, 1)))
    world.job(("AVAILABLE", datetime(9000, 1, 1)))
    store = world.store()
    follow(
        timeouts.watch_timeouts,
        store,
        "job_state",
        world.feed("job_state", world.rows["job_state"]),
    )
    assert collect_sorted_rows(timeouts.alerts(store)) == []


def test_late_arriving_job_does_not_decrement_uncounted_state(world):
    world.job("AVAILABLE", "RUNNING")
    jobs_df = world.store().read("jobs")
    store = world.store()
    for known_jobs_df, row in zip([jobs_df.limit(0), jobs_df], world.rows["job_state"]):
        with store.change() as txn:
            txn.replace("jobs", known_jobs_df)
        follow(counts.track_load, store, "job_state", world.feed("job_state", [row]))
    assert collect_sorted_rows(
        store.read(counts.LOAD_COUNTS), "in_motion_jobs", "waiting_jobs"
    ) == [(1, 0)]


def test_late_request_merges_two_bursts(world):
    for minutes, job_name in [(0, "a"), (20, "a"), (10, "b")]:
        world.request(
            "create", uid(job_name), payload(), received_at=later(minutes=minutes)
        )
    *on_time_requests, late_request = world.rows["api_requests"]
    store = world.store()
    follow(
        bursts.track_bursts,
        store,
        "api_requests",
        world.feed("api_requests", on_time_requests),
    )
    assert store.read(bursts.BURSTS).count() == 2
    follow(
        bursts.track_bursts,
        store,
        "api_requests",
        world.feed("api_requests", [late_request]),
    )
    assert collect_sorted_rows(store.read(bursts.BURSTS)) == [
        (1, 1, NOW, later(minutes=20), 3, 2)
    ]


@pytest.mark.alone
def test_continuous_run_processes_files_as_they_arrive(world):
    world.log("Scheduler completed without processing all events")
    store = world.store()
    feed_dir = world.feed("log_lines", world.rows["log_lines"])

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 60
        while (
            store.tables().version < version
            and time.monotonic() < deadline
            and not future.done()
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            follow,
            aggregates.watch_alarms,
            store,
            "log_lines",
            feed_dir,
            timedelta(seconds=0.2),
        )
        wait_for_version(version=1)
        world.feed("log_lines", world.rows["log_lines"])
        wait_for_version(version=2)
        for query in world.spark.streams.active:
            query.processAllAvailable()
            query.stop()
        future.result()
    assert collect_sorted_rows(store.read(aggregates.ALARMS)) == [
        ("scheduler_exit", NOW, later(minutes=1), 2)
    ]


@pytest.mark.parametrize("batches", [1, 3])
def test_replay_delivers_each_row_exactly_once_in_requested_number_of_batches(
    world, odd_folder, batches
):
    store = Store(world.spark, str(world.root / "store"), odd_folder)
    run = StreamRun(store, f"{store.root}/checkpoint")
    run.each_batch(
        replay_table(store.tables(), "job_state", batches),
        lambda txn, batch_df: txn.append("seen", batch_df),
    )
    assert store.tables().version == batches
    assert collect_sorted_rows(store.read("seen")) == collect_sorted_rows(
        store.read("job_state")
    )
