"""Tests for current job state and for job lookups by ID, state or organization."""

from jobflow import states
from jobflow.operators import job_views
from jobflow.queries.common import read
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key
from tests.world import NOW, ago, later, payload, uid


def test_current_state_uses_latest_sent_row_despite_late_arrivals(world):
    state_by_job = {world.job(state): state for state in states.ALL}
    out_of_order_job = world.job(("AVAILABLE", NOW))
    tied_job = world.job()
    world.state(
        out_of_order_job, "SUCCEEDED", ago(minutes=1), created_at=later(hours=1)
    )
    for row_id, state, created_at in [
        ("c", "FAILED", None),
        ("b", "CANCELLED", NOW),
        ("a", "LOST", NOW),
    ]:
        world.state(tied_job, state, NOW, id=row_id, created_at=created_at)
    world.job()
    current_df = job_views.get_current_jobs(
        *read(world.spark, world.folder(), "jobs", "job_state")
    )
    assert index_by_key(current_df, "job_id", "state") == state_by_job | {
        out_of_order_job: "AVAILABLE",
        tied_job: "CANCELLED",
    }


def test_lookup_by_id_returns_each_known_job_once(world, strained_spark):
    valid_job = world.job("RUNNING", package=7)
    no_state_job = world.job()
    no_payload_job = world.job("FAILED", payload_id=-1)
    world.job("RUNNING")
    jobs_df, job_state_df, payloads_df = read(
        strained_spark, world.folder(), "jobs", "job_state", "payloads"
    )
    requested_ids = [
        valid_job,
        valid_job,
        no_state_job,
        no_payload_job,
        uid("unknown"),
        None,
    ]
    ids_df = strained_spark.createDataFrame(
        [(job_id,) for job_id in requested_ids], "job_id string"
    )
    matched_df = job_views.get_jobs_by_id(jobs_df, job_state_df, ids_df)
    assert index_by_key(matched_df, "job_id", "state") == {
        valid_job: "RUNNING",
        no_payload_job: "FAILED",
    }
    with_payload_df = job_views.get_jobs_with_payload(
        jobs_df, job_state_df, payloads_df, ids_df
    )
    assert index_by_key(with_payload_df, "job_id", "payload") == {
        valid_job: payload(package=7)
    }


def test_filters_jobs_by_current_state_and_organization(world):
    org1_job = world.job("RUNNING")
    _ = world.job("RUNNING", "FAILED")
    org2_job = world.job("PENDING", org=2)
    tables = read(world.spark, world.folder(), "jobs", "job_state")
    assert set(
        collect_sorted_rows(
            job_views.get_jobs_in_states(*tables, states.IN_FLIGHT), "job_id"
        )
    ) == {(org1_job,), (org2_job,)}
    assert collect_sorted_rows(
        job_views.get_jobs_in_states(*tables, states.IN_FLIGHT, organization_id=1),
        "job_id",
    ) == [(org1_job,)]
