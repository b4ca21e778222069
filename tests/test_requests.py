"""Tests for the writes triggered by API requests. The malformed IDs and bodies are synthetic."""

import json

from jobflow.plans import requests
from jobflow.plans.writes import UPLOAD_MESSAGES
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key, parse_json_rows, get_state_histories, stopped
from tests.world import later, payload, uid

SUCCESS = '{"isSuccess": true}'
FAILURE = '{"isSuccess": false}'


def test_job_creation_is_atomic_and_idempotent(world):
    existing_job = world.job("RUNNING")
    world.job(payload_id=50)
    upload_job = uid("upload")
    workflow_job = uid("workflow")
    upload_payload = payload("Upload", 5, user=8, files=["é"])
    workflow_payload = payload("Workflow", "6")
    world.request("create", upload_job.upper(), upload_payload, organization_id=3)
    world.request("create", upload_job, payload("Export"))
    world.request("create", workflow_job, workflow_payload)
    world.request("create", existing_job, upload_payload)
    bad_id_request = world.request("create", "nonsense", upload_payload)
    bad_body_request = world.request("create", uid("bad"), "{")
    store = world.store()

    with stopped(store):
        requests.create_jobs(store, store.read("api_requests"))
    assert store.tables().version == 0
    requests.create_jobs(store, store.read("api_requests"))
    assert requests.create_jobs(store, store.read("api_requests")).isEmpty()

    jobs, payloads = store.tables().read_all("jobs", "payloads")
    created_df = jobs.filter("payload_id > 50").join(
        payloads.withColumnRenamed("id", "payload_id"), "payload_id"
    )
    assert index_by_key(
        created_df,
        "id",
        "organization_id",
        "user_id",
        "completed",
        "payload",
        "package_id",
    ) == {
        upload_job: (3, 8, False, upload_payload, 5),
        workflow_job: (1, 1, False, workflow_payload, 6),
    }
    assert get_state_histories(store) == {
        existing_job: ["RUNNING"],
        upload_job: ["UPLOADING"],
        workflow_job: ["AVAILABLE"],
    }
    manifest = {
        "type": "Upload",
        "importId": upload_job,
        "organizationId": 3,
        "content": json.loads(upload_payload),
    }
    assert parse_json_rows(store.read(UPLOAD_MESSAGES).select("body")) == [manifest]
    assert index_by_key(
        store.read(requests.REJECTED_REQUESTS), "request_id", "job_id", "reason"
    ) == {
        bad_id_request: ("nonsense", "bad_id"),
        bad_body_request: (uid("bad"), "bad_request"),
    }


def test_payload_id_allocation_avoids_bigint_overflow(world):
    world.job(payload_id=2**63 - 2)
    for name in "ab":
        world.request("create", uid(name), payload())
    store = world.store()
    requests.create_jobs(store, store.read("api_requests"))
    assert collect_sorted_rows(store.read("payloads"), "id") == [
        (-1,),
        (1,),
        (2**63 - 1,),
    ]


def test_upload_results_complete_fail_or_cancel_jobs_exactly_once(world):
    world.package(1)
    succeeded_job, failed_job, orphaned_job = [
        world.job("UPLOADING", kind="Upload", package=package) for package in (1, 1, 2)
    ]
    queued_job = world.job("AVAILABLE")
    for job, body in [
        (succeeded_job, SUCCESS),
        (succeeded_job, FAILURE),
        (failed_job, FAILURE),
        (orphaned_job, SUCCESS),
    ]:
        world.request("completeUpload", job, body, received_at=later(hours=1))
    bad_state_request = world.request("completeUpload", queued_job, SUCCESS)
    store = world.store()
    for _ in range(2):
        requests.complete_uploads(store, store.read("api_requests"))

    assert get_state_histories(store) == {
        succeeded_job: ["UPLOADING", "NOT_PROCESSING"],
        failed_job: ["UPLOADING", "FAILED"],
        orphaned_job: ["UPLOADING", "NOT_PROCESSING", "CANCELLED"],
        queued_job: ["AVAILABLE"],
    }
    completion_by_job = index_by_key(
        store.read("jobs"), "id", "completed", "updated_at"
    )
    assert completion_by_job == {queued_job: (False, None)} | dict.fromkeys(
        [succeeded_job, failed_job, orphaned_job], (True, later(hours=1))
    )
    actions = index_by_key(
        store.read(requests.PACKAGE_ACTIONS), "job_id", "package_action"
    )
    assert actions == {succeeded_job: "UPLOAD_COMPLETE", failed_job: "UPLOAD_FAILED"}
    assert index_by_key(
        store.read(requests.REJECTED_REQUESTS), "request_id", "reason"
    ) == {bad_state_request: "bad_state"}


def test_set_quotas_upserts_the_latest_valid_request(world):
    world.quota(1, 10)
    world.quota(2, 4)
    world.request("setQuota", body='{"slotsAllowed": 20}', received_at=later(hours=2))
    world.request("setQuota", body='{"slotsAllowed": 30}', received_at=later(hours=1))
    world.request("setQuota", body='{"slotsAllowed": "-1"}', organization_id=3)
    overflow_request = world.request(
        "setQuota", body=f'{{"slotsAllowed": {2**31}}}', received_at=later(hours=3)
    )
    store = world.store()
    requests_df = store.read("api_requests")
    for batch in (requests_df.filter("body like '%20%'"), requests_df, requests_df):
        requests.set_quotas(store, batch)
    assert index_by_key(
        store.read("organization_quota"), "organization_id", "slots_allowed"
    ) == {1: 20, 2: 4, 3: -1}
    assert index_by_key(
        store.read(requests.REJECTED_REQUESTS), "request_id", "reason"
    ) == {overflow_request: "bad_body"}


def test_payload_update_replaces_text_and_preserves_package_id(world):
    job = world.job(package=4)
    new_payload = f" {payload('Export', 9)}\n"
    world.request("updatePayload", job.upper(), new_payload, received_at=later(hours=1))
    stale_request = world.request("updatePayload", job, payload("Upload"))
    expected_rejections = {
        world.request("updatePayload", "nonsense", new_payload): "bad_id",
        world.request("updatePayload", uid("unknown"), new_payload): "unknown_job",
        world.request(
            "updatePayload", job, "{}", received_at=later(hours=2)
        ): "bad_body",
    }
    store = world.store()
    requests_df = store.read("api_requests")
    for batch in (
        requests_df.filter(requests_df.request_id != stale_request),
        requests_df,
    ):
        requests.update_payloads(store, batch)
    assert collect_sorted_rows(
        store.read("payloads"), "payload", "package_id", "updated_at"
    ) == [(new_payload, 4, later(hours=1))]
    assert (
        index_by_key(store.read(requests.REJECTED_REQUESTS), "request_id", "reason")
        == expected_rejections
    )
