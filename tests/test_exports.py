"""Tests that exported documents round-trip to their source rows and that cursors link consecutive pages."""

import json
from datetime import UTC, datetime

from jobflow.plans import exports
from jobflow.queries.requests import answer_package_page_requests
from tests.comparison import collect_sorted_rows
from tests.stores import parse_json_rows
from tests.world import NOW, later, task_id, uid


def test_exported_jobs_are_keyed_by_organization_id(world):
    world.quota(2**40)
    job_id = world.job(
        "RUNNING", org=2**40, user=None, created_at=later(microseconds=1), payload_id=5
    )
    world.job("RUNNING", org=2)
    for org_id in (2**40, 2**40, 2, None):
        world.request("getAllJobs", organization_id=org_id)
    store = world.store()
    exports.export_organization_jobs(store, store.read("api_requests"))

    (record,) = parse_json_rows(
        store.tables().find_documents(exports.ORGANIZATION_JOBS, 2**40)
    )
    assert datetime.fromisoformat(record.pop("createdAt")) == later(
        microseconds=1
    ).replace(tzinfo=UTC)
    null_fields = {"userId": None, "updatedAt": None}
    assert record == {
        "id": job_id,
        "organizationId": 2**40,
        "payloadId": 5,
        "state": "RUNNING",
        **null_fields,
    }
    assert collect_sorted_rows(store.read(exports.ORGANIZATIONS_NOT_FOUND)) == [(2,)]


def test_rebuilt_manifest_contains_full_payload_on_one_line(world):
    content = {
        "type": "Append",
        "packageId": "1",
        "datasetId": 1,
        "userId": 1,
        "x": [None, 2**70, 0.1, "é\n "],
    }
    job_id = world.job(text=json.dumps(content, indent=2, ensure_ascii=False))
    store = world.store()
    for _ in range(2):
        exports.rebuild_manifests(store, "bucket")
    manifest = {
        "type": "Append",
        "importId": job_id,
        "organizationId": 1,
        "content": content,
    }
    assert parse_json_rows(
        store.tables().find_documents(exports.REBUILT_MANIFESTS, job_id)
    ) == [manifest]


def test_published_events_contain_only_fields_for_their_kind(world):
    fields_by_kind = {
        "Successful": {"taskId", "jobState", "receiptHandle"},
        "LostTask": {"jobState", "receiptHandle"},
        "PackageLost": {"receiptHandle"},
        "TaskCreationFailed": {"cause"},
        "FailedLostTask": set(),
    }
    for kind in [*fields_by_kind, "Heartbeat"]:
        world.event(uid(kind), kind, task_id=task_id(), cause="two\nlines")
    store = world.store()
    exports.publish_events(store, store.read("job_events"))
    common_fields = {
        "importId",
        "organizationId",
        "userId",
        "payloadId",
        "manifestUri",
        "sentAt",
    }
    published_fields = {
        event["importId"]: set(event)
        for event in parse_json_rows(store.read(exports.PUBLISHED_EVENTS))
    }
    assert published_fields == {
        uid(kind): common_fields | fields for kind, fields in fields_by_kind.items()
    }


def test_cursor_pagination_returns_each_job_once_despite_millisecond_ties(world):
    job_ids = sorted(
        world.job("RUNNING", "RUNNING", created_at=later(microseconds=n))
        for n in range(150)
    )
    job_ids.append(world.job("FAILED", created_at=later(milliseconds=1)))
    world.job(created_at=NOW)
    store = world.store()
    exports.export_package_pages(store, page_size=70)
    pages = sorted(
        parse_json_rows(store.tables().find_documents(exports.PACKAGE_PAGES, 1)),
        key=lambda page: page["page"],
    )
    assert [[job["id"] for job in page["jobs"]] for page in pages] == [
        job_ids[:70],
        job_ids[70:140],
        job_ids[140:],
    ]

    cursors = [page["cursor"] for page in pages]
    for cursor in [None, *cursors[:2]]:
        world.request("getPackageJobs", package_id=1, page_size=70, page_cursor=cursor)
    responses = collect_sorted_rows(
        world.ask(answer_package_page_requests),
        "request_id",
        "item_number",
        "job_id",
        "next_cursor",
    )
    assert [response[2:] for response in responses] == [
        (job, cursors[index // 70]) for index, job in enumerate(job_ids)
    ]
    assert cursors[2] is None
