"""Check that replaying a mixed batch of requests gives the same result as processing them sequentially."""

import random
from operator import itemgetter

import pytest

from jobflow.operators.state_log import with_current_state
from jobflow.plans import requests
from jobflow.plans.writes import UPLOAD_MESSAGES
from jobflow.queries.requests import replay_api_requests
from tests.comparison import sort_rows, collect_sorted_rows
from tests.plain_service import ReferenceService, encode_cursor
from tests.stores import index_by_key
from tests.world import InputTablesBuilder, later, payload, uid


def generate_traffic(world: InputTablesBuilder, seed: int) -> None:
    """Generate requests over few keys and timestamps, some within one millisecond, so they often conflict."""
    choice = random.Random(seed).choice
    timestamps = [later(microseconds=400 * step) for step in range(-3, 12)]

    def generate_payload() -> str:
        kind = choice(["Upload", "Upload", "Upload", "Workflow", "Append", None])
        return payload(kind, choice(range(4)), choice([1, 1, 2])) if kind else "{}"

    world.quota(1)
    for package in range(3):
        world.package(package, org=choice([1, 1, 2]))
    for _ in range(40):
        overrides = choice([{}, {}, {}, {"payload_id": 1}, {"payload_id": -1}])
        created_at = choice([None, *timestamps])
        job = world.job(
            org=choice([1, 2]),
            package=choice([None, *range(4)]),
            text=generate_payload(),
            created_at=created_at,
            **overrides,
        )
        for _ in range(choice([0, 1, 1, 2])):
            state = choice(
                ["UPLOADING", "UPLOADING", "UPLOADING", "RUNNING", "SUCCEEDED"]
            )
            world.state(
                job,
                state,
                choice(timestamps[:8]),
                created_at=choice([None, *timestamps[:8] * 3]),
            )
    job_ids = [
        None,
        *[row["id"] for row in world.rows["jobs"]],
        *[uid(f"new {i}") for i in range(40)],
    ]
    body_factories = {
        "create": generate_payload,
        "updatePayload": generate_payload,
        "completeUpload": lambda: choice(
            ['{"isSuccess": true}'] * 4 + ['{"isSuccess": false}', "{}"]
        ),
        "setQuota": lambda: choice(
            ["{}"] * 15 + [f'{{"slotsAllowed": {choice(range(50))}}}']
        ),
    }
    for request_id in random.Random(seed).sample(range(1500), 1500):
        operation = choice(
            [
                *body_factories,
                "getJob",
                "getAllJobs",
                "getPackageState",
                "getPackageJobs",
                "other",
            ]
        )
        world.request(
            operation,
            choice(job_ids),
            body_factories.get(operation, lambda: None)(),
            request_id=request_id,
            received_at=choice(timestamps[3:]),
            organization_id=choice([1, 1, 1, 2, 2, 3, None]),
            dataset_id=choice([1, 2]),
            package_id=choice([None, *range(5)]),
            page_size=choice([None, -1, 2**31 - 1, *range(8)]),
            page_cursor=choice(
                [None, encode_cursor(choice(job_ids[1:]), choice(timestamps))]
            ),
        )


@pytest.mark.parametrize(("seed", "batches"), [(1, 1), (2, 2)])
def test_responses_and_tables_match_sequential_processing(world, seed, batches):
    generate_traffic(world, seed)
    service = ReferenceService(world)
    store = world.store()
    expected = [
        service.serve(row)
        for row in sorted(
            world.rows["api_requests"], key=itemgetter("received_at", "request_id")
        )
    ]
    requests_df = store.read("api_requests")
    for batch in [
        requests_df.filter("unix_micros(received_at) % 1000000 < 2000"),
        requests_df,
    ][-batches:]:
        requests.replay_requests(store, batch)

    assert collect_sorted_rows(store.read(requests.REQUEST_RESPONSES)) == sort_rows(
        expected
    )
    assert (
        index_by_key(
            store.read("organization_quota"), "organization_id", "slots_allowed"
        )
        == service.quotas
    )
    payloads = store.read("payloads").selectExpr("id as payload_id", "payload")
    jobs = with_current_state(*store.tables().read_all("jobs", "job_state")).join(
        payloads, "payload_id", "left"
    )
    assert index_by_key(
        jobs, "job_id", "state", "completed", "updated_at", "payload"
    ) == {
        job: (
            service.state(job),
            row["completed"],
            row["updated_at"],
            service.payload_of(job).get("payload"),
        )
        for job, row in service.jobs.items()
        if job in service.log
    }
    assert store.read("job_state").count() == sum(map(len, service.log.values()))
    write_responses = [
        response
        for response in expected
        if response[1] in ("create", "updatePayload", "completeUpload", "setQuota")
    ]
    accepted_outcomes = ("created", "accepted", "applied", "completed", "ignored")
    assert store.read(requests.REJECTED_REQUESTS).count() == sum(
        response[2] not in accepted_outcomes for response in write_responses
    )
    assert store.read(UPLOAD_MESSAGES).count() == sum(
        response[2:4] == ("created", "UPLOADING") for response in write_responses
    )
    completed_uploads = [
        response
        for response in write_responses
        if response[2] == "completed" and response[3] != "CANCELLED"
    ]
    assert store.read(requests.PACKAGE_ACTIONS).count() == len(completed_uploads) > 0


def test_empty_tables(world):
    assert world.ask(replay_api_requests).collect() == []
