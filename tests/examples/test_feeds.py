"""Tests for status messages, events, manifests and logs. All bodies, including malformed ones, are synthetic."""

from jobflow.queries import feeds, service_log, streams
from tests.comparison import sort_rows, collect_sorted_rows
from tests.stores import index_by_key
from tests.world import (
    NOW,
    ago,
    make_name_value_entries,
    later,
    make_manifest,
    payload,
    status_body,
    uid,
)

JOB = uid("reported")


def status_body_with_environment(*env_vars: tuple) -> str:
    return status_body(
        JOB,
        "RUNNING",
        NOW,
        overrides={
            "containerOverrides": [{"environment": make_name_value_entries(*env_vars)}]
        },
    )


def test_decode_status_messages_reports_errors_and_derives_states(world):
    expected_problems = {
        world.message(None): "not_json",
        world.message("[]"): "not_json",
        world.message(status_body(JOB, "RUNNING", NOW, taskArn=5)): "no_task",
        world.message(
            status_body_with_environment(("IMPORT_ID", JOB))
        ): "bad_environment",
        world.message(
            status_body_with_environment(
                ("IMPORT_ID", JOB), ("PARAMS_FILE", ""), ("X", None)
            )
        ): "bad_environment",
        world.message(
            status_body_with_environment(
                ("IMPORT_ID", JOB), ("IMPORT_ID", "1"), ("PARAMS_FILE", "%")
            )
        ): "bad_id",
        world.message(
            status_body_with_environment(("IMPORT_ID", JOB), ("PARAMS_FILE", "a%2"))
        ): "bad_uri",
        world.message(
            status_body(JOB, "RUNNING", NOW, updatedAt="2025-03-01T00:00:00")
        ): "bad_time",
        world.message(
            status_body(JOB, "RUNNING", NOW, updatedAt="2025-02-30T00:00Z")
        ): "bad_time",
    }
    expected_states = {
        world.message(status_body(JOB, "RUNNING", NOW, containers=containers)): state
        for state, containers in [
            ("PENDING", [{"lastStatus": "PENDING", "exitCode": 1}]),
            ("SUCCEEDED", [{"lastStatus": "running", "exitCode": 0}, {"exitCode": 1}]),
            ("FAILED", [{"lastStatus": "STOPPED"}]),
            ("FAILED", []),
        ]
    }
    url_encoded_receipt = world.message(
        status_body_with_environment(
            ("IMPORT_ID", JOB.upper()), ("PARAMS_FILE", "a+%C3%A9%2520")
        )
    )
    nanosecond_receipt = world.message(
        status_body(
            JOB, "RUNNING", NOW, updatedAt="2025-03-01T02:00:00.000001999+02:00"
        )
    )
    decoded = index_by_key(
        world.ask(feeds.decode_status_messages),
        "receipt",
        "problem",
        "state",
        "job_id",
        "manifest_uri",
        "sent_at",
    )
    assert {receipt: decoded[receipt] for receipt in expected_problems} == {
        receipt: (problem, *[None] * 4)
        for receipt, problem in expected_problems.items()
    }
    assert {
        receipt: decoded[receipt][1] for receipt in expected_states
    } == expected_states
    assert decoded[url_encoded_receipt] == (None, "RUNNING", JOB, "a é%20", NOW)
    assert decoded[nanosecond_receipt][4] == later(microseconds=1)


def test_handles_duplicate_late_and_malformed_deliveries(world):
    body = status_body(JOB, "RUNNING", NOW)
    world.message(body, receipt="a", message_id="twice", received_at=later(seconds=61))
    world.message(body, receipt="b", message_id="twice", received_at=later(seconds=60))
    world.message(None, receipt="c", message_id="empty", received_at=later(days=1))
    expected_health = [
        (NOW.date(), 2, 1, 0, 1, 61),
        (later(days=1).date(), 1, 0, 1, 0, None),
    ]
    assert (
        collect_sorted_rows(world.ask(feeds.status_delivery_health)) == expected_health
    )
    expected_deduplicated = [
        ("empty", "c", later(days=1), None, 1),
        ("twice", "b", later(seconds=60), body, 2),
    ]
    assert (
        collect_sorted_rows(world.ask(streams.dedupe_status_stream))
        == expected_deduplicated
    )


def test_finds_messages_missing_from_state_log(world):
    job = world.job(("RUNNING", NOW))
    stateless_job = world.job()
    for job_id, state, minutes in [
        (job, "RUNNING", 0),
        (job, "PENDING", 0),
        (job, "FAILED", 1),
        (job, "FAILED", 1),
    ]:
        world.message(status_body(job_id, state, later(minutes=minutes)))
    for job_id in (stateless_job, uid("unknown")):
        world.message(status_body(job_id, "RUNNING", NOW))
    expected_gaps = [
        (job, "FAILED", 2, True),
        (job, "PENDING", 1, False),
        (stateless_job, "RUNNING", 1, True),
    ]
    assert collect_sorted_rows(
        world.ask(feeds.message_log_gaps),
        "job_id",
        "state",
        "deliveries",
        "would_be_current",
    ) == sort_rows(expected_gaps)


def test_task_runtime_spans_first_start_to_last_stop(world):
    updates_by_task = {
        "backwards": [("SUCCEEDED", 0), ("RUNNING", 1)],
        "pending": [("PENDING", 0)],
        "tied": [("FAILED", 2), ("SUCCEEDED", 2), ("RUNNING", 1), ("RUNNING", 0)],
        "unfinished": [("RUNNING", 0)],
    }
    for task, updates in updates_by_task.items():
        for state, minutes in updates:
            world.message(status_body(JOB, state, later(minutes=minutes), task))
    assert collect_sorted_rows(world.ask(streams.task_runtime_stream)) == [
        (JOB, "backwards", later(minutes=1), NOW, "SUCCEEDED", None),
        (JOB, "tied", NOW, later(minutes=2), "FAILED", 120),
        (JOB, "unfinished", NOW, None, None, None),
    ]


def test_state_streams_count_redelivered_rows_but_deduplicate_terminal_events(world):
    lost_job = world.job(("LOST", NOW), ("LOST", NOW))
    succeeded_job = world.job(("SUCCEEDED", later(minutes=45)))
    world.state(succeeded_job, "RUNNING", NOW, created_at=later(days=1))
    world.state(JOB, "FAILED", NOW)
    expected_states = [
        (lost_job, "LOST", NOW, 2),
        (succeeded_job, "SUCCEEDED", later(minutes=45), 2),
        (JOB, "FAILED", NOW, 1),
    ]
    assert collect_sorted_rows(world.ask(streams.current_state_stream)) == sort_rows(
        expected_states
    )
    expected_rates = [
        *[(1, ago(minutes=minutes), 1, 1, 1) for minutes in (45, 30, 15)],
        (1, NOW, 2, 1, 0.5),
    ]
    assert collect_sorted_rows(world.ask(streams.failure_rate_stream)) == expected_rates


def test_event_falls_back_to_manifest_only_when_payload_id_is_null(world):
    world.add("payloads", id=1, payload=payload("Export", 7), package_id=8)
    world.add("payloads", id=2, payload="{}")
    for uri, body in {
        "sound": make_manifest(uid("other"), content=payload("Append", 5)),
        "cut": "{",
    }.items():
        world.add("manifests", uri=uri, body=body, modified_at=NOW)
    expected_payloads = {
        world.event(JOB, payload_id=1, manifest_uri="sound"): (
            "table",
            "ok",
            "Export",
            7,
        ),
        world.event(JOB, payload_id=2, manifest_uri="sound"): (
            "table",
            "invalid",
            None,
            None,
        ),
        world.event(JOB, payload_id=3, manifest_uri="sound"): (
            "table",
            "missing",
            None,
            None,
        ),
        world.event(JOB, manifest_uri="sound"): ("manifest", "ok", "Append", 5),
        world.event(JOB, manifest_uri="cut"): ("manifest", "invalid", None, None),
        world.event(JOB, manifest_uri="Sound"): ("manifest", "missing", None, None),
    }
    world.rows["job_events"] *= 2
    columns = ["origin", "status", "payload_type", "package_id"]
    assert (
        index_by_key(world.ask(feeds.resolve_event_payloads), "event_id", *columns)
        == expected_payloads
    )


def test_manifest_audit_reports_each_finding_type(world):
    def add_manifest(job: str, body: str | None = None) -> str:
        uri = f"s3://example-etl/jobs/{job}/manifest.json"
        world.add(
            "manifests",
            uri=uri,
            body=make_manifest(job) if body is None else body,
            modified_at=NOW,
        )
        return job

    add_manifest(uid("unknown"))
    add_manifest(world.job("SUBMITTED", text=payload(package="1")))
    world.job("AVAILABLE")
    expected_findings = {
        world.job("SUBMITTED", "FAILED"): "missing",
        None: "orphan",
        add_manifest(world.job(), ""): "unreadable",
        add_manifest(world.job(org=2), make_manifest(uid("other"))): "wrong_job",
        add_manifest(world.job(org=2, payload_id=-1)): "wrong_organization",
        add_manifest(world.job(text="{}")): "no_payload",
        add_manifest(world.job(package=2)): "wrong_content",
    }
    assert (
        index_by_key(world.ask(feeds.manifest_audit), "job_id", "finding")
        == expected_findings
    )


def test_merges_adjacent_firing_windows_into_one_incident(world):
    for minutes, n_lines in [(0, 10), (9, 11), (10, 9), (15, 10)]:
        for _ in range(n_lines):
            world.log("Scheduler failed to complete event", later(minutes=minutes))
    world.log("scheduler failed to complete event", later(minutes=10))
    world.job(("FAILED", NOW), ("LOST", later(minutes=1)))
    world.job(("FAILED", later(minutes=10)))
    assert collect_sorted_rows(world.ask(service_log.alarm_incidents)) == [
        ("scheduler_events", NOW, later(minutes=10), 2, 21, 1),
        ("scheduler_events", later(minutes=15), later(minutes=20), 1, 10, 0),
    ]


def test_failure_cause_is_latest_error_in_preceding_hour(world):
    failed_job = world.job(("FAILED", NOW))
    job_without_logs = world.job(("LOST", NOW))
    context = {"importId": failed_job.upper()}
    for message, logged_at in [
        ("too early", ago(minutes=61)),
        ("first", ago(hours=1)),
        ("too late", later(seconds=1)),
    ]:
        world.log(message, logged_at, context=context)
    for level in ("ERROR", "ERROR", "WARN"):
        world.log("last", NOW, level, context=context, throwable_class="Timeout")
    expected_causes = [
        (failed_job, "FAILED", NOW, 2, NOW, "last", "Timeout"),
        (job_without_logs, "LOST", NOW, 0, None, None, None),
    ]
    assert collect_sorted_rows(world.ask(service_log.failed_job_causes)) == sort_rows(
        expected_causes
    )
