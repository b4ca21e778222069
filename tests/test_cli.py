"""Tests for the CLI, run in-process on the shared test Spark session."""

import pytest

from jobflow import Store, cli
from tests.comparison import collect_sorted_rows
from tests.stores import get_state_histories
from tests.world import NOW, ago, payload, status_body, uid


def test_query_accepts_parameters_as_options(world):
    job_id = world.job(("AVAILABLE", ago(days=2)), ("RUNNING", ago(days=1)))
    output_path = str(world.root / "result")
    options = [
        "--data-dir",
        world.folder(),
        "--moment",
        "2025-02-28T01:00+02:00",
        "--output",
        output_path,
    ]
    cli.main(["query", "job_state_as_of", *options])
    assert collect_sorted_rows(
        world.spark.read.parquet(output_path), "job_id", "true_state"
    ) == [(job_id, "AVAILABLE")]


def test_successive_commands_update_same_store(world, capsys):
    world.package(1)
    job_id = world.job("SUBMITTED", submitted_at=ago(hours=3))
    world.message(status_body(job_id, "RUNNING", NOW))
    source_dir = world.folder()
    store_dir = str(world.root / "store")
    feed_dir = world.feed("status_messages", world.rows["status_messages"])
    for command in [
        f"load-tables --source {source_dir}",
        f"load-listing --table packages --source {source_dir}/packages.parquet",
        f"load-listing --table tasks --source {source_dir}/tasks.parquet",
        f"run-stream --job status-monitor --source {feed_dir} --checkpoint {world.root}/checkpoint",
        "close-stale-jobs --run-time 2025-03-01T00:10 --max-age 3h",
        "consolidate --max-folders 1",
    ]:
        cli.main([*command.split(), "--store", store_dir])
    assert get_state_histories(Store.existing(world.spark, store_dir)) == {
        job_id: ["SUBMITTED", "RUNNING", "LOST"]
    }
    assert job_id in capsys.readouterr().out


def test_batch_commands_cover_job_lifecycle_from_request_to_purge(world):
    job_id = uid("requested")
    world.quota()
    world.task(uid("unknown"))
    world.request("create", job_id, payload(), received_at=ago(hours=1))
    world.request("getAllJobs")
    world.event(job_id, "TaskCreationFailed", payload_id=1)
    source_dir = world.folder()
    store_dir = str(world.root / "store")

    def run_commands(*commands: str) -> Store:
        for command in commands:
            cli.main([*command.split(), "--store", store_dir])
        return Store.existing(world.spark, store_dir)

    processed_store = run_commands(
        f"create-store --source {source_dir}",
        f"apply-requests --source {source_dir}/api_requests.parquet",
        "schedule --run-time 2025-02-28T23:30",
        "request-launches --bucket manifests",
        f"apply-events --source {source_dir}/job_events.parquet",
        "resend-stuck-uploads --max-tries 3",
        "stop-orphan-tasks",
        f"export-jobs --requests {source_dir}/api_requests.parquet",
        f"export-events --source {source_dir}/job_events.parquet",
        "export-manifests --bucket manifests",
        "export-pages",
        "refresh-current-state",
    )
    assert get_state_histories(processed_store) == {
        job_id: ["AVAILABLE", "SUBMITTED", "FAILED", "CANCELLED"]
    }
    output_tables = [
        "launch_requests",
        "stop_requests",
        "organization_jobs",
        "published_events",
        "rebuilt_manifests",
    ]
    assert {
        processed_store.read(table).count()
        for table in [*output_tables, "package_pages", "last_entries"]
    } == {1}

    purged_store = run_commands(
        f"ingest-log --source {source_dir}/log_lines.parquet",
        "ingest-manifests",
        *[
            f"backfill --column {column}"
            for column in ("completed", "package_id", "submitted_at")
        ],
        "compact-log",
        "purge",
        "describe-store",
    )
    assert {
        purged_store.read(table).count()
        for table in ("jobs", "job_state", "payloads", "last_entries")
    } == {0}


@pytest.mark.parametrize(
    "command",
    [
        "",
        "query nonsense",
        "schedule",
        "close-stale-jobs --store s --max-age soon",
        "backfill --column id",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(command, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command.split())
    assert "usage: jobflow" in capsys.readouterr().err
