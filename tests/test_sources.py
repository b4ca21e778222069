"""Tests for reading feeds and listings from files. All IDs, ARNs and malformed documents are synthetic."""

import json
import os
from datetime import datetime

import pytest

from jobflow.sources import listings
from jobflow.sources.feeds import read_files
from jobflow.sources.schemas import SCHEMAS
from tests.comparison import collect_sorted_rows
from tests.world import NOW, make_name_value_entries, later


def test_reads_json_lines_with_declared_schema_and_utc_timestamps(
    strained_spark, tmp_path
):
    message = {
        "receipt": "r",
        "message_id": "m",
        "received_at": "2025-03-01T00:00:00.000001",
        "body": '{"a": "é',
    }
    (tmp_path / "messages.json").write_text(json.dumps(message))
    df = read_files(strained_spark, str(tmp_path), "status_messages", "json")
    assert collect_sorted_rows(df) == [("r", "m", later(microseconds=1), '{"a": "é')]


def test_log_line_without_timestamp_falls_back_to_file_mtime(spark, tmp_path):
    timestamped_line = json.dumps(
        {"timestamp": "2025-03-01T01:00:00+01:00", "message": "started"}
    )
    (tmp_path / "service.log").write_text(f"{timestamped_line}\nplain text\n")
    os.utime(tmp_path / "service.log", (60, 60))
    df = read_files(spark, str(tmp_path), "log_lines", "text")
    assert collect_sorted_rows(df) == [
        (datetime(1970, 1, 1, 0, 1), "plain text"),
        (NOW, timestamped_line),
    ]


def test_reads_whole_manifest_files_even_if_malformed(spark, tmp_path):
    bodies = {"a": '{\n  "type": "é"\n}'.encode(), "b": b'{"cut \xff'}
    for job_id, body in bodies.items():
        (tmp_path / "jobs" / job_id).mkdir(parents=True)
        (tmp_path / "jobs" / job_id / "manifest.json").write_bytes(body)
        (tmp_path / "jobs" / job_id / "output.csv").write_text("1,2")
    df = listings.read_documents(spark, str(tmp_path), "manifests")
    assert df.dtypes == spark.createDataFrame([], SCHEMAS["manifests"]).dtypes
    assert collect_sorted_rows(df, "uri", "body") == [
        (f"file:{tmp_path}/jobs/{job_id}/manifest.json", body.decode(errors="replace"))
        for job_id, body in bodies.items()
    ]


def test_parses_task_listing_and_fails_on_truncated_page(spark, tmp_path):
    containers = [
        {"name": "worker", "environment": make_name_value_entries(("IMPORT_ID", "job"))}
    ]
    task = {
        "taskArn": "t",
        "createdAt": "2025-03-01T01:00:00+01:00",
        "overrides": {"containerOverrides": containers},
    }
    page = json.dumps(
        {"tasks": [task, {"clusterArn": "c", "cpu": 2}], "failures": []}, indent=2
    )
    (tmp_path / "page-1.json").write_text(page)
    df = listings.read_documents(spark, str(tmp_path), "tasks")
    assert df.dtypes == spark.createDataFrame([], SCHEMAS["tasks"]).dtypes
    assert collect_sorted_rows(df) == [
        (None, "c", None, None, None, {"container_overrides": None}),
        ("t", None, NOW, None, None, {"container_overrides": containers}),
    ]
    (tmp_path / "page-2.json").write_text(page[:60])
    with pytest.raises(Exception, match="page-2"):
        listings.read_documents(spark, str(tmp_path), "tasks").collect()
