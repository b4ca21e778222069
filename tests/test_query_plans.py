"""Tests for predicate pushdown and column pruning in query plans."""

import re

from pyspark.sql import DataFrame

from jobflow.queries import jobs, requests, scheduling


def get_scan_plan(table: str, df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return re.search(
        rf"/{table}\.parquet\]\n(.*?ReadSchema[^\n]*)",
        capsys.readouterr().out,
        re.DOTALL,
    )[1]


def test_scheduler_pushes_down_open_job_filter_and_prunes_payload_text(world, capsys):
    usage_df = world.ask(scheduling.quota_usage)
    assert "EqualTo(completed,true)" in get_scan_plan("jobs", usage_df, capsys)
    assert "struct<id:bigint,package_id:bigint>" in get_scan_plan(
        "payloads", usage_df, capsys
    )


def test_lookups_push_down_operation_filter_and_prune_body(world, capsys):
    scan = get_scan_plan(
        "api_requests", world.ask(requests.answer_job_requests), capsys
    )
    assert "EqualTo(operation,getJob)" in scan
    assert "body" not in scan


def test_job_state_as_of_pushes_down_sent_at_filter(world, capsys):
    assert "LessThanOrEqual(sent_at," in get_scan_plan(
        "job_state", world.ask(jobs.job_state_as_of), capsys
    )
