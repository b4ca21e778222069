"""Tests for model scoring on held-out jobs and for log template mining. The log messages are synthetic."""

import math
import statistics

import pytest

from jobflow import commands
from jobflow.learning import job_models
from jobflow.queries import predictions
from jobflow.queries.common import read
from jobflow.queries.service_log import learn_log_templates
from tests.comparison import collect_sorted_rows
from tests.stores import index_by_key
from tests.world import ago, payload, uid


@pytest.fixture(scope="module")
def examples(spark, data_root):
    tables = read(spark, str(data_root / "sf0.1"), "jobs", "job_state", "payloads")
    return job_models.build_job_examples(*tables, predictions.LAST_WEEK)


def test_failed_jobs_score_higher_than_successful_ones(examples):
    scored = job_models.score_failure_risk(examples)
    scores = collect_sorted_rows(scored.rows, "failed", "failure_probability")
    failed, succeeded = [
        [score for label, score in scores if label is target]
        for target in (True, False)
    ]
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in failed for neg in succeeded
    )
    assert auc >= 0.65
    assert scored.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert all(0 <= score <= 1 for _, score in scores)


def test_run_time_error_is_at_most_half_the_median_baseline_error(examples):
    scored = job_models.score_run_time(examples)
    median = statistics.median(
        value
        for (value,) in collect_sorted_rows(
            examples.filter("NOT held_out"), "run_seconds"
        )
        if value
    )
    run_times = collect_sorted_rows(
        scored.rows.dropna(), "run_seconds", "predicted_seconds"
    )
    error = statistics.fmean(
        abs(math.log(predicted / actual)) for actual, predicted in run_times
    )
    baseline_error = statistics.fmean(
        abs(math.log(median / actual)) for actual, _ in run_times
    )
    assert error <= baseline_error / 2
    assert scored.metrics == pytest.approx(
        {"log_error": error, "log_error_of_median": baseline_error}, rel=0.01
    )


@pytest.mark.parametrize(
    "earlier_ends", [[], ["SUCCEEDED"], ["SUCCEEDED", "SUCCEEDED", "FAILED"]]
)
@pytest.mark.parametrize(
    "query", [predictions.predict_job_failure, predictions.predict_run_time]
)
def test_scores_all_recent_jobs_without_label_leakage(world, query, earlier_ends):
    for final_state in earlier_ends:
        world.job(
            ("RUNNING", ago(days=20)),
            (final_state, ago(days=19)),
            created_at=ago(days=20),
        )
    unseen_payload = payload("Export", fileType="never seen", files=["a"] * 1500)
    same_feature_jobs = [
        world.job("RUNNING", final_state, text=unseen_payload, user=None)
        for final_state in ("SUCCEEDED", "FAILED")
    ]
    job_without_state = world.job()
    scored_df = world.ask(query)
    scores = index_by_key(scored_df, "job_id", scored_df.columns[-1])
    assert set(scores) == {*same_feature_jobs, job_without_state}
    assert scores[same_feature_jobs[0]] == scores[same_feature_jobs[1]]
    assert all(0 < score < math.inf for score in scores.values())


def test_templates_preserve_constant_tokens_and_report_alarm_coverage(world):
    for i, filename in enumerate(["scan.csv", "é.png", "two words.txt", "a", "b"]):
        world.log(f"could not read {filename} after {i} tries")
        world.log(f"GetJob failed to get job {uid(i)}")
        world.log(f"{filename} is not an image", level="WARN")
    for unrelated_message in (
        "Scheduler lost its lease",
        "Scheduler is behind",
        "Scheduler stopped",
    ):
        world.log(unrelated_message)
    for _ in range(50):
        world.log("could not read scan.csv after 1 tries")
    world.log("disk full", level="WARN")
    world.log("all is well", level="INFO")
    world.add("log_lines", ts=ago(days=1), line=None)
    assert collect_sorted_rows(
        world.ask(learn_log_templates), "template", "log_level", "line_count", "covered"
    ) == [
        ("<*> is not an image", "WARN", 5, False),
        ("GetJob failed to get job <id>", "ERROR", 5, True),
        ("Scheduler is behind", "ERROR", 1, False),
        ("Scheduler lost its lease", "ERROR", 1, False),
        ("Scheduler stopped", "ERROR", 1, False),
        ("could not read <*> after <number> tries", "ERROR", 55, False),
        ("disk full", "WARN", 1, False),
    ]


def test_recurring_failures_with_a_common_suffix_get_separate_templates(world):
    prefixes = [
        "GetJob failed to get",
        "CreateJob failed to create",
        "UploadComplete failed to complete",
    ]
    for prefix in prefixes:
        for i in range(10):
            world.log(f"{prefix} {uid(i)} as the store is busy")
    templates = collect_sorted_rows(world.ask(learn_log_templates), "template")
    assert templates == sorted(
        (f"{prefix} <id> as the store is busy",) for prefix in prefixes
    )


def test_model_metrics_are_stored_with_predictions(world):
    world.job(
        ("RUNNING", ago(days=20)), ("SUCCEEDED", ago(days=19)), created_at=ago(days=20)
    )
    world.job(("RUNNING", ago(days=2)), ("SUCCEEDED", ago(days=0)))
    store = world.store()
    metrics = commands.score_jobs(world.spark, store.root, "run_times", ago(days=7))
    assert index_by_key(metrics, "metric", "value") == pytest.approx(
        dict.fromkeys(["log_error", "log_error_of_median"], math.log(2))
    )
    assert store.read("run_times").count() == 1
