"""Service log analysis: parse log lines, evaluate failure alarms and match errors to failed jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lag,
    lit,
    when,
)

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import null_unless, named_struct
from jobflow.functions.times import (
    MICROS_PER_SECOND,
    add_micros,
    seconds_between,
    window_start,
)
from jobflow.operators.job_views import get_jobs_in_states
from jobflow.operators.keyed import last_per_key, lookup_join
from jobflow.sources.scratch import materialize


@dataclass(frozen=True)
class AlarmRule:
    """Fires for each tumbling window in which at least ``threshold`` lines contain the phrase."""

    name: str
    phrase: str
    window_seconds: int
    threshold: int


# The service's failure alarms.
ALARM_RULES = (
    AlarmRule(
        "scheduler_exit", "Scheduler completed without processing all events", 60, 1
    ),
    AlarmRule(
        "watchdog_exit", "WatchDog completed without processing all events", 60, 1
    ),
    AlarmRule("scheduler_events", "Scheduler failed to complete event", 300, 10),
    AlarmRule("watchdog_events", "WatchDog failed to complete event", 300, 10),
    AlarmRule("upload_complete", "UploadComplete failed to complete upload", 60, 10),
    AlarmRule("create_job", "CreateJob failed to create job", 60, 10),
    AlarmRule("get_job", "GetJob failed to get job", 60, 10),
    AlarmRule("get_all_jobs", "GetAllJobs failed to get all jobs", 60, 10),
)
EVENT_FAILURE_RULES = tuple(
    rule for rule in ALARM_RULES if rule.name in ("scheduler_events", "watchdog_events")
)


def parse_lines(log_lines: DataFrame) -> DataFrame:
    """Add a ``parsed`` flag, true for JSON objects with a message, and the fields of each parsed line."""
    fields = {
        "log_level": json_fields.string("logLevel"),
        "logger": json_fields.string("logger"),
        "message": json_fields.string("message"),
        "throwable_class": json_fields.string("throwable_class"),
        "job_id": json_fields.uuid("context.importId"),
        "organization_id": json_fields.integer("context.organizationId"),
        "user_id": json_fields.integer("context.userId"),
    }
    is_parsed = col("message").isNotNull()
    return json_fields.extract_fields(log_lines, "line", **fields).select(
        *log_lines.columns, is_parsed.alias("parsed"), *null_unless(is_parsed, *fields)
    )


def filter_by_log_level(log_lines: DataFrame, levels: list[str]) -> DataFrame:
    """Return the parsed lines at the given levels. A text prefilter avoids parsing most other lines."""
    return parse_lines(
        log_lines.filter(json_fields.may_contain("line", levels))
    ).filter(col("log_level").isin(levels))


def evaluate_alarm_rules(
    log_lines: DataFrame, rules: Sequence[AlarmRule] = ALARM_RULES
) -> DataFrame:
    """Return one row per rule and firing window. Supports batch input, and streaming in update mode."""

    def match_rule(rule: AlarmRule) -> Column:
        start = window_start("ts", rule.window_seconds)
        window = named_struct(
            rule_name=lit(rule.name),
            window_start=start,
            window_end=add_micros(start, rule.window_seconds * MICROS_PER_SECOND),
            threshold=lit(rule.threshold),
        )
        return when(col("line").contains(rule.phrase), window)

    return (
        log_lines.select(inline(array([match_rule(rule) for rule in rules])))
        .filter(col("rule_name").isNotNull())
        .groupBy("rule_name", "window_start", "window_end", "threshold")
        .agg(count("*").alias("match_count"))
        .filter(col("match_count") >= col("threshold"))
        .drop("threshold")
    )


def detect_incidents(
    log_lines: DataFrame,
    job_state: DataFrame,
    rules: Sequence[AlarmRule] = EVENT_FAILURE_RULES,
) -> DataFrame:
    """Merge each rule's adjacent firing windows into incidents and count the jobs that failed during each."""
    # Partitions stay small regardless of log volume: a rule has at most one row per time window.
    window_spec = Window.partitionBy("rule_name").orderBy("window_start")
    is_incident_start = ~col("window_start").eqNullSafe(
        lag("window_end").over(window_spec)
    )
    alarm_windows = materialize(
        evaluate_alarm_rules(log_lines, rules)
        .withColumn("opening", when(is_incident_start, col("window_start")))
        .withColumn("started_at", F.max("opening").over(window_spec))
    )
    failure_windows = [
        named_struct(
            rule_name=lit(rule.name),
            window_start=window_start("sent_at", rule.window_seconds),
        )
        for rule in rules
    ]
    failures = job_state.filter(col("state").isin(states.FAILURES)).select(
        "job_id", inline(array(failure_windows))
    )
    incident_keys = ["rule_name", "started_at"]
    failed_job_counts = (
        lookup_join(failures, alarm_windows, ["rule_name", "window_start"], "inner")
        .groupBy(incident_keys)
        .agg(count_distinct("job_id").alias("failed_jobs"))
    )
    return (
        alarm_windows.groupBy(incident_keys)
        .agg(
            F.max("window_end").alias("ended_at"),
            count("*").alias("window_count"),
            F.sum("match_count").alias("match_count"),
        )
        .join(failed_job_counts, incident_keys, "left")
        .fillna(0, ["failed_jobs"])
    )


def failure_causes(
    jobs: DataFrame,
    job_state: DataFrame,
    log_lines: DataFrame,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each failed or lost job with the last error logged for it within ``lookback`` before it failed."""
    failed_jobs = materialize(
        get_jobs_in_states(jobs, job_state, states.FAILURES).select(
            "job_id", "state", col("state_sent_at").alias("failed_at")
        )
    )
    errors = (
        lookup_join(
            filter_by_log_level(log_lines, ["ERROR"]), failed_jobs, "job_id", "inner"
        )
        .filter(seconds_between("ts", "failed_at").between(0, lookback.total_seconds()))
        .select(
            "job_id", col("ts").alias("error_at"), "line", "message", "throwable_class"
        )
        .distinct()
    )
    last_errors = last_per_key(
        errors, ["job_id"], ["error_at", "line"], count("*").alias("error_lines")
    )
    return failed_jobs.join(last_errors.drop("line"), "job_id", "left").fillna(
        0, ["error_lines"]
    )
