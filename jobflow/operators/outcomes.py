"""Job outcome metrics: success rates, upload volume, time to readiness and failure streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    grouping,
    lit,
    struct,
    try_divide,
    try_sum,
    when,
    zeroifnull,
)

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import first_match
from jobflow.functions.times import seconds_between
from jobflow.operators import ordered
from jobflow.operators.job_views import get_jobs_in_states
from jobflow.operators.keyed import PACKAGE_KEYS, lookup_join
from jobflow.operators.payloads import (
    UPLOAD,
    WORKFLOW,
    valid_payloads,
    with_stored_package_id,
)
from jobflow.operators.state_log import keyed_by_job_id, with_current_state


def outcome_rollup(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Count job outcomes by payload type and file type, with payload type subtotals and a grand total."""
    parsed_payloads = valid_payloads(
        payloads, file_type=json_fields.string("fileType")
    ).fillna("(none)", ["file_type"])
    state = col("state")
    counts = {
        "job_count": F.count("*"),
        "succeeded": count_if(state.isin(states.SUCCESSES)),
        "failed": count_if(state.isin(states.FAILURES)),
        "cancelled": count_if(state == states.CANCELLED),
    }
    detail_level = (2 - grouping("payload_type") - grouping("file_type")).cast("int")
    # Pre-aggregate before the rollup, which would otherwise triple every job row. A row of zero counts
    # guarantees a grand total even for empty input.
    zero_counts = jobs.sparkSession.range(1, numPartitions=1).select(
        [lit(0).alias(name) for name in counts]
    )
    return (
        lookup_join(
            with_current_state(jobs, job_state), parsed_payloads, "payload_id", "inner"
        )
        .groupBy("payload_type", "file_type")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .unionByName(zero_counts, allowMissingColumns=True)
        .rollup("payload_type", "file_type")
        .agg(
            detail_level.alias("detail_level"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .filter((col("job_count") > 0) | (col("detail_level") == 0))
        .select("detail_level", "payload_type", "file_type", *counts)
        .withColumn(
            "failure_rate", try_divide("failed", col("succeeded") + col("failed"))
        )
    )


def upload_volume(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Total the successful uploads and their packages, files and bytes per dataset, counting shared payloads once."""
    uploads = valid_payloads(
        payloads,
        [UPLOAD],
        files=json_fields.list_length("files"),
        size=json_fields.integer("size"),
    )
    successful_payloads = (
        get_jobs_in_states(jobs, job_state, states.SUCCESSES)
        .select("organization_id", "payload_id")
        .distinct()
    )
    return (
        lookup_join(successful_payloads, uploads, "payload_id", "inner")
        .groupBy("organization_id", "dataset_id")
        .agg(
            F.count("*").alias("uploads"),
            count_distinct("package_id").alias("package_count"),
            F.sum(zeroifnull("files")).alias("file_count"),
            try_sum(greatest("size", lit(0))).alias("total_bytes"),
        )
    )


def time_to_ready(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """For each upload, find the first workflow success on its package at or after the upload's start.

    Uploads and successes are sorted into one timeline per package, which avoids a many-to-many join.
    """
    is_success = col("state") == states.SUCCEEDED
    events = (
        job_state.filter(col("state").isin(states.UPLOADING, states.SUCCEEDED))
        .groupBy(
            "job_id", is_success.alias("is_success"), when(is_success, col("sent_at"))
        )
        .agg(F.min("sent_at").alias("at"))
    )
    jobs_with_payloads = lookup_join(
        keyed_by_job_id(jobs),
        valid_payloads(payloads, [UPLOAD, WORKFLOW]),
        "payload_id",
        "inner",
    )
    timeline = (
        lookup_join(events, jobs_with_payloads, "job_id", "inner")
        .filter(
            col("payload_type") == first_match({WORKFLOW: col("is_success")}, UPLOAD)
        )
        .select("job_id", *PACKAGE_KEYS, "at", "is_success")
    )
    success_event = when(col("is_success"), struct("at", "job_id"))
    return (
        ordered.with_window_measures(
            timeline,
            PACKAGE_KEYS,
            ["at", "is_success", "job_id"],
            ready=ordered.min_after(success_event),
        )
        .filter(~col("is_success"))
        .select(
            "job_id",
            *PACKAGE_KEYS,
            col("at").alias("started_at"),
            col("ready.job_id").alias("workflow_job_id"),
            col("ready.at").alias("ready_at"),
            seconds_between("at", "ready.at").alias("latency_seconds"),
        )
    )


def failure_streaks(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Find streaks of two or more failed jobs on a package by grouping failures by their next success."""
    finished_jobs = with_stored_package_id(
        get_jobs_in_states(jobs, job_state, states.TERMINAL), payloads
    ).select(
        *PACKAGE_KEYS,
        "state_sent_at",
        "job_id",
        col("state").isin(states.FAILURES).alias("failed"),
    )
    order_cols = ["state_sent_at", "job_id"]
    success_event = when(~col("failed"), struct(order_cols))
    return (
        ordered.with_window_measures(
            finished_jobs,
            PACKAGE_KEYS,
            order_cols,
            next_success=ordered.min_after(success_event),
        )
        .filter("failed")
        .groupBy(*PACKAGE_KEYS, "next_success")
        .agg(
            F.min(struct(order_cols)).alias("first"),
            F.count("*").alias("failed_jobs"),
            F.max("state_sent_at").alias("ended_at"),
        )
        .filter(col("failed_jobs") > 1)
        .select(
            col("first.job_id").alias("first_job_id"),
            *PACKAGE_KEYS,
            "failed_jobs",
            col("first.state_sent_at").alias("started_at"),
            "ended_at",
            col("next_success").isNotNull().alias("recovered"),
        )
    )
