"""Detect jobs stuck in a state, select uploads to resend and classify upload queue messages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

from jobflow import states
from jobflow.functions.columns import first_match
from jobflow.functions.documents import manifest_json
from jobflow.functions.times import timestamp_literal
from jobflow.operators import ordered
from jobflow.operators.keyed import lookup_join
from jobflow.operators.manifests import parse_manifest
from jobflow.operators.payloads import UPLOAD, with_payload
from jobflow.operators.state_log import keyed_by_job_id, build_job_lookup, log_entry
from jobflow.sources.scratch import materialize

MAX_TRIES = 10


def stuck_jobs(
    jobs: DataFrame,
    job_state: DataFrame,
    monitored_states: list[str],
    cutoff: datetime,
    max_tries: int = MAX_TRIES,
) -> DataFrame:
    """Return jobs still in a monitored state that they entered by ``cutoff``; each such entry counts as a try."""
    stats_map_args = []
    for state in monitored_states:
        entered_at = when(
            (col("state") == state) & (col("sent_at") <= timestamp_literal(cutoff)),
            col("sent_at"),
        )
        stats_map_args += [
            lit(state),
            struct(
                count(entered_at).alias("tries"),
                F.min(entered_at).alias("first_sent_at"),
            ),
        ]
    per_job = job_state.groupBy("job_id").agg(
        F.max(log_entry())["state"].alias("state"),
        create_map(stats_map_args).alias("entries"),
    )
    stuck_jobs = per_job.withColumn(
        "entries", try_element_at("entries", "state")
    ).filter(col("entries.tries") > 0)
    return (
        stuck_jobs.join(keyed_by_job_id(jobs), "job_id")
        .select("job_id", "organization_id", "payload_id", "state", "entries.*")
        .withColumn("exhausted", col("tries") > max_tries)
    )


def resend_decisions(
    stuck_jobs: DataFrame, payloads: DataFrame, space: int
) -> DataFrame:
    """Select up to ``space`` of the longest-stuck uploads for a manifest resend and defer the rest."""
    ranked = ordered.with_global_row_number(
        stuck_jobs, ["first_sent_at", "job_id"], "place"
    )
    outcome = first_match(
        {
            "deferred": col("place") > space,
            "resent": col("valid") & (col("payload_type") == UPLOAD),
        },
        "bad_payload",
    )
    return with_payload(ranked, payloads).select(
        "job_id",
        "tries",
        "first_sent_at",
        outcome.alias("outcome"),
        when(outcome == "resent", manifest_json()).alias("manifest"),
    )


def classify_queued_uploads(
    upload_queue: DataFrame, jobs: DataFrame, job_state: DataFrame
) -> DataFrame:
    """Classify each queued upload message as needed or as wasting queue capacity that a resend could use."""
    messages = materialize(
        parse_manifest(upload_queue).select(
            "message_id", "job_id", struct("sent_at", "message_id").alias("at")
        )
    )
    first_messages = (
        messages.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("at").alias("first_at"))
    )
    job_lookup = first_messages.join(
        build_job_lookup(messages, jobs, job_state), "job_id"
    )
    verdict = first_match(
        {
            "unreadable": col("job_id").isNull(),
            "unknown_job": col("state").isNull(),
            "obsolete": col("state") != states.UPLOADING,
            "repeat": col("at") > col("first_at"),
        },
        "needed",
    )
    return lookup_join(messages, job_lookup, "job_id").select(
        "message_id", "job_id", verdict.alias("verdict")
    )
