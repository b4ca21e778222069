"""Infer package states from jobs and reconcile them with the package registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import first_match, map_value
from jobflow.operators.keyed import (
    PACKAGE_KEYS,
    add_match_flag,
    last_per_key,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.payloads import (
    EXPORT,
    UPLOAD,
    WORKFLOW,
    keyed_by_payload_id,
    valid_payloads,
)
from jobflow.operators.state_log import keyed_by_job_id, with_current_state

DATASET_PACKAGE_KEY = ["organization_id", "dataset_id", "package_id"]


def prefilter_by_packages(
    target_packages: DataFrame,
    jobs: DataFrame,
    job_state: DataFrame,
    payloads: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prefilter jobs, state log and payloads by the ``package_id`` values in ``target_packages``.

    The filter is approximate, so a few rows from other packages may remain.
    """
    filtered_payloads = prefilter_by_keys(
        keyed_by_payload_id(payloads),
        target_packages.dropna(subset="package_id"),
        "package_id",
    )
    filtered_jobs = prefilter_by_keys(
        keyed_by_job_id(jobs), filtered_payloads, "payload_id"
    )
    return (
        filtered_jobs,
        prefilter_by_keys(job_state, filtered_jobs, "job_id"),
        filtered_payloads,
    )


def with_package_state_dataset(payloads: DataFrame) -> DataFrame:
    """Add the ``dataset_id`` of each payload whose jobs determine its package's state; null otherwise.

    Appends do not affect package state. They are identified by their list of channels, regardless of type.
    """
    parsed_payloads = json_fields.extract_fields(
        payloads,
        "payload",
        dataset_id=json_fields.integer("datasetId"),
        is_append=json_fields.is_present("channels"),
    )
    return parsed_payloads.withColumn(
        "dataset_id", when(~col("is_append"), col("dataset_id"))
    ).drop("is_append")


def inferred_state(job_state: Column) -> Column:
    """Map the state of a package's latest job to a package state."""
    return coalesce(
        map_value(job_state, states.INFERRED_PACKAGE_STATE), lit("UNAVAILABLE")
    )


def infer_package_states(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Infer each package's state from the current state of its most recently created job."""
    parsed_payloads = with_package_state_dataset(
        keyed_by_payload_id(payloads).filter(col("package_id").isNotNull())
    )
    relevant_payloads = parsed_payloads.filter(col("dataset_id").isNotNull()).select(
        "payload_id", "dataset_id", "package_id"
    )
    recency_key = F.max(struct(col("created_at").isNull(), "created_at", "id")).alias(
        "recorded"
    )
    candidate_jobs = lookup_join(
        with_current_state(jobs, job_state, recency_key),
        relevant_payloads,
        "payload_id",
        "inner",
    )
    latest_jobs = last_per_key(
        candidate_jobs.select(*DATASET_PACKAGE_KEY, "recorded", "job_id", "state"),
        DATASET_PACKAGE_KEY,
        ["recorded"],
    )
    return lookup_join(latest_jobs, quotas, "organization_id", "left_semi").select(
        *DATASET_PACKAGE_KEY,
        "job_id",
        "state",
        inferred_state(col("state")).alias("package_state")
    )


def find_state_drift(
    packages: DataFrame, jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Find packages whose registered state differs from the state published by their jobs' latest state row."""
    relevant_payloads = valid_payloads(payloads, [UPLOAD, WORKFLOW, EXPORT])
    candidate_jobs = lookup_join(
        with_current_state(jobs, job_state), relevant_payloads, "payload_id", "inner"
    )
    latest_jobs = last_per_key(
        candidate_jobs.select(*PACKAGE_KEYS, "last_entry", "job_id", "payload_type"),
        PACKAGE_KEYS,
        ["last_entry"],
    )
    state = col("last_entry.state")
    expected_state = first_match(
        {"UPLOAD_FAILED": (state == states.FAILED) & (col("payload_type") == UPLOAD)},
        map_value(state, states.PUBLISHED_PACKAGE_STATE),
    )
    return (
        packages.join(latest_jobs, PACKAGE_KEYS)
        .select(
            *PACKAGE_KEYS,
            col("state").alias("register_state"),
            expected_state.alias("expected_state"),
            "job_id"
        )
        .filter(
            col("expected_state").isNotNull()
            & ~col("register_state").eqNullSafe(col("expected_state"))
        )
    )


def find_jobs_to_purge(
    payloads: DataFrame, jobs: DataFrame, packages: DataFrame
) -> DataFrame:
    """Find jobs whose payload is used only by completed jobs, and only for packages that are no longer registered."""
    job_refs = keyed_by_job_id(jobs).select(
        "job_id", "payload_id", "organization_id", "completed"
    )
    payload_usage = job_refs.groupBy("payload_id", "organization_id").agg(
        bool_and("completed").alias("completed")
    )
    payload_usage = lookup_join(
        payload_usage,
        valid_payloads(payloads).select("payload_id", "package_id"),
        "payload_id",
        "inner",
    )
    payloads_to_purge = (
        add_match_flag(payload_usage, packages, PACKAGE_KEYS, "registered")
        .groupBy("payload_id", "package_id")
        .agg(bool_and(col("completed") & ~col("registered")).alias("unwanted"))
        .filter("unwanted")
    )
    return lookup_join(job_refs, payloads_to_purge, "payload_id", "inner").select(
        "job_id", "payload_id", "package_id"
    )


def purge_summary(purged_jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Count the jobs and state rows deleted with each purged payload."""
    return (
        purged_jobs.join(
            prefilter_by_keys(job_state, purged_jobs, "job_id")
            .groupBy("job_id")
            .count(),
            "job_id",
            "left",
        )
        .groupBy("payload_id", "package_id")
        .agg(
            count("*").alias("removed_jobs"),
            zeroifnull(F.sum("count")).alias("removed_state_rows"),
        )
    )
