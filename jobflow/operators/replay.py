"""Build the responses to a mixed batch as if its requests were processed sequentially in arrival order.

Writes are resolved first, each tagged with the arrival position at which it takes effect. Each read request
then sees the stored tables plus the writes that precede its own position.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from jobflow.functions.columns import first_match, named_struct
from jobflow.operators import ordered
from jobflow.operators import requests as kinds
from jobflow.operators.as_of import max_over_active_intervals
from jobflow.operators.keyed import first_per_key, lookup_join, prefilter_by_keys
from jobflow.operators.packages import (
    DATASET_PACKAGE_KEY,
    inferred_state,
    prefilter_by_packages,
    with_package_state_dataset,
)
from jobflow.operators.paging import page_summaries_as_of
from jobflow.operators.requests import (
    arrived_after,
    filter_by_operation,
    arrival_position,
)
from jobflow.operators.state_log import (
    build_job_lookup,
    subset_with_current_state,
    with_current_state,
)

RESPONSE_COLUMNS = [
    "request_id",
    "operation",
    "outcome",
    "state",
    "job_count",
    "next_cursor",
]


@dataclass(frozen=True)
class WriteBatchResult:
    """The outcomes of a batch's write requests, and the tables including the rows the batch inserted.

    ``jobs`` has an extra ``since`` column: the arrival position of the request that created the job.
    """

    creations: DataFrame
    updates: DataFrame
    uploads: DataFrame
    quota_changes: DataFrame
    jobs: DataFrame
    job_state: DataFrame
    payloads: DataFrame


def build_responses(
    requests: DataFrame, write_result: WriteBatchResult, quotas: DataFrame
) -> DataFrame:
    """Return the ``RESPONSE_COLUMNS`` for every request. ``quotas`` is the snapshot from before the batch."""
    applied_quotas = write_result.quota_changes.filter("outcome = 'applied'").select(
        "organization_id", arrival_position().alias("since")
    )
    orgs_with_quota = quotas.select("organization_id").unionByName(
        applied_quotas, allowMissingColumns=True
    )
    orgs_with_quota = first_per_key(
        orgs_with_quota, ["organization_id"], ["since"]
    ).select("organization_id", struct("since").alias("quota"))
    # Updating a job without a payloads row is a no-op, not a client error.
    write_outcome = first_match(
        {"applied": col("outcome").isin("applied", "no_payload")}, "rejected"
    ).alias("outcome")
    by_operation = {
        kinds.CREATE: _with_state_as_of_position(
            write_result.creations.withColumn("at", arrival_position()), write_result
        ),
        kinds.COMPLETE_UPLOAD: write_result.uploads.withColumnRenamed(
            "new_state", "state"
        ),
        kinds.UPDATE_PAYLOAD: write_result.updates.select("request_id", write_outcome),
        kinds.SET_QUOTA: write_result.quota_changes.select("request_id", write_outcome),
        kinds.GET_JOB: _job_responses(
            _requests_with_quota_flag(requests, kinds.GET_JOB, orgs_with_quota),
            write_result,
        ),
        kinds.GET_ALL_JOBS: _job_count_responses(
            _requests_with_quota_flag(requests, kinds.GET_ALL_JOBS, orgs_with_quota),
            write_result,
        ),
        kinds.GET_PACKAGE_STATE: _package_state_responses(
            _requests_with_quota_flag(
                requests, kinds.GET_PACKAGE_STATE, orgs_with_quota
            ),
            write_result,
        ),
        kinds.GET_PACKAGE_JOBS: page_summaries_as_of(
            requests, write_result.jobs, write_result.job_state, write_result.payloads
        ),
    }
    response_dfs = [
        df.withColumn("operation", lit(operation))
        for operation, df in by_operation.items()
    ]
    response_dfs.append(
        requests.filter(~col("operation").isin(*by_operation)).withColumn(
            "outcome", lit("bad_request")
        )
    )
    projected_dfs = [
        df.select([name for name in RESPONSE_COLUMNS if name in df.columns])
        for df in response_dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projected_dfs
    ).select(RESPONSE_COLUMNS)


def _requests_with_quota_flag(
    requests: DataFrame, operation: str, orgs_with_quota: DataFrame
) -> DataFrame:
    """Return an operation's requests with ``has_quota``: whether the organization had a quota on arrival."""
    operation_requests = filter_by_operation(requests, operation).select(
        "request_id", arrival_position().alias("at"), "job_id", *DATASET_PACKAGE_KEY
    )
    has_quota = col("quota").isNotNull() & arrived_after("quota.since")
    return (
        lookup_join(operation_requests, orgs_with_quota, "organization_id")
        .withColumn("has_quota", has_quota)
        .drop("quota")
    )


def _upload_completions(write_result: WriteBatchResult) -> DataFrame:
    """Return each job's upload ``completion``: its position and new state (null if a later row supersedes it)."""
    state = when(col("is_latest"), col("new_state"))
    completed = write_result.uploads.filter("outcome = 'completed'")
    return completed.select(
        "job_id", named_struct(at=arrival_position(), state=state).alias("completion")
    )


def _with_state_as_of_position(
    df: DataFrame, write_result: WriteBatchResult
) -> DataFrame:
    """Update ``state`` from the job's initial state to its state as of each row's arrival position."""
    completion_state = when(col("completion.at") < col("at"), col("completion.state"))
    return lookup_join(df, _upload_completions(write_result), "job_id").withColumn(
        "state", coalesce(completion_state, "state")
    )


def _job_responses(requests: DataFrame, write_result: WriteBatchResult) -> DataFrame:
    job_lookup = build_job_lookup(
        requests, write_result.jobs, write_result.job_state
    ).select("job_id", "state", "since")
    outcome = first_match(
        {
            "bad_id": col("job_id").isNull(),
            "no_organization": ~col("has_quota"),
            "no_job": col("state").isNull() | ~arrived_after("since"),
        },
        "ok",
    )
    responses = _with_state_as_of_position(
        lookup_join(requests, job_lookup, "job_id"), write_result
    )
    return responses.withColumns(
        {"outcome": outcome, "state": when(outcome == "ok", col("state"))}
    )


def _job_count_responses(
    requests: DataFrame, write_result: WriteBatchResult
) -> DataFrame:
    count_deltas = (
        subset_with_current_state(
            prefilter_by_keys(write_result.jobs, requests, "organization_id"),
            write_result.job_state,
        )
        .groupBy("organization_id", col("since").alias("at"))
        .agg(count("*").alias("added"))
    )
    timeline = requests.unionByName(count_deltas, allowMissingColumns=True)
    running_totals = ordered.with_window_measures(
        timeline,
        ["organization_id"],
        ["at"],
        total=ordered.running_total(zeroifnull("added")),
    )
    has_quota = col("has_quota")
    return running_totals.filter(col("request_id").isNotNull()).withColumns(
        {
            "outcome": first_match({"ok": has_quota}, "no_organization"),
            "job_count": when(has_quota, col("total")),
        }
    )


def _package_state_responses(
    requests: DataFrame, write_result: WriteBatchResult
) -> DataFrame:
    """Build package state responses. A job counts only while its payload names the dataset and is not an append."""
    jobs, job_state, payloads = prefilter_by_packages(
        requests, write_result.jobs, write_result.job_state, write_result.payloads
    )
    intervals = lookup_join(
        _job_state_versions(jobs, job_state, write_result),
        _payload_validity_intervals(payloads, write_result.updates),
        "payload_id",
        "inner",
    )
    intervals = intervals.withColumn("since", greatest("since", "at"))
    latest = max_over_active_intervals(
        requests.dropna(subset=DATASET_PACKAGE_KEY), intervals, DATASET_PACKAGE_KEY
    )
    outcome = first_match(
        {"no_organization": ~col("has_quota"), "no_job": col("value").isNull()}, "ok"
    )
    state = when(outcome == "ok", inferred_state(col("value.state")))
    return requests.join(latest, "at", "left").withColumns(
        {"outcome": outcome, "state": state}
    )


def _job_state_versions(
    jobs: DataFrame, job_state: DataFrame, write_result: WriteBatchResult
) -> DataFrame:
    """Return job states valid from ``since``, each in a ``value`` that sorts by when the job's newest row was stored."""

    def build_version(sort_key: Column, step: int, state: Column) -> Column:
        return named_struct(stored=sort_key, step=lit(step), state=state)

    def build_sort_key(
        created_at: Column, request_id: Column, row_id: Column
    ) -> Column:
        return named_struct(
            unknown=created_at.isNull(),
            created_at=created_at,
            request_id=request_id,
            id=row_id,
        )

    newest_row = F.max(struct(col("created_at").isNull(), "created_at", "id")).alias(
        "newest"
    )
    initial_key = build_sort_key(
        col("newest.created_at"), col("since.request_id"), col("newest.id")
    )
    completed_at = col("completion.at")
    completion_key = greatest(
        initial_key,
        build_sort_key(
            completed_at["received_at"], completed_at["request_id"], lit("")
        ),
    )
    versions = [
        named_struct(
            since=col("since"), value=build_version(initial_key, 0, col("state"))
        ),
        named_struct(
            since=completed_at,
            value=build_version(
                completion_key, 1, coalesce("completion.state", "state")
            ),
        ),
    ]
    applicable_versions = when(completed_at.isNull(), array(versions[0])).otherwise(
        array(*versions)
    )
    return (
        with_current_state(jobs, job_state, newest_row)
        .join(_upload_completions(write_result), "job_id", "left")
        .select("organization_id", "payload_id", inline(applicable_versions))
        .groupBy("organization_id", "payload_id", "since")
        .agg(F.max("value").alias("value"))
    )


def _payload_validity_intervals(payloads: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dataset and validity interval (``at`` to ``until``) of each payload version affecting package state."""
    package_payloads = payloads.filter(col("package_id").isNotNull())
    applied_updates = updates.filter("outcome = 'applied'").select(
        "payload_id", col("body").alias("payload"), arrival_position().alias("at")
    )
    versions = package_payloads.select(
        "payload_id", "payload", "package_id"
    ).unionByName(applied_updates, allowMissingColumns=True)
    intervals = ordered.with_window_measures(
        with_package_state_dataset(versions).drop("payload"),
        ["payload_id"],
        ["at"],
        next=ordered.next_row("at"),
        stored_package=ordered.max_before(col("package_id")),
    )
    package_id = coalesce("package_id", "stored_package").alias("package_id")
    intervals = intervals.select(
        "payload_id", package_id, "dataset_id", "at", col("next.at").alias("until")
    )
    return intervals.dropna(subset=["package_id", "dataset_id"])
