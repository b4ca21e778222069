"""Resolve the outcomes of batched write requests.

Each outcome function returns one row per request, with the ``outcome`` it would have had if the batch were
processed sequentially in arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import first_match, null_unless, named_struct
from jobflow.functions.identifiers import as_uuid
from jobflow.operators.as_of import join_as_of
from jobflow.operators.job_views import get_jobs_with_payload
from jobflow.operators.keyed import (
    PACKAGE_KEYS,
    first_per_key,
    add_match_flag,
    last_per_key,
    lookup_join,
    prefilter_by_keys,
)
from jobflow.operators.payloads import UPLOAD, keyed_by_payload_id, parse_payload
from jobflow.operators.state_log import keyed_by_job_id, build_job_lookup
from jobflow.sources.scratch import materialize

# Operation names in the request feed.
CREATE = "create"
COMPLETE_UPLOAD = "completeUpload"
UPDATE_PAYLOAD = "updatePayload"
SET_QUOTA = "setQuota"
GET_JOB = "getJob"
GET_ALL_JOBS = "getAllJobs"
GET_PACKAGE_STATE = "getPackageState"
GET_PACKAGE_JOBS = "getPackageJobs"

ARRIVAL_ORDER = ["received_at", "request_id"]


def arrival_position() -> Column:
    """Return a request's position in arrival order as a sortable struct."""
    return struct(ARRIVAL_ORDER)


def arrived_after(since_col: str) -> Column:
    """Check whether the request's position ``at`` is after ``since_col``. A null ``since_col`` precedes all requests."""
    return col(since_col).isNull() | (col(since_col) < col("at"))


def _ensure_since_column(jobs: DataFrame) -> DataFrame:
    """Add a null ``since`` column if missing. Only jobs created in this batch have a creation position."""
    null_position = lit(None).cast("struct<received_at: timestamp, request_id: bigint>")
    return jobs if "since" in jobs.columns else jobs.withColumn("since", null_position)


def filter_by_operation(requests: DataFrame, operation: str) -> DataFrame:
    """Return the requests for one operation, with ``job_id`` lowercased, or null if it is not a valid UUID."""
    return requests.filter(col("operation") == operation).withColumn(
        "job_id", as_uuid(col("job_id"))
    )


def _validate_job_requests(requests: DataFrame, has_valid_body: Column) -> DataFrame:
    """Add a ``rejection`` reason to malformed job requests and set their ``job_id`` to null."""
    rejection = first_match(
        {
            "bad_request": col("organization_id").isNull() | ~has_valid_body,
            "bad_id": col("job_id").isNull(),
        }
    )
    return requests.withColumns(
        {"rejection": rejection, "job_id": when(rejection.isNull(), col("job_id"))}
    )


def validate_create_requests(requests: DataFrame) -> DataFrame:
    """Return the create requests with their payload's type, package and user, and any ``rejection`` reason."""
    return _validate_job_requests(
        parse_payload(filter_by_operation(requests, CREATE), "body"), col("valid")
    ).select(
        *ARRIVAL_ORDER,
        "rejection",
        "job_id",
        "organization_id",
        col("payload_user_id").alias("user_id"),
        "payload_type",
        "package_id",
    )


def first_valid_create_requests(validated: DataFrame) -> DataFrame:
    """Return the earliest valid request per job id from the output of ``validate_create_requests``."""
    return first_per_key(
        validated.filter(col("rejection").isNull()).drop("rejection"),
        ["job_id"],
        ARRIVAL_ORDER,
    )


def creation_outcomes(
    requests: DataFrame, jobs: DataFrame, job_state: DataFrame
) -> DataFrame:
    """Resolve create requests. The first valid one for a new id creates the job; duplicates are accepted as no-ops."""
    validated = materialize(validate_create_requests(requests))
    job_columns = ["organization_id", "user_id", "state"]
    existing_jobs = build_job_lookup(validated, jobs, job_state, "left").select(
        "job_id", struct(job_columns).alias("stored")
    )
    is_upload = col("payload_type") == UPLOAD
    resolved_jobs = (
        first_valid_create_requests(validated)
        .withColumn(
            "state", when(is_upload, states.UPLOADING).otherwise(states.AVAILABLE)
        )
        .join(existing_jobs, "job_id", "left")
        .select(
            "job_id",
            coalesce("stored", struct(job_columns)).alias("job"),
            when(col("stored").isNull(), col("request_id")).alias("creator"),
        )
    )
    creates_job = col("creator") == col("request_id")
    return lookup_join(validated, resolved_jobs, "job_id").select(
        "request_id",
        coalesce("rejection", first_match({"created": creates_job}, "accepted")).alias(
            "outcome"
        ),
        "job_id",
        "job.*",
        when(creates_job, first_match({"upload_queue": is_upload}, "scheduler")).alias(
            "route"
        ),
        "received_at",
        *null_unless(creates_job, "payload_type", "package_id"),
    )


def upload_outcomes(
    requests: DataFrame,
    jobs: DataFrame,
    job_state: DataFrame,
    payloads: DataFrame,
    packages: DataFrame,
    updates: DataFrame | None = None,
    prior_outcomes: DataFrame | None = None,
) -> DataFrame:
    """Resolve upload results. The first for an uploading job with an upload payload completes it; later ones see the new state.

    ``updates`` holds the ``payload_update_outcomes`` of the same batch; each result sees only the earlier updates.
    ``is_latest`` is true if the completed job has no state row dated after the request. Otherwise the log still
    shows the job as uploading, and only the ``prior_outcomes`` of earlier batches prevent a duplicate completion.
    """
    upload_results = json_fields.extract_fields(
        filter_by_operation(requests, COMPLETE_UPLOAD),
        "body",
        succeeded=json_fields.boolean("isSuccess"),
    )
    validated = _validate_job_requests(
        upload_results, col("succeeded").isNotNull()
    ).select(
        arrival_position().alias("at"),
        "rejection",
        "job_id",
        col("organization_id").alias("sender"),
        "succeeded",
    )
    upload = named_struct(
        package_id=when(
            col("valid") & (col("payload_type") == UPLOAD), col("package_id")
        )
    )
    job_lookup = get_jobs_with_payload(
        _ensure_since_column(jobs),
        job_state,
        payloads,
        filter_by_operation(requests, COMPLETE_UPLOAD),
    ).select(
        "job_id",
        "organization_id",
        "payload_id",
        "since",
        "last_entry",
        "last_stored_at",
        upload.alias("upload"),
    )
    job_lookup = job_lookup.withColumn("state", col("last_entry.state"))
    if prior_outcomes is not None:
        superseded = prior_outcomes.filter(~col("is_latest")).groupBy(
            "job_id", "state_sent_at"
        )
        job_lookup = (
            job_lookup.withColumn(
                "state_sent_at",
                when(col("state") == states.UPLOADING, col("last_entry.sent_at")),
            )
            .join(
                superseded.agg(F.max("new_state").alias("result")),
                ["job_id", "state_sent_at"],
                "left",
            )
            .withColumn("state", coalesce("result", "state"))
        )
    enriched = lookup_join(validated, job_lookup, "job_id").withColumn(
        "state", when(arrived_after("since"), col("state"))
    )
    if updates is not None:
        parsed_updates = parse_payload(
            updates.filter(col("outcome") == "applied"), "body"
        )
        enriched = join_as_of(
            enriched,
            parsed_updates.withColumns({"at": arrival_position(), "updated": upload}),
            ["payload_id"],
            "updated",
        )
        enriched = enriched.withColumn("upload", coalesce("updated", "upload"))
    enriched = materialize(enriched.withColumn("package_id", col("upload.package_id")))
    eligible = enriched.filter(
        (col("state") == states.UPLOADING) & col("package_id").isNotNull()
    )

    completes_upload = col("completion.at") == col("at")
    state_on_arrival = when(
        col("completion.at") < col("at"), col("completion.new_state")
    ).otherwise(col("state"))
    outcome = first_match(
        {
            "not_found": col("state").isNull(),
            "completed": completes_upload,
            "ignored": state_on_arrival.isin(states.TERMINAL),
            "bad_state": state_on_arrival != states.UPLOADING,
        },
        "bad_payload",
    )
    return (
        lookup_join(
            enriched,
            _build_completions(first_per_key(eligible, ["job_id"], ["at"]), packages),
            "job_id",
        )
        .withColumns(
            {
                "outcome": coalesce("rejection", outcome),
                "completion": when(completes_upload, col("completion")),
            }
        )
        .select("at.request_id", "job_id", "outcome", "completion.*", "at.received_at")
        .drop("at")
    )


def _build_completions(
    completion_requests: DataFrame, packages: DataFrame
) -> DataFrame:
    """Build a ``completion`` struct per job describing the effects of the request that completes its upload."""
    succeeded = col("succeeded")
    received_at = col("at.received_at")
    # Failures are reported to the package registry under the sender's organization.
    organization_id = when(succeeded, col("organization_id")).otherwise(col("sender"))
    flagged = add_match_flag(
        completion_requests.withColumn("organization_id", organization_id),
        packages,
        PACKAGE_KEYS,
        "registered",
    )
    result_state = first_match({states.NOT_PROCESSING: succeeded}, states.FAILED)
    completion = named_struct(
        at=col("at"),
        new_state=first_match({states.CANCELLED: ~col("registered")}, result_state),
        package_action=when(
            col("registered"),
            first_match({"UPLOAD_COMPLETE": succeeded}, "UPLOAD_FAILED"),
        ),
        result_state=result_state,
        **{name: col(name) for name in (*PACKAGE_KEYS, "last_stored_at")},
        state_sent_at=col("last_entry.sent_at"),
        is_latest=named_struct(sent_at=received_at, created_at=received_at)
        >= struct("last_entry.sent_at", "last_entry.created_at"),
    )
    return flagged.select("job_id", completion.alias("completion"))


def quota_outcomes(requests: DataFrame) -> DataFrame:
    """Resolve quota requests. A request is applied if it has an organization and a 32-bit integer slot count."""
    parsed = json_fields.extract_fields(
        filter_by_operation(requests, SET_QUOTA),
        "body",
        slots=json_fields.integer("slotsAllowed"),
    ).withColumn("slots", col("slots").try_cast("int"))
    outcome = first_match(
        {
            "no_organization": col("organization_id").isNull(),
            "bad_body": col("slots").isNull(),
        },
        "applied",
    )
    return parsed.select(
        "request_id",
        outcome.alias("outcome"),
        "received_at",
        "organization_id",
        "slots",
    )


def apply_quota_updates(quotas: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the quota table with each organization's latest applied request upserted, plus a ``change_kind``."""
    applied = outcomes.filter(col("outcome") == "applied")
    change_kind = first_match(
        {
            "inserted": col("slots_allowed").isNull(),
            "updated": col("slots") != col("slots_allowed"),
        },
        "unchanged",
    )
    return quotas.join(
        last_per_key(applied, ["organization_id"], ARRIVAL_ORDER),
        "organization_id",
        "full",
    ).select(
        "organization_id",
        coalesce("slots", "slots_allowed").alias("slots_allowed"),
        "submitted_at",
        change_kind.alias("change_kind"),
    )


def payload_update_outcomes(
    requests: DataFrame, jobs: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Resolve payload updates. An update is applied if it is valid and its job has a payloads row to replace."""
    updates = filter_by_operation(requests, UPDATE_PAYLOAD)
    target_jobs = prefilter_by_keys(
        keyed_by_job_id(_ensure_since_column(jobs)).select(
            "job_id", "payload_id", "since"
        ),
        updates,
        "job_id",
    )
    parsed = parse_payload(updates, "body").select(
        *ARRIVAL_ORDER, arrival_position().alias("at"), "job_id", "body", "valid"
    )
    enriched = lookup_join(parsed, target_jobs, "job_id")
    enriched = add_match_flag(
        enriched,
        prefilter_by_keys(keyed_by_payload_id(payloads), target_jobs, "payload_id"),
        "payload_id",
        "is_stored",
    )
    outcome = first_match(
        {
            "bad_id": col("job_id").isNull(),
            "unknown_job": col("payload_id").isNull() | ~arrived_after("since"),
            "bad_body": ~col("valid"),
            "no_payload": ~col("is_stored"),
        },
        "applied",
    )
    return enriched.select(
        "request_id",
        outcome.alias("outcome"),
        "received_at",
        "job_id",
        "payload_id",
        "body",
    )


def latest_payload_updates(outcomes: DataFrame) -> DataFrame:
    """Return the latest applied update per payload ``id``: the new ``payload``, ``updated_at`` and ``request_id``."""
    applied = outcomes.filter(col("outcome") == "applied").select(
        col("payload_id").alias("id"),
        col("received_at").alias("updated_at"),
        "request_id",
        col("body").alias("payload"),
    )
    return last_per_key(applied, ["id"], ["updated_at", "request_id"])
