"""Apply batches of requests that modify jobs, payloads and quotas.

Each job records outcomes by request id and skips requests that already have one, so repeated or
overlapping batches are safe. Only the outcomes of new requests are returned.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, greatest, lit, try_add

from jobflow import states
from jobflow.functions.columns import named_struct
from jobflow.functions.documents import manifest_json
from jobflow.functions.times import add_micros
from jobflow.operators import ordered, replay
from jobflow.operators import requests as decide
from jobflow.plans.current_states import read_current_state_tables
from jobflow.plans.writes import (
    next_created_at,
    cancelled_if,
    drop_superseded,
    patch_table,
    quarantine,
    enqueue_uploads,
    build_state_rows,
    filter_unrecorded,
)
from jobflow.sources.schemas import TASK_ID
from jobflow.sources.scratch import materialize
from jobflow.sources.store import Change, Store, Tables

CREATE_OUTCOMES = "create_outcomes"
UPLOAD_OUTCOMES = "upload_outcomes"
QUOTA_OUTCOMES = "quota_outcomes"
PAYLOAD_UPDATE_OUTCOMES = "payload_update_outcomes"
REJECTED_REQUESTS = "rejected_requests"
PACKAGE_ACTIONS = "package_actions"
REQUEST_RESPONSES = "request_answers"

_ACCEPTED_OUTCOMES = [
    "created",
    "accepted",
    "completed",
    "ignored",
    "applied",
    "no_payload",
]


def apply_in_order(store: Store, requests: DataFrame) -> None:
    """Apply a mixed batch in one transaction, as if sequentially in arrival order. Read requests are skipped."""
    with store.change() as change:
        _apply_write_requests(store, change, requests)


def replay_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Like ``apply_in_order``, but also record the point-in-time response to every request, including reads."""
    with store.change() as change:
        new_requests = _filter_new_requests(change, requests, REQUEST_RESPONSES)
        responses = replay.build_responses(
            new_requests,
            _apply_write_requests(store, change, new_requests),
            change.before.read("organization_quota"),
        )
        return change.append(REQUEST_RESPONSES, responses).result()


def create_jobs(store: Store, requests: DataFrame) -> DataFrame:
    """Insert the payload, job and initial state for each new job id, and enqueue the upload manifests."""
    with store.change() as change:
        outcomes, created_jobs = _process_create_requests(store, change, requests)
        _quarantine_rejected_requests(change, requests, outcomes)
        for table, df in _build_insert_rows(created_jobs).items():
            change.append(table, df.drop("since"))
    return outcomes


def complete_uploads(store: Store, requests: DataFrame) -> DataFrame:
    """Complete or fail uploading jobs, notify the package registry, and cancel jobs whose package was deleted."""
    with store.change() as change:
        tables = read_current_state_tables(
            store, "jobs", "job_state", "payloads", "packages"
        )
        decisions = decide.upload_outcomes(
            _filter_new_requests(change, requests, UPLOAD_OUTCOMES), *tables
        )
        outcomes = change.append(UPLOAD_OUTCOMES, decisions).result()
        now = col("received_at")
        _quarantine_rejected_requests(change, requests, outcomes)
        change.append(
            "job_state",
            _upload_result_state_rows(
                outcomes, greatest(now, "state_sent_at"), next_created_at(now)
            ),
        )
        _apply_upload_completions(change, outcomes)
    return outcomes


def set_quotas(store: Store, requests: DataFrame) -> DataFrame:
    """Upsert each organization's quota from its latest valid request across all batches."""
    with store.change() as change:
        outcomes = change.append(
            QUOTA_OUTCOMES,
            decide.quota_outcomes(
                _filter_new_requests(change, requests, QUOTA_OUTCOMES)
            ),
        ).result()
        _quarantine_rejected_requests(change, requests, outcomes)
        _upsert_quotas(change, outcomes)
    return outcomes


def update_payloads(store: Store, requests: DataFrame) -> DataFrame:
    """Overwrite each payload's text with the latest valid update to any of its jobs, across all batches."""
    with store.change() as change:
        new_requests = _filter_new_requests(change, requests, PAYLOAD_UPDATE_OUTCOMES)
        decisions = decide.payload_update_outcomes(
            new_requests, *change.before.read_all("jobs", "payloads")
        )
        outcomes = change.append(PAYLOAD_UPDATE_OUTCOMES, decisions).result()
        _quarantine_rejected_requests(change, requests, outcomes)
        _replace_payload_texts(change, outcomes)
    return outcomes


def _apply_write_requests(
    store: Store, change: Change, requests: DataFrame
) -> replay.WriteBatchResult:
    """Apply write requests in dependency order: job creations, then payload updates, then upload results."""
    quota_changes = change.append(
        QUOTA_OUTCOMES,
        decide.quota_outcomes(_filter_new_requests(change, requests, QUOTA_OUTCOMES)),
    )
    create_outcomes, created_jobs = _process_create_requests(store, change, requests)
    inserts = _build_insert_rows(created_jobs)
    jobs, current_states, payloads = [
        existing_df.unionByName(new_df, allowMissingColumns=True)
        for existing_df, new_df in zip(
            read_current_state_tables(store, *inserts), inserts.values()
        )
    ]
    decisions = decide.payload_update_outcomes(
        _filter_new_requests(change, requests, PAYLOAD_UPDATE_OUTCOMES), jobs, payloads
    )
    update_outcomes = change.append(PAYLOAD_UPDATE_OUTCOMES, decisions).result()
    _replace_payload_texts(change, update_outcomes, inserts["payloads"])
    _upsert_quotas(change, quota_changes.result())

    new_requests = _filter_new_requests(change, requests, UPLOAD_OUTCOMES)
    packages = change.before.read("packages")
    prior_outcomes = (
        change.before.read(UPLOAD_OUTCOMES)
        if change.before.has(UPLOAD_OUTCOMES)
        else None
    )
    decisions = decide.upload_outcomes(
        new_requests,
        jobs,
        current_states,
        payloads,
        packages,
        update_outcomes,
        prior_outcomes,
    )
    upload_outcomes = change.append(UPLOAD_OUTCOMES, decisions).result()
    now = col("received_at")
    # An existing row with the same sent_at and created_at would win the tie on its random id, so add a microsecond.
    is_tie = col("is_latest") & (col("state_sent_at") == now) & col("since").isNull()
    enriched_uploads = upload_outcomes.join(
        inserts["jobs"].select(col("id").alias("job_id"), "since"), "job_id", "left"
    )
    result_states = _upload_result_state_rows(
        enriched_uploads, now, add_micros(now, is_tie.cast("int"))
    )
    change.append("job_state", inserts["job_state"].unionByName(result_states))
    _apply_upload_completions(change, upload_outcomes, inserts["jobs"].drop("since"))

    outcomes = create_outcomes, update_outcomes, upload_outcomes, quota_changes.result()
    _quarantine_rejected_requests(change, requests, *outcomes)
    return replay.WriteBatchResult(
        *outcomes,
        jobs,
        change.before.read("job_state").unionByName(inserts["job_state"]),
        payloads,
    )


def _filter_new_requests(
    change: Change, requests: DataFrame, outcomes_table: str
) -> DataFrame:
    return filter_unrecorded(change.before, requests, outcomes_table, "request_id")


def _process_create_requests(
    store: Store, change: Change, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Record the outcomes of create requests and enqueue new uploads. Returns the outcomes and the created jobs."""
    decisions = decide.creation_outcomes(
        _filter_new_requests(change, requests, CREATE_OUTCOMES),
        *read_current_state_tables(store, "jobs", "job_state"),
    )
    outcomes = change.append(CREATE_OUTCOMES, decisions).result()
    created_jobs = _with_payload_rows(change.before, requests, outcomes)
    uploads = created_jobs.filter(col("route") == "upload_queue")
    enqueue_uploads(
        change,
        uploads,
        concat(lit("created-"), "job_id"),
        col("received_at"),
        manifest_json(),
    )
    return outcomes, created_jobs


def _with_payload_rows(
    tables: Tables, requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the created jobs with their ``payload`` and a newly assigned ``payload_id``."""
    numbered = ordered.with_global_row_number(
        outcomes.filter(col("outcome") == "created"), decide.ARRIVAL_ORDER, "number"
    )
    bodies = requests.filter(col("operation") == decide.CREATE).select(
        "request_id", col("body").alias("payload")
    )
    payload_id = _unused_payload_id(tables, col("number"))
    return materialize(
        numbered.join(bodies, "request_id").withColumn("payload_id", payload_id)
    )


def _unused_payload_id(tables: Tables, offset: Column) -> Column:
    """Return an id above all existing or referenced payload ids, or below them on 64-bit overflow."""
    used_ids = (
        tables.read("payloads")
        .select("id")
        .union(tables.read("jobs").select("payload_id"))
    )
    id_bounds = used_ids.agg(
        named_struct(least=F.min("id"), greatest=greatest(F.max("id"), lit(0)))
    ).scalar()
    return coalesce(try_add(id_bounds["greatest"], offset), id_bounds["least"] - offset)


def _build_insert_rows(created_jobs: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to insert, keyed by table. In ``jobs``, ``since`` is the create request's arrival position."""
    now = col("received_at")
    audit_columns = [now.alias("created_at"), now.alias("updated_at")]
    payloads = created_jobs.select(
        col("payload_id").alias("id"), "payload", "package_id", *audit_columns
    )
    jobs = created_jobs.select(
        col("job_id").alias("id"),
        "organization_id",
        "user_id",
        "payload_id",
        lit(False).alias("completed"),
        lit(None).cast(TASK_ID).alias("task_id"),
        lit(None).cast("timestamp").alias("submitted_at"),
        *audit_columns,
        decide.arrival_position().alias("since"),
    )
    initial_states = build_state_rows(
        created_jobs,
        "request",
        [col("state")],
        sent_at=now,
        created_at=now,
        sequence=col("request_id"),
    )
    return {"jobs": jobs, "job_state": initial_states, "payloads": payloads}


def _upload_result_state_rows(
    outcomes: DataFrame, sent_at: Column, created_at: Column
) -> DataFrame:
    return build_state_rows(
        outcomes.filter(col("outcome") == "completed"),
        "request",
        [col("result_state"), cancelled_if(col("new_state") == states.CANCELLED)],
        sent_at=sent_at,
        created_at=created_at,
        sequence=col("request_id"),
    )


def _apply_upload_completions(
    change: Change, outcomes: DataFrame, new_jobs: DataFrame | None = None
) -> None:
    completed = outcomes.filter(col("outcome") == "completed")
    now = col("received_at")
    flags = completed.select(
        col("job_id").alias("id"), lit(True).alias("completed"), now.alias("updated_at")
    )
    actions = completed.filter(col("package_action").isNotNull()).select(
        "organization_id",
        "package_id",
        "package_action",
        "job_id",
        now.alias("sent_at"),
    )
    patch_table(change, "jobs", flags, ["id"], new_jobs)
    change.append(PACKAGE_ACTIONS, actions)


def _effective_updates(
    change: Change, outcomes: DataFrame, table: str, key: str
) -> DataFrame:
    return drop_superseded(
        change.before,
        outcomes,
        table,
        col("outcome") == "applied",
        [key],
        decide.ARRIVAL_ORDER,
    )


def _upsert_quotas(change: Change, outcomes: DataFrame) -> None:
    updates = _effective_updates(change, outcomes, QUOTA_OUTCOMES, "organization_id")
    quotas = decide.apply_quota_updates(
        change.before.read("organization_quota"), updates
    )
    changed = quotas.filter(col("change_kind") != "unchanged").drop("change_kind")
    change.upsert("organization_quota", changed, ["organization_id"])


def _replace_payload_texts(
    change: Change, outcomes: DataFrame, new_payloads: DataFrame | None = None
) -> None:
    latest_updates = decide.latest_payload_updates(
        _effective_updates(change, outcomes, PAYLOAD_UPDATE_OUTCOMES, "payload_id")
    )
    patch_table(
        change, "payloads", latest_updates.drop("request_id"), ["id"], new_payloads
    )


def _quarantine_rejected_requests(
    change: Change, requests: DataFrame, *outcomes: DataFrame
) -> None:
    all_outcomes = reduce(
        DataFrame.union, [df.select("request_id", "outcome") for df in outcomes]
    )
    quarantine(
        change,
        REJECTED_REQUESTS,
        requests,
        all_outcomes.filter(~col("outcome").isin(_ACCEPTED_OUTCOMES)),
        "request_id",
    )
