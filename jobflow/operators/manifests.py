"""Parse, build and reconcile manifests, the JSON instructions for a task or the upload consumer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, nullif, regexp_extract, struct, when

from jobflow import states
from jobflow.functions import json_fields
from jobflow.functions.columns import all_not_null, first_match, null_unless
from jobflow.functions.documents import manifest_json, manifest_uri
from jobflow.operators.keyed import lookup_join
from jobflow.operators.payloads import (
    ALL_TYPES,
    UPLOAD,
    has_valid_payload,
    parse_payloads_table,
    payload_fields,
    valid_payloads,
)
from jobflow.operators.state_log import keyed_by_job_id

_S3_URI_PATTERN = r"(?s)\As3://([^/]+)/(.+)\z"
_HEADER_COLUMNS = ["manifest_type", "job_id", "organization_id"]
_PAYLOAD_COLUMNS = ["payload_type", "package_id", "dataset_id", "payload_user_id"]


def parse_manifest(manifests: DataFrame) -> DataFrame:
    """Parse ``body``, adding a ``readable`` flag and the header and payload fields (null if unreadable)."""
    parsed = json_fields.extract_fields(
        manifests,
        "body",
        manifest_type=json_fields.text("type"),
        job_id=json_fields.uuid("importId"),
        organization_id=json_fields.integer("organizationId"),
        **payload_fields("content."),
    )
    is_readable = (
        all_not_null(*_HEADER_COLUMNS)
        & col("manifest_type").isin(ALL_TYPES)
        & has_valid_payload()
    )
    return parsed.withColumn("readable", is_readable).select(
        *manifests.columns,
        "readable",
        *null_unless(col("readable"), *_HEADER_COLUMNS, *_PAYLOAD_COLUMNS),
    )


def typed_manifests(manifests: DataFrame) -> DataFrame:
    """Parse stored manifests into typed rows with their S3 bucket and object key."""

    def extract_uri_part(group_index: int) -> Column:
        return nullif(regexp_extract("uri", _S3_URI_PATTERN, group_index), lit(""))

    return parse_manifest(manifests).select(
        "uri",
        extract_uri_part(1).alias("bucket"),
        extract_uri_part(2).alias("object_key"),
        "readable",
        *_HEADER_COLUMNS,
        "package_id",
        "dataset_id",
        col("payload_user_id").alias("user_id"),
        "body",
        "modified_at",
    )


def build_dispatch_manifests(
    jobs: DataFrame, payloads: DataFrame, bucket: str
) -> DataFrame:
    """Build the task launch manifest for each job, or report in ``outcome`` why it cannot be built."""
    outcome = first_match(
        {
            "no_payload": col("payload").isNull(),
            "bad_payload": ~col("valid"),
            "unsupported": col("payload_type") == UPLOAD,
        },
        "built",
    )
    is_built = col("outcome") == "built"
    return (
        lookup_join(keyed_by_job_id(jobs), parse_payloads_table(payloads), "payload_id")
        .withColumn("outcome", outcome)
        .select(
            "job_id",
            "outcome",
            when(is_built, col("payload_type")).alias("manifest_type"),
            when(is_built, manifest_uri(bucket, col("job_id"))).alias("uri"),
            when(is_built, manifest_json()).alias("manifest"),
        )
    )


def find_manifest_discrepancies(
    manifests: DataFrame,
    jobs: DataFrame,
    job_state: DataFrame,
    payloads: DataFrame,
    bucket: str,
) -> DataFrame:
    """Return each URI whose manifest is missing, orphaned, unreadable or inconsistent with its job."""
    submission_counts = (
        job_state.filter(col("state") == states.SUBMITTED)
        .groupBy("job_id")
        .agg(count("*").alias("submissions"))
    )
    payload_contents = valid_payloads(payloads).select(
        "payload_id", struct(_PAYLOAD_COLUMNS).alias("content")
    )
    expected = lookup_join(
        keyed_by_job_id(jobs).join(submission_counts, "job_id", "left"),
        payload_contents,
        "payload_id",
    ).select(
        manifest_uri(bucket, col("job_id")).alias("uri"),
        "job_id",
        "organization_id",
        "submissions",
        "content",
    )
    stored = parse_manifest(manifests).select(
        "uri",
        struct(
            "readable", *_HEADER_COLUMNS, struct(_PAYLOAD_COLUMNS).alias("content")
        ).alias("stored"),
    )
    finding = first_match(
        {
            "missing": col("stored").isNull(),
            "orphan": col("job_id").isNull(),
            "unreadable": ~col("stored.readable"),
            "wrong_job": col("stored.job_id") != col("job_id"),
            "wrong_organization": col("stored.organization_id")
            != col("organization_id"),
            "no_payload": col("content").isNull(),
            "wrong_content": col("stored.content") != col("content"),
        }
    )
    return (
        expected.join(stored, "uri", "full")
        .filter(col("stored").isNotNull() | col("submissions").isNotNull())
        .select("uri", "job_id", finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )
