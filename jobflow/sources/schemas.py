"""Input table schemas. Timestamps stored without a time zone are read as UTC."""

from pyspark.sql import DataFrame, SparkSession

TASK_ID = "struct<task_arn: string, cluster_arn: string>"
ENVIRONMENT = "array<struct<name: string, value: string>>"

SCHEMAS = {
    "jobs": (
        "id string, organization_id bigint, user_id bigint, payload_id bigint, completed boolean, "
        f"task_id {TASK_ID}, submitted_at timestamp, created_at timestamp, updated_at timestamp"
    ),
    "job_state": "id string, job_id string, state string, sent_at timestamp, created_at timestamp",
    "payloads": "id bigint, payload string, package_id bigint, created_at timestamp, updated_at timestamp",
    "organization_quota": "organization_id bigint, slots_allowed int, submitted_at timestamp",
    "packages": "package_id bigint, organization_id bigint, dataset_id bigint, state string",
    "tasks": (
        "task_arn string, cluster_arn string, created_at timestamp, started_by string, "
        "desired_status string, "
        f"overrides struct<container_overrides: array<struct<name: string, environment: {ENVIRONMENT}>>>"
    ),
    "status_messages": "receipt string, message_id string, received_at timestamp, body string",
    "job_events": (
        "event_id bigint, kind string, job_id string, organization_id bigint, user_id bigint, "
        f"payload_id bigint, state string, task_id {TASK_ID}, manifest_uri string, cause string, "
        "receipt string, sent_at timestamp"
    ),
    "manifests": "uri string, body string, modified_at timestamp",
    "upload_queue": "message_id string, sent_at timestamp, body string",
    "api_requests": (
        "request_id bigint, received_at timestamp, operation string, organization_id bigint, "
        "job_id string, dataset_id bigint, package_id bigint, page_size int, page_cursor string, "
        "body string"
    ),
    "log_lines": "ts timestamp, line string",
}


class SchemaError(ValueError):
    """Raised when stored files do not match the declared schema."""


def read_validated(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, failing fast on missing columns or type mismatches.

    Without validation, Spark would silently fill a missing column with nulls.
    """
    path = f"{folder}/{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    actual_types = dict(spark.read.parquet(path, mergeSchema=True).dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in df.dtypes
        if actual_types.get(column, "").replace("timestamp_ntz", "timestamp")
        != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return df
