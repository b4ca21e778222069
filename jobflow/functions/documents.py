"""JSON serialization for outbound documents: manifests, public job records and job events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, substr, to_json, when

from jobflow.functions.columns import named_struct
from jobflow.functions.tasks import valid_task_or_null

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_object(**fields: Column) -> Column:
    """Serialize fields to single-line JSON, keeping nulls. Timestamps are ISO 8601 in UTC with microseconds."""
    return to_json(named_struct(**fields), _JSON_OPTIONS)


def append_json_field(document: Column, name: str, json_text: Column) -> Column:
    """Insert an already serialized JSON value as the first field of a non-empty JSON object."""
    return concat(lit(f'{{"{name}":'), json_text, lit(","), substr(document, lit(2)))


def manifest_uri(bucket: str, job_id: Column) -> Column:
    """Build the S3 URI of a job's manifest."""
    return concat(lit(f"s3://{bucket}/jobs/"), job_id, lit("/manifest.json"))


def manifest_json() -> Column:
    """Build a single-line JSON manifest from job_id, organization_id, payload_type and a valid payload.

    The payload is embedded as raw text to preserve every key and number. Stripping line breaks is
    safe because valid JSON can only contain them as whitespace.
    """
    header = json_object(
        type=col("payload_type"),
        importId=col("job_id"),
        organizationId=col("organization_id"),
    )
    return append_json_field(
        header, "content", replace(replace("payload", lit("\n")), lit("\r"))
    )


def public_job_json() -> Column:
    """Serialize a job's public fields and current state to JSON."""
    return json_object(
        id=col("job_id"),
        organizationId=col("organization_id"),
        userId=col("user_id"),
        payloadId=col("payload_id"),
        state=col("state"),
        createdAt=col("created_at"),
        updatedAt=col("updated_at"),
    )


def public_task_struct(task: Column) -> Column:
    """Convert a task ID to its public camelCase struct, or null if either ARN is missing."""
    public_task = named_struct(taskArn=task["task_arn"], clusterArn=task["cluster_arn"])
    return when(valid_task_or_null(task).isNotNull(), public_task)
