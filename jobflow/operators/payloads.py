"""Parse and validate payloads, the JSON documents that describe a job's input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from jobflow.functions import json_fields
from jobflow.functions.columns import all_not_null
from jobflow.operators.keyed import lookup_join, prefilter_by_keys
from jobflow.sources.scratch import materialize

UPLOAD = "Upload"
WORKFLOW = "Workflow"
EXPORT = "Export"
APPEND = "Append"
# Jobs of these types run as container tasks; uploads go to the upload queue instead.
DISPATCHED_TYPES = [WORKFLOW, EXPORT, APPEND]
ALL_TYPES = [UPLOAD, *DISPATCHED_TYPES]


def payload_fields(prefix: str = "") -> dict[str, json_fields.Field]:
    """Return the required JSON fields of a payload located at path ``prefix`` in its document."""
    return {
        "payload_type": json_fields.text(f"{prefix}type"),
        "package_id": json_fields.integer(f"{prefix}packageId"),
        "dataset_id": json_fields.integer(f"{prefix}datasetId"),
        "payload_user_id": json_fields.integer(f"{prefix}userId"),
    }


def has_valid_payload() -> Column:
    """Check that all of a row's ``payload_fields`` are non-null and its payload type is known."""
    has_required_fields = all_not_null(
        "payload_type", "package_id", "dataset_id", "payload_user_id"
    )
    return has_required_fields & col("payload_type").isin(ALL_TYPES)


def parse_payload(
    df: DataFrame, text: str, **extra_fields: json_fields.Field
) -> DataFrame:
    """Extract the ``payload_fields`` from the JSON in column ``text`` and add a ``valid`` flag."""
    parsed_df = json_fields.extract_fields(df, text, **payload_fields(), **extra_fields)
    return parsed_df.withColumn("valid", has_valid_payload())


def keyed_by_payload_id(payloads: DataFrame) -> DataFrame:
    """Rename the payloads table's ``id`` to ``payload_id``, the join key that all other tables use."""
    return payloads.withColumnRenamed("id", "payload_id")


def payload_texts(payloads: DataFrame) -> DataFrame:
    """Select (payload_id, payload) from the payloads table."""
    return keyed_by_payload_id(payloads).select("payload_id", "payload")


def parse_payloads_table(
    payloads: DataFrame, **extra_fields: json_fields.Field
) -> DataFrame:
    """Apply ``parse_payload`` to the payloads table. The resulting ``package_id`` comes from the JSON."""
    return parse_payload(payload_texts(payloads), "payload", **extra_fields)


def valid_payloads(
    payloads: DataFrame, types: list[str] = ALL_TYPES, **extra_fields: json_fields.Field
) -> DataFrame:
    """Parse the payloads table and return the valid payloads of the given ``types``."""
    if types != ALL_TYPES:
        payloads = payloads.filter(json_fields.may_contain("payload", types))
    parsed_df = parse_payloads_table(payloads, **extra_fields)
    return parsed_df.filter(col("valid") & col("payload_type").isin(types)).drop(
        "valid"
    )


def with_payload(jobs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add the ``payload`` text (null if there is no matching row) and the columns from ``parse_payload``.

    Intended for a subset of jobs that is small relative to the table: other payloads are not parsed or shuffled.
    """
    materialized_jobs = materialize(jobs)
    raw_payloads = payload_texts(
        prefilter_by_keys(
            keyed_by_payload_id(payloads), materialized_jobs, "payload_id"
        )
    )
    return parse_payload(
        lookup_join(materialized_jobs, raw_payloads, "payload_id"), "payload"
    )


def stored_package_ids(payloads: DataFrame) -> DataFrame:
    """Select (payload_id, package_id) from the payloads table, using the stored column rather than the JSON."""
    return keyed_by_payload_id(payloads).select("payload_id", "package_id")


def with_stored_package_id(jobs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add the ``package_id`` stored on each job's payload row, dropping jobs without one."""
    package_ids = stored_package_ids(payloads).filter(col("package_id").isNotNull())
    return lookup_join(jobs, package_ids, "payload_id", "inner")
