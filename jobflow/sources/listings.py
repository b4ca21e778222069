"""Readers for external JSON documents: manifests in a bucket and container service task listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, make_valid_utf8, regexp_replace

from jobflow.functions.columns import named_struct
from jobflow.sources.schemas import ENVIRONMENT

_DESCRIBE_TASKS_SCHEMA = (
    "tasks array<struct<taskArn: string, clusterArn: string, createdAt: timestamp, startedBy: string, "
    "desiredStatus: string, "
    f"overrides: struct<containerOverrides: array<struct<name: string, environment: {ENVIRONMENT}>>>>>"
)


def read_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the documents at ``path`` as the ``manifests`` or ``tasks`` table."""
    readers = {"manifests": read_manifest_files, "tasks": read_task_listing}
    if table not in readers:
        raise ValueError(f"{table} cannot be read from documents")
    return readers[table](spark, path)


def read_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each ``.json`` file in ``folder`` as a ``manifests`` row, without validating its contents."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files.select(
        regexp_replace("path", "^s3a://", "s3://").alias("uri"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
        col("modificationTime").alias("modified_at"),
    )


def read_task_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read DescribeTasks response pages, one JSON document per file, as the ``tasks`` table.

    Fail fast on a malformed page, because skipping its tasks would cause running jobs to be marked as lost.
    """
    pages = spark.read.json(
        path, _DESCRIBE_TASKS_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return pages.select(inline("tasks")).select(
        col("taskArn").alias("task_arn"),
        col("clusterArn").alias("cluster_arn"),
        col("createdAt").alias("created_at"),
        col("startedBy").alias("started_by"),
        col("desiredStatus").alias("desired_status"),
        named_struct(container_overrides=col("overrides.containerOverrides")).alias(
            "overrides"
        ),
    )
